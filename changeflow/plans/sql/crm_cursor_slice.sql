SELECT change_id, record_id, updated_at FROM crm_changes
WHERE updated_at > TIMESTAMPTZ '2025-04-10 00:00:00+00' AND updated_at <= TIMESTAMPTZ '2025-04-20 00:00:00+00'
