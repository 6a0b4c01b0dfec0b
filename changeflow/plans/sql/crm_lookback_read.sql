SELECT change_id, record_id, updated_at, updated_at <= TIMESTAMPTZ '2025-04-20 00:00:00+00' AS late
FROM crm_changes WHERE updated_at > TIMESTAMPTZ '2025-04-17 00:00:00+00'
