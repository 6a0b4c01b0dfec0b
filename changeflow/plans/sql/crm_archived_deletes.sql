SELECT object_type, record_id, min(account_id) AS account_id, archived_at AS sequence, true AS is_delete
FROM crm_changes WHERE archived AND archived_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY object_type, record_id, archived_at
