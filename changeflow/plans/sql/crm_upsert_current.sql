SELECT object_type, record_id, account_id, updated_at, change_id, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY object_type, record_id ORDER BY updated_at DESC, change_id DESC) AS rn
  FROM crm_changes
  WHERE lower(trim(op)) = 'upsert' AND updated_at IS NOT NULL AND json_valid(payload)
    AND json_type(payload::JSON) = 'OBJECT')
WHERE rn = 1
