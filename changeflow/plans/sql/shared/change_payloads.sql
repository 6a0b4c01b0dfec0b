SELECT DISTINCT change_id, object_type, record_id, payload::JSON AS p FROM crm_changes
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
