SELECT DISTINCT change_id, object_type, record_id, updated_at AS sequence, lower(trim(op)) = 'delete' AS is_delete
FROM crm_changes WHERE updated_at IS NOT NULL
