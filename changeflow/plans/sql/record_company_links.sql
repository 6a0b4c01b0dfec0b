SELECT DISTINCT record_id || '_' || company_id AS link_id, object_type, record_id, company_id
FROM (SELECT object_type, record_id, unnest(CASE json_type(payload, '$.associations.companies')
        WHEN 'OBJECT' THEN json_extract_string(payload, '$.associations.companies.results[*].id')
        WHEN 'ARRAY' THEN json_extract_string(payload, '$.associations.companies[*]') END) AS company_id
      FROM ({crm_current_state}))
WHERE company_id IS NOT NULL
