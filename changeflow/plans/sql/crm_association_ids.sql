SELECT change_id, record_id, coalesce(CASE json_type(p, '$.associations.companies')
    WHEN 'OBJECT' THEN json_extract_string(p, '$.associations.companies.results[*].id')
    WHEN 'ARRAY' THEN json_extract_string(p, '$.associations.companies[*]') END, []) AS company_ids
FROM ({change_payloads})
