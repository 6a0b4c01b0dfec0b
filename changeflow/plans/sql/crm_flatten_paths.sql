SELECT change_id, object_type,
  coalesce(p->>'$.properties.name', p->>'$.properties.dealname', p->>'$.properties.subject', p->>'$.properties.email') AS title,
  p->>'$.createdAt' AS created_text, p->>'$.properties.address.country' AS country,
  CASE json_type(p, '$.associations.companies') WHEN 'OBJECT' THEN p->>'$.associations.companies.results[0].id'
    WHEN 'ARRAY' THEN p->>'$.associations.companies[0]' END AS first_company
FROM ({change_payloads})
