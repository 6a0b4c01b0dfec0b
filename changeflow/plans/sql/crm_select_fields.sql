SELECT change_id, CASE WHEN json_type(p, '$.id') = 'VARCHAR' THEN p->>'$.id' END AS id,
  CASE WHEN json_type(p, '$.updatedAt') = 'VARCHAR' THEN p->>'$.updatedAt' END AS updated_at_text,
  p->>'$.properties.email' AS email, p->>'$.properties.address.city' AS city
FROM ({change_payloads})
