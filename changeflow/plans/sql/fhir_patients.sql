SELECT id, r->>'$.name[0].family' AS family, coalesce(json_extract_string(r, '$.name[0].given[*]'), []) AS given, r->>'$.gender' AS gender,
  CASE WHEN regexp_full_match(r->>'$.birthDate', '\d{4}-\d{2}-\d{2}') THEN try_cast(r->>'$.birthDate' AS DATE) END AS birth_date,
  (r->>'$.active')::BOOLEAN AS active, (r->>'$.deceasedBoolean')::BOOLEAN AS deceased_boolean,
  try_cast(r->>'$.deceasedDateTime' AS TIMESTAMPTZ) AS deceased_datetime,
  list_transform(coalesce(json_extract(r, '$.identifier[*]'), []), lambda x: {'system': x->>'$.system', 'value': x->>'$.value'}) AS identifiers,
  list_transform(coalesce(json_extract(r, '$.telecom[*]'), []), lambda x: {'system': x->>'$.system', 'value': x->>'$.value'}) AS telecom
FROM ({current_resources}) WHERE resource_type = 'Patient'
