SELECT id, r->>'$.status' AS status, r->>'$.class.code' AS class_code, r->>'$.subject.reference' AS subject_reference,
  try_cast(r->>'$.period.start' AS TIMESTAMPTZ) AS period_start, try_cast(r->>'$.period.end' AS TIMESTAMPTZ) AS period_end,
  list_transform(list_sort(list_transform(coalesce(json_extract(r, '$.diagnosis[*]'), []),
    lambda d: {'rank': (d->>'$.rank')::INT, 'ref': d->>'$.condition.reference'})), lambda d: d.ref) AS diagnoses
FROM ({current_resources}) WHERE resource_type = 'Encounter'
