SELECT t['0020000D']->>'$[0]' AS study_instance_uid, t['00100020']->>'$[0]' AS patient_id,
  coalesce(t['00100010']->>'$[0].Alphabetic', t['00100010']->>'$[0].Ideographic', t['00100010']->>'$[0].Phonetic') AS patient_name,
  t['00080020']->>'$[0]' AS study_date, t['00080030']->>'$[0]' AS study_time, t['00080050']->>'$[0]' AS accession_number,
  t['00081030']->>'$[0]' AS study_description, t['00080061']->>'$[*]' AS modalities_in_study,
  CASE WHEN regexp_full_match(t['00201206']->>'$[0]', '-?\d+') THEN (t['00201206']->>'$[0]')::BIGINT END AS number_of_series,
  CASE WHEN regexp_full_match(t['00201208']->>'$[0]', '-?\d+') THEN (t['00201208']->>'$[0]')::BIGINT END AS number_of_instances
FROM ({imaging_tags}) WHERE level = 'study' AND study_instance_uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_instance_uid ORDER BY fetched_at DESC, fetch_id DESC) = 1
