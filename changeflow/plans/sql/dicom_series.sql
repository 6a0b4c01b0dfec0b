WITH d AS MATERIALIZED ({dicom_studies}),
s AS (
  SELECT t['0020000E']->>'$[0]' AS series_instance_uid, t['0020000D']->>'$[0]' AS study_instance_uid, t['00080060']->>'$[0]' AS modality,
    t['0008103E']->>'$[0]' AS series_description, t['00180015']->>'$[0]' AS body_part_examined, t['00080021']->>'$[0]' AS series_date,
    CASE WHEN regexp_full_match(t['00200011']->>'$[0]', '-?\d+') THEN (t['00200011']->>'$[0]')::BIGINT END AS series_number
  FROM ({imaging_tags}) WHERE level = 'series' AND series_instance_uid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_instance_uid ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT s.series_instance_uid, s.study_instance_uid, d.study_date, s.modality, s.series_description, s.body_part_examined, s.series_date, s.series_number
FROM s LEFT JOIN d USING (study_instance_uid)
