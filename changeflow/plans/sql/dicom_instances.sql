WITH studies AS MATERIALIZED ({dicom_studies}),
series AS MATERIALIZED ({dicom_series}),
i AS (
  SELECT t['00080018']->>'$[0]' AS sop_instance_uid, t['0020000E']->>'$[0]' AS series_instance_uid, nullif(t['0020000D']->>'$[0]', '') AS own_study,
    t['00080016']->>'$[0]' AS sop_class_uid, nullif(t['00080023']->>'$[0]', '') AS own_date,
    CASE WHEN regexp_full_match(t['00200013']->>'$[0]', '-?\d+') THEN (t['00200013']->>'$[0]')::BIGINT END AS instance_number
  FROM ({imaging_tags}) WHERE level = 'instance' AND sop_instance_uid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sop_instance_uid ORDER BY fetched_at DESC, fetch_id DESC) = 1),
j AS (SELECT i.*, coalesce(i.own_study, s.study_instance_uid) AS study_instance_uid FROM i LEFT JOIN series s USING (series_instance_uid))
SELECT j.sop_instance_uid, j.series_instance_uid, j.study_instance_uid, j.sop_class_uid, j.instance_number, d.study_date,
  coalesce(j.own_date, d.study_date) AS content_date
FROM j LEFT JOIN studies d ON d.study_instance_uid = j.study_instance_uid
