SELECT tag_webid, ts, value, good, units FROM (
  SELECT *, row_number() OVER (PARTITION BY tag_webid ORDER BY ts DESC, ingested_at DESC, value DESC NULLS LAST) AS rn
  FROM tag_values) WHERE rn = 1
