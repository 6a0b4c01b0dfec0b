SELECT tag_webid, row_number() OVER (PARTITION BY tag_webid ORDER BY ts, ingested_at, value NULLS FIRST) AS rank, ts, value, good
FROM (SELECT DISTINCT * FROM tag_values)
WHERE ts BETWEEN TIMESTAMPTZ '2025-04-03 00:00:00+00' AND TIMESTAMPTZ '2025-04-04 00:00:00+00'
QUALIFY rank <= 100
