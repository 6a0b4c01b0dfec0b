WITH p AS (SELECT tag_webid, ts, arg_max(value, (ingested_at, value)) AS value FROM tag_values
           WHERE value IS NOT NULL AND good GROUP BY 1, 2),
r AS (SELECT * FROM p WHERE ts BETWEEN TIMESTAMPTZ '2025-04-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-15 00:00:00+00')
SELECT tag_webid, 'Total' AS summary_type, sum(value) AS value FROM r GROUP BY 1
UNION ALL SELECT tag_webid, 'Average', avg(value) FROM r GROUP BY 1
UNION ALL SELECT tag_webid, 'Minimum', min(value) FROM r GROUP BY 1
UNION ALL SELECT tag_webid, 'Maximum', max(value) FROM r GROUP BY 1
UNION ALL SELECT tag_webid, 'Count', count(*)::DOUBLE FROM r GROUP BY 1
