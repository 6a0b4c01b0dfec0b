WITH p AS (SELECT *, least(299, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00')) // 4032000000) AS interval_no FROM ({usable_points})
           WHERE ts BETWEEN TIMESTAMPTZ '2025-04-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-15 00:00:00+00')
SELECT tag_webid, interval_no, 'min' AS kind, ts, value FROM p
QUALIFY row_number() OVER (PARTITION BY tag_webid, interval_no ORDER BY value, ts) = 1
UNION ALL
SELECT tag_webid, interval_no, 'max', ts, value FROM p
QUALIFY row_number() OVER (PARTITION BY tag_webid, interval_no ORDER BY value DESC, ts) = 1
