WITH p AS ({usable_points}),
g AS (SELECT DISTINCT tag_webid, unnest(generate_series(TIMESTAMPTZ '2025-04-01 00:00:00+00', TIMESTAMPTZ '2025-04-15 00:00:00+00', INTERVAL 1 HOUR)) AS ts FROM p),
b AS (SELECT g.*, p.ts AS t0, p.value AS v0 FROM g ASOF LEFT JOIN p ON p.tag_webid = g.tag_webid AND g.ts >= p.ts),
n AS (SELECT b.*, p.ts AS t1, p.value AS v1 FROM b ASOF LEFT JOIN p ON p.tag_webid = b.tag_webid AND b.ts <= p.ts)
SELECT tag_webid, ts, CASE WHEN t0 = ts THEN v0
  WHEN t0 < ts AND t1 > ts THEN v0 + (v1 - v0) * (epoch_us(ts) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS value
FROM n
