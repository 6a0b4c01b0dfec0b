WITH q AS (SELECT TIMESTAMPTZ '2025-04-10 12:00:00+00' AS t),
a AS (SELECT tag_webid, any_value(t) AS t, max(ts) FILTER (ts <= t) AS t0, arg_max(value, ts) FILTER (ts <= t) AS v0,
        min(ts) FILTER (ts > t) AS t1, arg_min(value, ts) FILTER (ts > t) AS v1
      FROM ({usable_points}), q GROUP BY 1)
SELECT tag_webid, CASE WHEN t0 = t OR t1 IS NULL THEN v0
  ELSE v0 + (v1 - v0) * (epoch_us(t) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS value
FROM a
