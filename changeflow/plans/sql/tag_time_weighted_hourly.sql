WITH s AS (SELECT tag_webid, value, ts AS a, coalesce(lead(ts) OVER (PARTITION BY tag_webid ORDER BY ts), TIMESTAMPTZ '2025-04-15 00:00:00+00') AS b
           FROM ({usable_points})),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS bucket_start FROM s WHERE b > a),
c AS (SELECT tag_webid, bucket_start, value,
        (epoch_us(least(b, bucket_start + INTERVAL 1 HOUR)) - epoch_us(greatest(a, bucket_start))) / 1e6 AS held FROM h)
SELECT tag_webid, bucket_start, sum(held) AS covered_seconds, sum(value * held) AS total, sum(value * held) / sum(held) AS average,
  min(value) AS minimum, max(value) AS maximum
FROM c WHERE held > 0 GROUP BY 1, 2
