WITH g AS (SELECT *, count(*) AS n FROM tag_values GROUP BY ALL)
SELECT tag_webid, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(n) AS rows, sum(n) - count(*) AS repeats,
  sum(CASE WHEN value IS NULL THEN n ELSE 0 END) AS null_values,
  sum(CASE WHEN good IS NOT TRUE THEN n ELSE 0 END) AS not_good,
  sum(CASE WHEN ingested_at > ts + INTERVAL 1 DAY THEN n ELSE 0 END) AS late
FROM g GROUP BY 1, 2
