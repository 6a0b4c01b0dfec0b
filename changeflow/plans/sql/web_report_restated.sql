WITH h AS (SELECT DISTINCT hit_id, event_name, (event_time AT TIME ZONE 'UTC')::DATE AS date, ingested_at FROM web_hits)
SELECT date, event_name, count(*) AS event_count FROM h
WHERE date BETWEEN DATE '2025-02-27' AND DATE '2025-05-05'
  AND ingested_at AT TIME ZONE 'UTC' < least(date + 3, DATE '2025-05-06')::TIMESTAMP
GROUP BY 1, 2
