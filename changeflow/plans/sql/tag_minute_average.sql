SELECT tag_webid, date_trunc('minute', ts) AS interval_start, avg(value) AS average, count(*) AS points
FROM (SELECT DISTINCT * FROM tag_values) WHERE value IS NOT NULL AND good
GROUP BY 1, 2
