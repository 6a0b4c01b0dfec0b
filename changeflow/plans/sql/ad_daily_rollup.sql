WITH h AS (SELECT DISTINCT ON (hit_id) *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date FROM web_hits),
lim AS (SELECT CAST(max(ingested_at) AT TIME ZONE 'UTC' AS DATE) AS d FROM web_hits),
a AS (SELECT h.* FROM h, lim WHERE event_name IN ('ad_impression', 'ad_click') AND h.date < lim.d),
p AS (SELECT date, 'ACCOUNT' AS "pivot", ad_account_id AS pivot_value, event_name, cost_micros FROM a
      UNION ALL SELECT date, 'CAMPAIGN_GROUP', campaign_group_id, event_name, cost_micros FROM a
      UNION ALL SELECT date, 'CAMPAIGN', campaign_id, event_name, cost_micros FROM a
      UNION ALL SELECT date, 'CREATIVE', creative_id, event_name, cost_micros FROM a)
SELECT date, "pivot", pivot_value, count(*) FILTER (WHERE event_name = 'ad_impression') AS impressions,
       count(*) FILTER (WHERE event_name = 'ad_click') AS clicks,
       CAST(sum(cost_micros) / 1000000.0 AS DECIMAL(20, 6)) AS spend
FROM p GROUP BY 1, 2, 3
