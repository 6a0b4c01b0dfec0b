WITH h AS (SELECT DISTINCT ON (hit_id) *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date FROM web_hits)
SELECT property_id, date, event_name, count(DISTINCT user_pseudo_id) AS active_users, count(*) AS event_count
FROM h WHERE event_name IN ('begin_checkout', 'add_payment_info', 'purchase')
  AND date BETWEEN DATE '2025-03-31' AND DATE '2025-04-30' GROUP BY 1, 2, 3
