WITH h AS (SELECT DISTINCT ON (hit_id) *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date FROM web_hits)
SELECT property_id, date, coalesce(country, '(not set)') AS country, count(DISTINCT user_pseudo_id) AS active_users,
  count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE event_name = 'page_view') AS screen_page_views
FROM h WHERE date BETWEEN DATE '2025-03-31' AND DATE '2025-04-30' GROUP BY 1, 2, 3
