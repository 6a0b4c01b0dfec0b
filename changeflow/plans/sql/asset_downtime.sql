WITH RECURSIVE tree AS (
  SELECT element_webid, [element_webid] AS above FROM asset_elements WHERE coalesce(parent_webid, '') = ''
  UNION ALL SELECT e.element_webid, list_append(t.above, e.element_webid) FROM asset_elements e JOIN tree t ON e.parent_webid = t.element_webid
), outages AS (
  SELECT element_webid, greatest(epoch_us(start_time), epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00Z')) AS a,
    least(coalesce(epoch_us(end_time), epoch_us(TIMESTAMPTZ '2025-04-15 00:00:00Z')), epoch_us(TIMESTAMPTZ '2025-04-15 00:00:00Z')) AS b
  FROM event_frames WHERE template_name = 'Downtime'
), spans AS (
  SELECT unnest(t.above) AS id, o.element_webid AS hit, a, b FROM outages o JOIN tree t USING (element_webid) WHERE a < b
), both_kinds AS (
  SELECT id, false AS own, a, b FROM spans UNION ALL SELECT id, true, a, b FROM spans WHERE id = hit
), covered AS (
  SELECT id, own, greatest(0, b - greatest(a, coalesce(max(b) OVER (PARTITION BY id, own ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS n
  FROM both_kinds
), sums AS (
  SELECT id, count(*) FILTER (NOT own) AS outages, coalesce(sum(n) FILTER (own), 0) / 1e6 AS own_seconds, sum(n) FILTER (NOT own) / 1e6 AS total_seconds
  FROM covered GROUP BY id
)
SELECT e.element_webid, e.name, coalesce(outages, 0) AS outages, coalesce(own_seconds, 0.0)::DOUBLE AS own_seconds, coalesce(total_seconds, 0.0)::DOUBLE AS total_seconds
FROM asset_elements e JOIN tree t USING (element_webid) LEFT JOIN sums s ON s.id = e.element_webid
