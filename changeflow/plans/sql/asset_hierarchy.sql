WITH RECURSIVE t AS (
  SELECT element_webid, '' AS parent_webid, 0 AS depth, name AS path FROM asset_elements WHERE coalesce(parent_webid, '') = ''
  UNION ALL
  SELECT e.element_webid, e.parent_webid, t.depth + 1, t.path || '/' || e.name FROM asset_elements e JOIN t ON e.parent_webid = t.element_webid)
SELECT * FROM t
