WITH e AS (SELECT bundle_id, try_cast(u AS TIMESTAMPTZ) AS updated
           FROM (SELECT bundle_id, unnest(json_extract_string(body, '$.entry[*].resource.meta.lastUpdated')) AS u FROM fhir_bundles WHERE json_valid(body))),
n AS (SELECT b.bundle_id, count(updated) AS dated, count(*) FILTER (updated > TIMESTAMPTZ '2025-04-15 00:00:00+00') AS newer
      FROM (SELECT DISTINCT bundle_id FROM fhir_bundles) b LEFT JOIN e ON e.bundle_id = b.bundle_id GROUP BY 1)
SELECT bundle_id, dated, newer, dated > 0 AND newer = 0 AS violates FROM n
