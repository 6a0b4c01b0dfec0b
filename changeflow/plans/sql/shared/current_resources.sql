SELECT r->>'$.resourceType' AS resource_type, r->>'$.id' AS id, r
FROM (SELECT bundle_id, fetched_at, i, items[i]->'$.resource' AS r
      FROM (SELECT *, unnest(generate_series(1, len(items))) AS i
            FROM (SELECT DISTINCT bundle_id, fetched_at, json_extract(body, '$.entry[*]') AS items FROM fhir_bundles WHERE json_valid(body))))
WHERE json_type(r) = 'OBJECT' AND r->>'$.id' IS NOT NULL AND try_cast(r->>'$.meta.lastUpdated' AS TIMESTAMPTZ) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource_type, id
  ORDER BY try_cast(r->>'$.meta.lastUpdated' AS TIMESTAMPTZ) DESC, fetched_at DESC, bundle_id DESC, i DESC) = 1
