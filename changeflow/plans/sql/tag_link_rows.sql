SELECT 'point' AS entity_type, id, rel, href
FROM (SELECT id, rel, json_extract_string(links, '$."' || rel || '"') AS href
      FROM (SELECT tag_webid AS id, links, unnest(json_keys(links)) AS rel FROM tag_points))
WHERE href IS NOT NULL
