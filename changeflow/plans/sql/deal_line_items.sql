SELECT change_id, record_id, (i - 1)::INT AS position, items[i]->>'$.sku' AS sku,
  try_cast(items[i]->>'$.quantity' AS BIGINT) AS quantity, try_cast(items[i]->>'$.price' AS DOUBLE) AS price
FROM (SELECT *, unnest(generate_series(1, len(items))) AS i
      FROM (SELECT *, json_extract(p, '$.line_items[*]') AS items FROM ({change_payloads}) WHERE object_type = 'deals'))
