WITH c AS (SELECT change_id, p->>'$.properties.lifecyclestage' AS stage, p->'$.properties' AS props, p->'$.properties.address' AS a FROM ({change_payloads})),
v AS (SELECT *, list_transform(list_sort(coalesce(json_keys(a), [])), lambda k: {'k': k, 'v': nullif(json_extract(a, '$."' || k || '"')::VARCHAR, '""')}) AS kept FROM c)
SELECT change_id, nullif(stage, '') AS lifecyclestage,
  CASE WHEN len(list_filter(kept, lambda x: x.v <> 'null')) > 0
    THEN '{' || array_to_string(list_transform(kept, lambda x: '"' || x.k || '":' || coalesce(x.v, 'null')), ',') || '}' END AS address,
  len(list_filter(coalesce(json_keys(props), []), lambda k: json_extract(props, '$."' || k || '"')::VARCHAR IN ('""', '{}')))::INT AS blank_count
FROM v
