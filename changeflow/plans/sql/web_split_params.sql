SELECT DISTINCT hit_id, (event_params->>'$.engagement_time_msec')::BIGINT AS engagement_time_msec,
  (event_params->>'$.ga_session_number')::BIGINT AS ga_session_number, event_params->>'$.item_id' AS item_id,
  event_params->>'$.promotion_name' AS promotion_name,
  map_from_entries(list_transform(list_filter(coalesce(json_keys(event_params), []),
      lambda k: k NOT IN ('engagement_time_msec', 'ga_session_number', 'item_id', 'promotion_name')),
    lambda k: {'k': k, 'v': json_extract_string(event_params, '$."' || k || '"')})) AS custom_properties
FROM web_hits
