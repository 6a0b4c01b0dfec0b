SELECT survey_id, count(DISTINCT coalesce(response_id, json_extract_string(response_values, '$._recordId'))) AS responses,
       max(recorded_at) AS next_offset
FROM survey_responses GROUP BY 1
