SELECT k AS source_name, lower(regexp_replace(k, '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS column_name, count(*) AS rows
FROM (SELECT unnest(json_keys(response_values)) AS k FROM survey_responses) GROUP BY 1
