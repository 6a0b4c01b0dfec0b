WITH r AS (SELECT survey_id, coalesce(response_id, response_values->>'$._recordId') AS response_key, response_values::JSON AS v, labels::JSON AS l
           FROM (SELECT DISTINCT * FROM survey_responses)),
e AS (SELECT survey_id, response_key, k, k LIKE '%\_TEXT' ESCAPE '\' AS is_text, json_extract(v, '$."' || k || '"') AS x, json_extract_string(l, '$."' || k || '"') AS label
      FROM (SELECT *, unnest(json_keys(v)) AS k FROM r)
      WHERE k NOT IN ('startDate', 'endDate', 'status', 'progress', 'duration', 'finished', 'recordedDate', '_recordId', 'distributionChannel', 'userLanguage'))
SELECT survey_id, response_key, regexp_replace(k, '_TEXT$', '') AS question,
  max(CASE WHEN is_text THEN NULL WHEN json_type(x) = 'ARRAY' THEN array_to_string(x->>'$[*]', ',')
           WHEN json_type(x) = 'OBJECT' THEN x->>'$.choice_id' ELSE x->>'$' END) AS choice_id,
  max(CASE WHEN NOT is_text THEN label END) AS choice_text,
  max(CASE WHEN is_text THEN x->>'$' WHEN json_type(x) = 'OBJECT' THEN x->>'$.text_entry' END) AS text_entry
FROM e GROUP BY 1, 2, 3
