WITH a AS ({survey_answers}),
c AS (SELECT survey_id, question, response_key, unnest(string_split(choice_id, ',')) AS choice_id FROM a WHERE choice_id IS NOT NULL),
n AS (SELECT survey_id, question, count(DISTINCT response_key) AS answered FROM a GROUP BY 1, 2),
s AS (SELECT survey_id, question, min(x) AS min, max(x) AS max, avg(x) AS mean, median(x) AS median
      FROM (SELECT *, try_cast(choice_id AS DOUBLE) AS x FROM c) WHERE x IS NOT NULL GROUP BY 1, 2),
r AS (SELECT survey_id, question, choice_id, count(DISTINCT response_key) AS count, []::VARCHAR[] AS other_text FROM c GROUP BY 1, 2, 3
      UNION ALL
      SELECT survey_id, question, NULL, count(*) FILTER (choice_id IS NULL), list_sort(list(text_entry) FILTER (text_entry <> ''))
      FROM a GROUP BY 1, 2 HAVING count(*) FILTER (text_entry <> '') > 0)
SELECT r.survey_id, r.question, r.choice_id, r.count, 100.0 * r.count / n.answered AS percentage, r.other_text, s.min, s.max, s.mean, s.median
FROM r JOIN n USING (survey_id, question) LEFT JOIN s USING (survey_id, question)
