WITH present AS (
  SELECT moment, message_id, arg_max({'t': last_modified_at, 'gone': deleted_at IS NOT NULL}, {'t': last_modified_at, 'gone': deleted_at IS NOT NULL}) AS v
  FROM channel_messages JOIN (VALUES (TIMESTAMPTZ '2025-03-15 00:00:00Z'), (TIMESTAMPTZ '2025-04-15 00:00:00Z')) p(moment) ON last_modified_at <= moment
  GROUP BY ALL
), pairs AS (
  SELECT message_id, max(v.t) FILTER (moment < '2025-04-01' AND NOT v.gone) AS old_modified_at, max(v.t) FILTER (moment > '2025-04-01' AND NOT v.gone) AS new_modified_at
  FROM present GROUP BY message_id
)
SELECT message_id, CASE WHEN old_modified_at IS NULL THEN 'insert' WHEN new_modified_at IS NULL THEN 'delete' ELSE 'update' END AS change, old_modified_at, new_modified_at
FROM pairs WHERE old_modified_at IS DISTINCT FROM new_modified_at
