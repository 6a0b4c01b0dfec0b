SELECT message_id, team_id, channel_id, reply_to_id, created_at, last_modified_at, from_name, body_html, importance
FROM (SELECT *, row_number() OVER (PARTITION BY message_id
        ORDER BY last_modified_at DESC, deleted_at IS NOT NULL DESC) AS rn FROM (SELECT DISTINCT * FROM channel_messages))
WHERE rn = 1 AND deleted_at IS NULL
