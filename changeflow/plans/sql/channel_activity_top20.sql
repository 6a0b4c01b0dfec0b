SELECT row_number() OVER (ORDER BY messages DESC, team_id, channel_id) AS rank, team_id, channel_id, messages, first_message, last_message
FROM (SELECT team_id, channel_id, count(*) AS messages, min(created_at) AS first_message, max(created_at) AS last_message
      FROM ({channel_messages_current}) WHERE reply_to_id IS NULL GROUP BY 1, 2)
QUALIFY rank <= 20
