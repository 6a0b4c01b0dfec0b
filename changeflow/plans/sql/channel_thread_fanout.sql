WITH m AS ({channel_messages_current})
SELECT r.team_id, r.channel_id, r.reply_to_id AS parent_id, r.message_id AS reply_id, r.created_at AS reply_created_at
FROM m r JOIN m t ON t.message_id = r.reply_to_id AND t.team_id = r.team_id AND t.channel_id = r.channel_id
WHERE t.reply_to_id IS NULL
