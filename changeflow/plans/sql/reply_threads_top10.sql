WITH m AS ({channel_messages_current})
SELECT row_number() OVER (ORDER BY replies DESC, latest_reply DESC, message_id) AS rank, message_id, channel_id, replies, latest_reply
FROM (SELECT t.message_id, t.channel_id, count(*) AS replies, max(r.created_at) AS latest_reply
      FROM m t JOIN m r ON r.reply_to_id = t.message_id WHERE t.reply_to_id IS NULL GROUP BY 1, 2)
QUALIFY rank <= 10
