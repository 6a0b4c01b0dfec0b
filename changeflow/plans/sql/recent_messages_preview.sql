SELECT row_number() OVER (ORDER BY created_at DESC, message_id) AS rank, message_id, created_at, from_name,
  left(trim(regexp_replace(regexp_replace(body_html, '<[^>]*>', '', 'g'), '\s+', ' ', 'g')), 100) AS preview
FROM ({channel_messages_current})
QUALIFY rank <= 20
