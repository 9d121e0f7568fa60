SELECT kind || 's' AS topic, seq, user_id || ',' || ad_id AS message,
       strlen(message)::INT AS n_bytes
FROM history
WHERE kind IN ('impression', 'click') AND ad_id != '' AND NOT contains(user_id || ad_id, ',')
