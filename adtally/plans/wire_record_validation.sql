SELECT kind || 's' AS topic, seq,
       CASE
           WHEN payload IS NULL THEN 'null_payload'
           WHEN ad_id IS NULL THEN 'no_ad'
           WHEN try(decode(payload)) IS NULL THEN 'invalid_utf8'
           WHEN ad_id = '' THEN 'empty_ad'
           WHEN user_id = '' THEN 'empty_user'
           WHEN len(fields) > 2 THEN 'extra_fields'
       END AS fault,
       ad_id IS NULL AS malformed, user_id, ad_id, octet_length(payload)::INT AS n_bytes
FROM records
WHERE fault IS NOT NULL
