SELECT first(seq ORDER BY arrived_at, seq) AS seq, user_id, ad_id, kind, ts,
       min(arrived_at) AS arrived_at, count(*) AS copies
FROM countable_rows
WHERE user_id IS NOT NULL
GROUP BY user_id, ad_id, kind, ts
