SELECT seq, false AS clicked, ad_id, ts FROM distinct_events WHERE NOT is_click
UNION ALL
SELECT seq, true, ad_id, ts FROM distinct_events
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) > 1
     OR user_id IN (SELECT user_id FROM known_users)
