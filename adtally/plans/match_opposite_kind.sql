SELECT seq, false AS clicked, ad_id, ts FROM distinct_events WHERE NOT is_click
UNION ALL
SELECT seq, true, ad_id, ts
FROM (
    SELECT * FROM distinct_events
    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, kind ORDER BY ts, seq) = 1
)
QUALIFY row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts, seq) = 2
