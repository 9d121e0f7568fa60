SELECT kind, seq, false AS clicked, ad_id, ts FROM topic_events WHERE NOT is_click
UNION ALL
SELECT kind, seq, true, ad_id, ts FROM topic_events
QUALIFY ts < lag(ts) OVER (PARTITION BY user_id ORDER BY ts, is_click, seq) + INTERVAL 60 SECOND
