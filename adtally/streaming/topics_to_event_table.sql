SELECT kind, seq, user_id, ad_id, ts, ts::DATE AS event_date
FROM topic_events
