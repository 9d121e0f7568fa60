SELECT kind, window_start, window_end, ad_id, count(*) AS records
FROM topic_windows
GROUP BY ALL
