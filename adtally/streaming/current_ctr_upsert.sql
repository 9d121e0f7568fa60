SELECT ad_id, window_start, window_end, impressions, clicks, clicks / impressions AS ctr,
       window_end + INTERVAL 5 SECOND <= (SELECT max(ts) FROM topic_events) AS stale
FROM topic_window_counts
WHERE impressions > 0 AND window_end <= (SELECT max(ts) FROM topic_events)
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY window_end DESC) = 1
