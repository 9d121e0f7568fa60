SELECT *, clicks / impressions AS ctr
FROM topic_window_counts
WHERE impressions > 0
