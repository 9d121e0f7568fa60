SELECT window_start, window_end, (row_number() OVER best_first)::INT AS place, ad_id, impressions,
       clicks, clicks / impressions AS ctr
FROM topic_window_counts
WHERE impressions >= 10
WINDOW best_first AS (
    PARTITION BY window_start ORDER BY clicks / impressions DESC, impressions DESC, ad_id
)
QUALIFY place <= 3
