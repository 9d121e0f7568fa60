SELECT window_start, window_end, ad_id, count(*) FILTER (kind = 'impression') AS impressions,
       count(*) FILTER (kind = 'click') AS clicks, clicks / impressions AS ctr
FROM topic_windows
WHERE ad_id IS NOT NULL AND ts >= (
    SELECT min(ts) + to_seconds((epoch_us(max(ts)) - epoch_us(min(ts))) // 3000000) FROM records
)
GROUP BY window_start, window_end, ad_id
HAVING impressions > 0
