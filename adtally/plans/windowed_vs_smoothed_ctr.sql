SELECT ad_id, minute_start, clicks / impressions AS windowed_ctr, smoothed_ctr
FROM (
    SELECT ad_id, date_trunc('minute', ts) AS minute_start,
           count(*) FILTER (NOT is_click) AS impressions, count(*) FILTER (is_click) AS clicks
    FROM topic_events
    GROUP BY ALL
)
JOIN (
    SELECT ad_id, date_trunc('minute', ts) AS minute_start, arg_max_null(ctr, n) AS smoothed_ctr
    FROM smoothed
    WHERE source = 'topics'
    GROUP BY ALL
) USING (ad_id, minute_start)
WHERE impressions > 0
