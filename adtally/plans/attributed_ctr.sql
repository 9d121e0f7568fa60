SELECT ad_id, hour_start, impressions, clicked_impressions,
       clicked_impressions / impressions AS attributed_ctr, clicks / impressions AS raw_ctr
FROM (
    SELECT ad_id, date_trunc('hour', ts) AS hour_start, count(*) AS impressions,
           count(*) FILTER (clicked) AS clicked_impressions
    FROM impression_outcomes
    GROUP BY ALL
)
JOIN (
    SELECT ad_id, date_trunc('hour', ts) AS hour_start, count(*) FILTER (is_click) AS clicks
    FROM distinct_events
    GROUP BY ALL
) USING (ad_id, hour_start)
