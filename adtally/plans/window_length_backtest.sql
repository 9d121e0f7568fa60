WITH slides AS (
    SELECT ad_id, time_bucket(INTERVAL 5 SECOND, ts) AS start,
           count(*) FILTER (NOT is_click) AS impressions, count(*) FILTER (is_click) AS clicks
    FROM topic_events
    GROUP BY ALL
),
forecasts AS (
    SELECT s.ad_id, s.start, s.impressions, s.clicks, window_seconds,
           sum(w.clicks) FILTER (w.start >= s.start - to_seconds(window_seconds)) / nullif(
               sum(w.impressions) FILTER (w.start >= s.start - to_seconds(window_seconds)), 0
           ) AS forecast,
           coalesce(sum(w.clicks) / nullif(sum(w.impressions), 0), 0.2) AS fallback
    FROM (SELECT *, unnest([30, 60, 300, 900]) AS window_seconds FROM slides) s
    LEFT JOIN slides w ON w.ad_id = s.ad_id AND w.start < s.start
    WHERE s.impressions > 0
    GROUP BY 1, 2, 3, 4, 5
)
SELECT ad_id, window_seconds, sum(impressions)::BIGINT AS scored,
       sum(impressions * pow(coalesce(forecast, fallback) - clicks / impressions, 2)) / scored
           AS mean_squared_error,
       sum(if(forecast IS NULL, impressions, 0))::BIGINT AS fallbacks
FROM forecasts
GROUP BY ad_id, window_seconds
