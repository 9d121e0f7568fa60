WITH ticks AS (
    SELECT DISTINCT time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(unnest(range(5, 70, 5))) AS tick
    FROM topic_events
),
debuts AS (
    SELECT min(ts) AS ts FROM topic_events WHERE NOT is_click GROUP BY ad_id
)
SELECT tick, count(*) FILTER (NOT is_click) AS impressions, count(*) FILTER (is_click) AS clicks,
       clicks / nullif(impressions, 0) AS ctr,
       count(*) FILTER (e.ts >= tick - INTERVAL 5 SECOND) = 0 AS idle,
       count(DISTINCT ad_id) FILTER (NOT is_click) AS live_ads,
       (SELECT count(*) FROM debuts d WHERE d.ts < tick) - live_ads AS stale_ads
FROM ticks LEFT JOIN topic_events e ON e.ts >= tick - INTERVAL 60 SECOND AND e.ts < tick
GROUP BY tick
