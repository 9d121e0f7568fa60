SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) FILTER (NOT is_click) AS impressions, count(*) FILTER (is_click) AS clicks,
       count(DISTINCT ad_id) AS ads
FROM (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 30 MINUTE
                  AS paused
        FROM distinct_events
    )
)
GROUP BY user_id, visit
