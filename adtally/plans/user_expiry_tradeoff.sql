WITH gaps AS (
    SELECT *, unnest([20, 60, 1800, 86400]) AS timeout_seconds
    FROM (
        SELECT ts, lag(ts) OVER of_user AS previous_ts, lead(ts) OVER of_user AS next_ts
        FROM distinct_events
        WINDOW of_user AS (PARTITION BY user_id ORDER BY ts, seq)
    )
),
changes AS (
    SELECT timeout_seconds, ts AS instant, 1 AS change FROM gaps
    UNION ALL
    SELECT timeout_seconds, least(next_ts, ts + to_seconds(timeout_seconds)), -1 FROM gaps
),
held AS (
    SELECT timeout_seconds, instant,
           sum(sum(change)) OVER (PARTITION BY timeout_seconds ORDER BY instant) AS users
    FROM changes
    GROUP BY timeout_seconds, instant
),
peaks AS (
    SELECT * FROM held
    QUALIFY row_number() OVER (PARTITION BY timeout_seconds ORDER BY users DESC, instant) = 1
)
SELECT timeout_seconds,
       count(*) FILTER (ts < previous_ts + to_seconds(timeout_seconds)) AS kept_matches,
       count(*) FILTER (ts >= previous_ts + to_seconds(timeout_seconds)) AS lost_matches,
       coalesce(max(users), 0)::BIGINT AS peak_users, max(instant) AS peak_at
FROM (SELECT unnest([20, 60, 1800, 86400]) AS timeout_seconds)
LEFT JOIN gaps USING (timeout_seconds)
LEFT JOIN peaks USING (timeout_seconds)
GROUP BY timeout_seconds
