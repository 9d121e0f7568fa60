SELECT user_id, max(seen) AS last_seen,
       CASE WHEN NOT bool_or(listed) THEN 'new' WHEN bool_and(listed) THEN 'idle'
            ELSE 'returned' END AS status
FROM (
    SELECT user_id, make_timestamp(epoch_us(last_seen)) AS seen, true AS listed FROM known_users
    UNION ALL
    SELECT user_id, ts, false FROM distinct_events
)
GROUP BY user_id
HAVING (max(seen) < (SELECT max(arrived_at) FROM history) - INTERVAL 720 HOUR) IS NOT TRUE
