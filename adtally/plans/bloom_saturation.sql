WITH hours AS (
    SELECT DISTINCT unnest([100000, 5000]) AS capacity, unnest([958506, 47926]) AS bits,
           date_trunc('hour', ts) AS hour_start
    FROM distinct_events
),
users AS (
    SELECT user_id, date_trunc('hour', ts) AS hour_start,
           row_number() OVER (ORDER BY ts, seq) AS turn
    FROM distinct_events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1
),
touches AS (
    SELECT *, min(turn) OVER (PARTITION BY capacity, position) < turn AS was_set
    FROM (
        SELECT *, ('0x' || md5(unnest(range(7)) || ':' || user_id)[:8])::BIGINT % bits AS position
        FROM users JOIN hours USING (hour_start)
    )
),
outcomes AS (
    SELECT capacity, hour_start, turn, count(DISTINCT position) FILTER (NOT was_set) AS new_bits
    FROM touches
    GROUP BY ALL
)
SELECT capacity, hour_start, count(turn) AS new_users,
       count(*) FILTER (new_bits = 0) AS false_matches,
       (sum(sum(new_bits)) OVER (PARTITION BY capacity ORDER BY hour_start))::BIGINT AS bits_set,
       pow(bits_set / bits, 7) AS false_positive_rate
FROM hours LEFT JOIN outcomes USING (capacity, hour_start)
GROUP BY capacity, bits, hour_start
