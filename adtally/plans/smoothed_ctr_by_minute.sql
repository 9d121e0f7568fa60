WITH busy AS (
    SELECT ad_id, date_trunc('minute', ts) AS minute, count(*) AS signals,
           arg_max_null(ctr, n) AS closing, min(ctr) AS low, max(ctr) AS high
    FROM smoothed
    WHERE source = 'stored'
    GROUP BY ALL
),
grid AS (
    SELECT ad_id, minute AS minute_start
    FROM (SELECT ad_id, min(minute) AS since FROM busy GROUP BY ad_id)
    JOIN (SELECT DISTINCT minute FROM busy) ON minute >= since
)
SELECT grid.ad_id, minute_start, if(minute = minute_start, signals, 0) AS signals, closing AS ctr,
       if(minute = minute_start, low, NULL) AS low_ctr,
       if(minute = minute_start, high, NULL) AS high_ctr
FROM grid ASOF JOIN busy ON grid.ad_id = busy.ad_id AND minute_start >= minute
