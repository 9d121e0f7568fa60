WITH shown AS (
    SELECT ad_id, date_trunc('minute', ts) AS minute_start,
           epoch_us(minute_start) + 60000000 - epoch_us(ts) AS time_left,
           CASE WHEN lead(is_click) OVER pair AND lead(ts) OVER pair <= ts + INTERVAL 30 MINUTE
                THEN epoch_us(lead(ts) OVER pair) - epoch_us(ts) END AS delay
    FROM topic_events
    WINDOW pair AS (PARTITION BY user_id, ad_id ORDER BY ts, is_click, seq)
    QUALIFY NOT is_click
),
shares AS (
    SELECT DISTINCT delay AS up_to, cume_dist() OVER (ORDER BY delay) AS share
    FROM shown
    WHERE delay IS NOT NULL
)
SELECT ad_id, minute_start, count(*) AS impressions,
       count(*) FILTER (delay < time_left) AS clicked_so_far, coalesce(sum(share), 0) AS matured,
       clicked_so_far / nullif(matured, 0) AS corrected_ctr
FROM shown ASOF LEFT JOIN shares ON time_left > up_to
GROUP BY ad_id, minute_start
