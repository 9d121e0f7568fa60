SELECT ad_id, date_trunc('minute', ts) AS minute_start,
       count(*) FILTER (NOT resend AND NOT is_click) AS impressions,
       count(*) FILTER (NOT resend AND is_click) AS clicks, count(*) FILTER (resend) AS resends,
       clicks / nullif(impressions, 0) AS ctr
FROM (
    SELECT *, coalesce(ts <= lag(ts) OVER alike + INTERVAL 10 SECOND, false) AS resend
    FROM topic_events
    WINDOW alike AS (PARTITION BY kind, user_id, ad_id ORDER BY ts, seq)
)
GROUP BY 1, 2
