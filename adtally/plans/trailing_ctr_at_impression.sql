SELECT seq, ad_id, ts,
       count(*) FILTER (NOT is_click) OVER last_minute AS impressions_60s,
       count(*) FILTER (is_click) OVER last_minute AS clicks_60s,
       clicks_60s / nullif(impressions_60s, 0) AS ctr_60s,
       count(*) FILTER (NOT is_click) OVER last_day AS impressions_24h,
       count(*) FILTER (is_click) OVER last_day AS clicks_24h,
       clicks_24h / nullif(impressions_24h, 0) AS ctr_24h
FROM distinct_events
WINDOW
    last_minute AS (
        PARTITION BY ad_id ORDER BY epoch_us(ts) RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING
    ),
    last_day AS (
        PARTITION BY ad_id ORDER BY epoch_us(ts) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
    )
QUALIFY NOT is_click
