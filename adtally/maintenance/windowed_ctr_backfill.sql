SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, ad_id,
       count(*) FILTER (NOT is_click) AS impressions, count(*) FILTER (is_click) AS clicks,
       clicks / impressions AS ctr, window_start::DATE AS window_date
FROM (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts) - to_seconds(unnest(range(0, 60, 5)))
              AS window_start
    FROM countable_rows
)
GROUP BY window_start, ad_id
HAVING impressions > 0
