SELECT grain, period_start, ad_id, count(*) FILTER (NOT is_click) AS impressions,
       count(*) FILTER (is_click) AS clicks, clicks / nullif(impressions, 0) AS ctr
FROM (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
           unnest([date_trunc('hour', ts), date_trunc('day', ts), NULL]) AS period_start
    FROM countable_rows
)
GROUP BY grain, period_start, ROLLUP (ad_id)
