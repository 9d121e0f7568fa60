SELECT *, clicks / nullif(impressions, 0) AS ctr,
       sum(clicks) OVER so_far / nullif(sum(impressions) OVER so_far, 0) AS ctr_to_date
FROM (
    SELECT campaign_id, date_trunc('minute', ts) AS minute_start,
           count(*) FILTER (NOT is_click) AS impressions, count(*) FILTER (is_click) AS clicks
    FROM topic_events LEFT JOIN ad_catalog USING (ad_id)
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY campaign_id ORDER BY minute_start)
