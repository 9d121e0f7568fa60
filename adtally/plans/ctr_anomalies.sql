WITH hours AS (
    SELECT ad_id, date_trunc('hour', ts) AS hour_start,
           count(*) FILTER (NOT is_click) AS impressions, count(*) FILTER (is_click) AS clicks
    FROM countable_rows
    GROUP BY ALL
),
tested AS (
    SELECT h.ad_id, h.hour_start, h.impressions, h.clicks,
           h.impressions * sum(b.clicks) / sum(b.impressions) AS expected_clicks
    FROM hours h JOIN hours b
      ON h.ad_id = b.ad_id
     AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
    GROUP BY 1, 2, 3, 4
    HAVING h.impressions >= 5 AND sum(b.impressions) >= 10 AND sum(b.clicks) >= 1
)
SELECT *, (clicks - expected_clicks) / sqrt(expected_clicks) AS z,
       if(z > 0, 'high', 'low') AS direction
FROM tested
WHERE abs(z) > 3.29
