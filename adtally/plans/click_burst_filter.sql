WITH clicks AS (
    SELECT * FROM distinct_events WHERE is_click
),
verdicts AS (
    SELECT c.seq,
           CASE
               WHEN count(e.seq) >= 5 THEN 'burst'
               WHEN bool_or(e.ad_id = c.ad_id AND e.ts >= c.ts - INTERVAL 2 SECOND) THEN 'double'
               ELSE 'valid'
           END AS verdict
    FROM clicks c LEFT JOIN clicks e
      ON e.user_id = c.user_id AND (e.ts, e.seq) < (c.ts, c.seq)
     AND e.ts >= c.ts - INTERVAL 60 SECOND
    GROUP BY c.seq
)
SELECT ad_id, count(*) FILTER (NOT is_click) AS impressions,
       count(*) FILTER (verdict = 'burst') AS burst_clicks,
       count(*) FILTER (verdict = 'double') AS double_clicks,
       count(*) FILTER (verdict = 'valid') AS valid_clicks,
       count(verdict) / nullif(impressions, 0) AS raw_ctr,
       valid_clicks / nullif(impressions, 0) AS valid_ctr
FROM distinct_events LEFT JOIN verdicts USING (seq)
GROUP BY ad_id
