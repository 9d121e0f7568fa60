WITH ads AS (
    SELECT ad_id, campaign_id, count(*) AS viewers, count(*) FILTER (clicks > 0) AS clickers
    FROM viewer_counts JOIN ad_catalog USING (ad_id)
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
),
controls AS (
    SELECT * FROM ads
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY viewers DESC, ad_id) = 1
)
SELECT * EXCLUDE (pooled)
FROM (
    SELECT a.ad_id, campaign_id, c.ad_id AS control_ad, a.viewers, a.clickers,
           a.clickers / a.viewers AS user_ctr, c.clickers / c.viewers AS control_ctr,
           (a.clickers + c.clickers) / (a.viewers + c.viewers) AS pooled,
           (user_ctr - control_ctr)
               / nullif(sqrt(pooled * (1 - pooled) * (1 / a.viewers + 1 / c.viewers)), 0) AS z,
           coalesce(abs(z) > 1.96, false) AS significant
    FROM ads a JOIN controls c USING (campaign_id)
    WHERE a.ad_id != c.ad_id
)
