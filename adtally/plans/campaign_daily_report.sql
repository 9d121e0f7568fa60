WITH tagged AS (
    SELECT *, ts::DATE AS event_date,
           count(*) FILTER (is_click) OVER (PARTITION BY ad_id, ts::DATE) AS ad_clicks
    FROM countable_rows LEFT JOIN ad_catalog USING (ad_id)
),
days AS (
    SELECT campaign_id, event_date, count(*) FILTER (NOT is_click) AS impressions,
           count(*) FILTER (is_click) AS clicks, count(DISTINCT ad_id) AS ads,
           count(DISTINCT user_id) AS users, clicks / nullif(impressions, 0) AS ctr,
           first(ad_id ORDER BY ad_clicks DESC, ad_id) FILTER (ad_clicks > 0) AS top_ad
    FROM tagged
    GROUP BY campaign_id, event_date
)
SELECT d.* EXCLUDE (top_ad), p.ctr AS previous_ctr, d.top_ad
FROM days d LEFT JOIN days p
  ON d.campaign_id IS NOT DISTINCT FROM p.campaign_id AND p.event_date = d.event_date - 1
