WITH loads AS (
    SELECT DISTINCT arrived_at::DATE AS load_date FROM history
),
fates AS (
    SELECT ad_id, ts::DATE AS event_date, is_click, (
        SELECT min(load_date) FROM loads WHERE load_date >= greatest(arrived_at::DATE, ts::DATE + 3)
    ) AS folded_on
    FROM countable_rows
)
SELECT ad_id, event_date, count(*) FILTER (NOT is_click) AS impressions,
       count(*) FILTER (is_click) AS clicks, clicks / nullif(impressions, 0) AS ctr,
       count(*) FILTER (folded_on IS NULL) AS raw_rows,
       min(folded_on) AS first_folded_on, max(folded_on) AS last_folded_on
FROM fates
GROUP BY ad_id, event_date
