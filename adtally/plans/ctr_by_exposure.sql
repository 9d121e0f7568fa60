SELECT ad_id, least(place, 10)::INT AS exposure, count(*) AS impressions,
       count(*) FILTER (clicked) AS clicked_impressions, clicked_impressions / impressions AS ctr
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts, seq) AS place
    FROM impression_outcomes
)
GROUP BY 1, 2
