SELECT ad_id, cap,
       count(*) FILTER (place <= cap) AS kept_impressions,
       count(*) FILTER (place <= cap AND clicked) AS kept_clicks,
       count(*) FILTER (place > cap) AS saved_impressions,
       count(*) FILTER (place > cap AND clicked) AS lost_clicks,
       kept_clicks / kept_impressions AS capped_ctr
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts, seq) AS place,
           unnest(range(1, 11)) AS cap
    FROM impression_outcomes
)
GROUP BY ad_id, cap
