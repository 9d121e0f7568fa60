SELECT ad_id,
       count(*) FILTER (of_user > 1) AS matches,
       count(*) FILTER (of_kind = 1 AND of_ad > 1) AS paired,
       count(*) FILTER (of_kind > 1 AND NOT is_click) AS repeat_impressions,
       count(*) FILTER (of_kind > 1 AND is_click) AS repeat_clicks,
       count(*) FILTER (of_ad = 1 AND of_user > 1) AS other_ad
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS of_user,
           row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts, seq) AS of_ad,
           row_number() OVER (PARTITION BY user_id, ad_id, kind ORDER BY ts, seq) AS of_kind
    FROM distinct_events
)
GROUP BY ad_id
