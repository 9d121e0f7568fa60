SELECT arrived_at::DATE AS arrival_date,
       count(*) AS n_rows,
       count(*) - count(DISTINCT seq) AS repeated_rows,
       count(*) FILTER (user_id IS NULL) AS null_user,
       count(*) FILTER (ad_id IS NULL) AS null_ad,
       count(*) FILTER (ts IS NULL) AS null_ts,
       count(*) FILTER (kind IS NULL OR kind NOT IN ('impression', 'click')) AS bad_kind,
       count(*) FILTER (ts > arrived_at) AS future_ts,
       count(ad_id) FILTER (ad_id NOT IN (SELECT ad_id FROM ad_catalog)) AS unknown_ad
FROM history
GROUP BY 1
