SELECT ad_id, count(*) FILTER (NOT clicked) AS impressions, count(*) FILTER (clicked) AS matches,
       max(ts) AS last_ts, arg_max(click_ma, n) AS click_ma,
       arg_max(impression_ma, n) AS impression_ma, arg_max_null(ctr, n) AS ctr
FROM smoothed
WHERE source = 'stored'
GROUP BY ad_id
