SELECT ad_id, count(*) AS signals,
       count(*) FILTER (
           2 * epoch_us(ts) < (SELECT epoch_us(min(r.ts)) + epoch_us(max(r.ts)) FROM records r)
       ) AS signals_before_stop,
       arg_max(click_ma, n) AS click_ma, arg_max(impression_ma, n) AS impression_ma
FROM smoothed
WHERE source = 'topics'
GROUP BY ad_id
