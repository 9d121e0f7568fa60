SELECT ad_id, count(*) AS delays, avg(delay) AS mean_seconds,
       min(delay) FILTER (share >= 0.5) AS p50_seconds,
       min(delay) FILTER (share >= 0.9) AS p90_seconds,
       min(delay) FILTER (share >= 0.99) AS p99_seconds,
       count(*) FILTER (delay < 60) / count(*) AS share_under_60s
FROM (SELECT *, cume_dist() OVER (PARTITION BY ad_id ORDER BY delay) AS share FROM click_delays)
GROUP BY ad_id
