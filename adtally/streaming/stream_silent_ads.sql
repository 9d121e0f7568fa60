SELECT ad_id, ts AS silent_from, lead(ts) OVER (PARTITION BY ad_id ORDER BY ts) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(ts) OVER ())) - epoch_us(ts)) / 1e6 AS silent_seconds
FROM topic_events
WHERE NOT is_click
QUALIFY silent_seconds > 60
