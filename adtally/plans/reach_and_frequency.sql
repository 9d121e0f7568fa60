SELECT ad_id, sum(shown)::BIGINT AS impressions, count(*) AS viewers,
       count(*) FILTER (clicks > 0) AS clickers, count(*) FILTER (shown >= 3) AS viewers_3plus,
       count(*) FILTER (ads_seen = 1) AS exclusive_viewers,
       impressions / viewers AS frequency, clickers / viewers AS user_ctr
FROM (
    SELECT ad_id, impressions AS shown, clicks, count(*) OVER (PARTITION BY user_id) AS ads_seen
    FROM viewer_counts
)
GROUP BY ad_id
