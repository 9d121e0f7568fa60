WITH viewers AS (
    SELECT user_id, ad_id, count(*) OVER (PARTITION BY ad_id) AS reach FROM viewer_counts
)
SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, a.reach AS viewers_a, b.reach AS viewers_b,
       count(*) AS shared_viewers, count(*) / (a.reach + b.reach - count(*)) AS jaccard
FROM viewers a JOIN viewers b ON a.user_id = b.user_id AND a.ad_id < b.ad_id
GROUP BY 1, 2, 3, 4
