WITH days AS (
    SELECT day, ad_id, impressions / total AS share, clicks / nullif(impressions, 0) AS ctr,
           clicks / total AS part
    FROM (
        SELECT ts::DATE AS day, ad_id, count(*) FILTER (NOT is_click) AS impressions,
               count(*) FILTER (is_click) AS clicks,
               sum(impressions) OVER (PARTITION BY day) AS total
        FROM countable_rows
        GROUP BY 1, 2
    )
    WHERE total > 0
)
SELECT coalesce(d.day, p.day + 1) AS event_date, coalesce(d.ad_id, p.ad_id) AS ad_id,
       coalesce(d.share, 0) AS share, d.ctr, coalesce(p.share, 0) AS previous_share,
       p.ctr AS previous_ctr,
       coalesce((d.ctr - p.ctr) * (d.share + p.share) / 2, 0) AS rate_effect,
       coalesce(d.part, 0) - coalesce(p.part, 0) - rate_effect AS mix_effect
FROM days d FULL JOIN days p ON p.ad_id = d.ad_id AND p.day = d.day - 1
WHERE coalesce(d.day, p.day + 1) IN (SELECT day FROM days INTERSECT SELECT day + 1 FROM days)
