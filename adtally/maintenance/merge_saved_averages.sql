WITH added AS (
    SELECT ad_id, count(*) AS n, max(ts) AS last_ts,
           sum(weight) FILTER (clicked) AS click_gain,
           sum(weight) FILTER (NOT clicked) AS impression_gain
    FROM (
        SELECT *, 0.001 * pow(0.999::DOUBLE, row_number() OVER newest_first - 1) AS weight
        FROM stored_signals LEFT JOIN saved_averages USING (ad_id)
        WHERE saved_at IS NULL OR epoch_us(ts) > epoch_us(saved_at)
        WINDOW newest_first AS (PARTITION BY ad_id ORDER BY ts DESC, seq DESC, clicked DESC)
    )
    GROUP BY ad_id
),
merged AS (
    SELECT ad_id, coalesce(n, 0) AS new_signals, pow(0.999::DOUBLE, new_signals) AS decay,
           coalesce(click_ma * decay, 0) + coalesce(click_gain, 0) AS clicks,
           coalesce(impression_ma * decay, 0) + coalesce(impression_gain, 0) AS impressions,
           coalesce(last_ts, make_timestamp(epoch_us(saved_at))) AS applied_until,
           CASE WHEN saved_at IS NULL THEN 'inserted' WHEN n IS NULL THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM saved_averages FULL JOIN added USING (ad_id)
)
SELECT ad_id, clicks AS click_ma, impressions AS impression_ma,
       clicks / nullif(impressions, 0) AS ctr, applied_until AS saved_at, new_signals, action
FROM merged
