SELECT *, date_diff('second', lag(batch_start) OVER (ORDER BY batch_start), batch_start) - 1
          AS idle_seconds
FROM (
    SELECT time_bucket(INTERVAL 1 SECOND, ts) AS batch_start,
           count(*) FILTER (kind = 'impression') AS impressions,
           count(*) FILTER (kind = 'click') AS clicks,
           count(*) FILTER (ad_id IS NULL) AS malformed,
           coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes
    FROM records
    GROUP BY 1
)
