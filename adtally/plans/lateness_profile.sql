SELECT kind, allowance_seconds, count(*) AS n_rows,
       count(*) FILTER (ts + to_seconds(allowance_seconds) < frontier) AS late_rows,
       late_rows / n_rows AS late_share
FROM (
    SELECT kind, ts, unnest([0, 5, 20, 60, 600, 3600, 86400]) AS allowance_seconds,
           max(least(ts, arrived_at)) OVER (
               ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS frontier
    FROM countable_rows
)
GROUP BY kind, allowance_seconds
