WITH series AS (
    SELECT *, unnest([10, 100, 1000, 10000]) AS inverse_alpha
    FROM (
        SELECT ad_id, count(*) - 1 AS scored,
               list({'c': clicked::DOUBLE, 'i': 0::DOUBLE, 'error': 0::DOUBLE}
                    ORDER BY ts, seq, clicked) AS signals
        FROM stored_signals
        GROUP BY ad_id
    )
    WHERE scored > 0
)
SELECT ad_id, inverse_alpha, scored, list_reduce(
    signals,
    lambda ma, signal: {
        'c': ma.c * (1 - 1 / inverse_alpha) + signal.c / inverse_alpha,
        'i': ma.i * (1 - 1 / inverse_alpha) + (1 - signal.c) / inverse_alpha,
        'error': ma.error + coalesce(pow(signal.c - ma.c / nullif(ma.c + ma.i, 0), 2), 0)
    },
    {'c': 0::DOUBLE, 'i': 0::DOUBLE, 'error': 0::DOUBLE}
).error / scored AS mean_squared_error
FROM series
