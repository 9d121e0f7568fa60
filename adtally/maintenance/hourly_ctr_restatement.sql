SELECT ad_id, hour_start, load_date, (row_number() OVER loads)::INT AS version,
       (sum(shown) OVER loads)::BIGINT AS impressions, (sum(clicked) OVER loads)::BIGINT AS clicks,
       clicks / nullif(impressions, 0) AS ctr, lead(load_date) OVER loads IS NULL AS is_latest
FROM (
    SELECT ad_id, date_trunc('hour', ts) AS hour_start, arrived_at::DATE AS load_date,
           count(*) FILTER (NOT is_click) AS shown, count(*) FILTER (is_click) AS clicked
    FROM countable_rows
    GROUP BY ALL
)
WINDOW loads AS (PARTITION BY ad_id, hour_start ORDER BY load_date)
