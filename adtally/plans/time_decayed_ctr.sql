SELECT ad_id,
       coalesce(sum(weight) FILTER (NOT is_click AND weight >= 1e-100), 0) AS impression_weight,
       coalesce(sum(weight) FILTER (is_click AND weight >= 1e-100), 0) AS click_weight,
       click_weight / nullif(impression_weight, 0) AS ctr
FROM (
    SELECT *, pow(
        0.5, greatest((SELECT epoch_us(max(arrived_at)) FROM history) - epoch_us(ts), 0) / 3.6e9 / 6
    ) AS weight
    FROM countable_rows
)
GROUP BY ad_id
