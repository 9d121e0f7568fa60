SELECT c.seq AS click_seq, c.user_id, c.ad_id,
       CASE WHEN i.ts <= c.ts THEN 'attributed' WHEN i.ts > c.ts THEN 'click_first'
            ELSE 'orphan' END AS status,
       i.seq AS impression_seq, (epoch_us(c.ts) - epoch_us(i.ts)) / 1e6 AS delay_seconds
FROM distinct_events c LEFT JOIN distinct_events i
  ON c.user_id = i.user_id AND c.ad_id = i.ad_id AND NOT i.is_click
 AND i.ts BETWEEN c.ts - INTERVAL 30 MINUTE AND c.ts + INTERVAL 60 SECOND
WHERE c.is_click
QUALIFY row_number() OVER (
    PARTITION BY c.seq ORDER BY i.ts > c.ts, abs(delay_seconds), if(i.ts > c.ts, i.seq, -i.seq)
) = 1
