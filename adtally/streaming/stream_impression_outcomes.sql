SELECT i.seq, i.user_id, i.ad_id, i.ts, count(c.seq) AS clicks,
       first(c.seq ORDER BY c.ts, c.seq) AS first_click_seq
FROM topic_events i LEFT JOIN topic_events c
  ON c.is_click AND c.user_id = i.user_id AND c.ad_id = i.ad_id
 AND c.ts BETWEEN i.ts - INTERVAL 60 SECOND AND i.ts + INTERVAL 60 SECOND
WHERE NOT i.is_click
GROUP BY ALL
