WITH RECURSIVE slots AS (
    SELECT DISTINCT user_id, ad_id, time_bucket(INTERVAL 1 SECOND, ts) AS slot_start
    FROM distinct_events
    WHERE is_click
),
linked AS (
    SELECT a.user_id, b.user_id AS other
    FROM slots a JOIN slots b USING (ad_id, slot_start)
    WHERE a.user_id != b.user_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
reachable AS (
    SELECT user_id, user_id AS member FROM linked
    UNION
    SELECT reachable.user_id, other FROM reachable JOIN linked ON member = linked.user_id
)
SELECT user_id, min(member) AS ring_id, count(*) AS ring_size, links
FROM reachable JOIN (SELECT user_id, count(*) AS links FROM linked GROUP BY user_id) USING (user_id)
GROUP BY user_id, links
