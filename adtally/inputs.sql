-- The cleaned inputs that all statements share. Times are UTC, without a zone.
WITH
logs AS (
    SELECT 'impression' AS kind, seq, ts, payload FROM impression_log
    UNION ALL
    SELECT 'click', seq, ts, payload FROM click_log
),
-- The pattern cuts hex digits into UTF-8 sequences, whole or broken off; broken ones become U+FFFD.
decoded AS (
    SELECT kind, seq, make_timestamp(epoch_us(ts)) AS ts, payload, coalesce(
        try(decode(payload)),
        array_to_string(list_transform(
            regexp_extract_all(
                hex(payload),
                '(C[2-9A-F]|D.)([89AB].)?'
                || '|E0([AB].([89AB].)?)?|ED([89].([89AB].)?)?|E.([89AB].){0,2}'
                || '|F0([9AB].([89AB].){0,2})?|F[1-3]([89AB].){0,3}|F4(8.([89AB].){0,2})?|..'
            ),
            lambda digits: coalesce(try(decode(unhex(digits))), chr(65533))
        ), '')
    ) AS text
    FROM logs
),
records AS (
    SELECT *, split_part(text, ',', 1) AS user_id, string_split(rtrim(text, ','), ',') AS fields,
           fields[2] AS ad_id
    FROM decoded
),
topic_events AS (
    SELECT kind, kind = 'click' AS is_click, seq, user_id, ad_id, ts
    FROM records
    WHERE ad_id IS NOT NULL
),
topic_windows AS (
    SELECT *, window_start + INTERVAL 60 SECOND AS window_end
    FROM (
        SELECT *, time_bucket(INTERVAL 5 SECOND, ts) - to_seconds(unnest(range(0, 60, 5)))
                  AS window_start
        FROM records
    )
),
topic_window_counts AS (
    SELECT window_start, window_end, ad_id,
           count(*) FILTER (kind = 'impression') AS impressions,
           count(*) FILTER (kind = 'click') AS clicks
    FROM topic_windows
    WHERE ad_id IS NOT NULL
    GROUP BY ALL
),
topic_signals AS (
    SELECT kind, is_click, seq, false AS clicked, ad_id, ts FROM topic_events WHERE NOT is_click
    UNION ALL
    SELECT kind, is_click, seq, true, ad_id, ts FROM topic_events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, is_click, seq) > 1
),
history AS (
    SELECT seq, user_id, ad_id, kind, kind = 'click' AS is_click,
           make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM ad_events
),
countable_rows AS (
    SELECT * FROM history
    WHERE kind IN ('impression', 'click') AND ad_id IS NOT NULL AND ts IS NOT NULL
),
distinct_events AS (
    SELECT DISTINCT * FROM countable_rows WHERE user_id IS NOT NULL
),
history_signals AS (
    SELECT seq, false AS clicked, ad_id, ts FROM distinct_events WHERE NOT is_click
    UNION ALL
    SELECT seq, true, ad_id, ts FROM distinct_events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) > 1
),
viewer_counts AS (
    SELECT user_id, ad_id, count(*) FILTER (NOT is_click) AS impressions,
           count(*) FILTER (is_click) AS clicks
    FROM distinct_events
    GROUP BY ALL
    HAVING impressions > 0
),
impression_outcomes AS (
    SELECT *, coalesce(
        lead(is_click) OVER pair AND lead(ts) OVER pair <= ts + INTERVAL 30 MINUTE, false
    ) AS clicked
    FROM distinct_events
    WINDOW pair AS (PARTITION BY user_id, ad_id ORDER BY ts, is_click, seq)
    QUALIFY NOT is_click
),
click_delays AS (
    SELECT c.seq, c.ad_id, c.ts, min(epoch_us(c.ts) - epoch_us(i.ts)) / 1e6 AS delay
    FROM distinct_events c JOIN distinct_events i USING (user_id, ad_id)
    WHERE c.is_click AND NOT i.is_click AND i.ts BETWEEN c.ts - INTERVAL 30 MINUTE AND c.ts
    GROUP BY ALL
),
stored_signals AS (
    SELECT DISTINCT seq, clicked, ad_id, make_timestamp(epoch_us(ts)) AS ts
    FROM ad_signals
    WHERE ad_id IS NOT NULL
),
-- The moving averages in closed form, which holds up to about 700,000 signals per ad.
smoothed AS NOT MATERIALIZED (
    SELECT *, click_ma / nullif(impression_ma, 0) AS ctr
    FROM (
        SELECT *,
               0.001 * sum(if(clicked, gain, 0)) OVER so_far / gain AS click_ma,
               0.001 * sum(if(clicked, 0, gain)) OVER so_far / gain AS impression_ma
        FROM (
            SELECT *,
                   row_number() OVER (
                       PARTITION BY source, ad_id ORDER BY ts, is_click, seq, clicked
                   ) AS n,
                   pow(0.999::DOUBLE, -n) AS gain
            FROM (
                SELECT 'topics' AS source, * FROM topic_signals
                UNION ALL BY NAME SELECT 'history' AS source, * FROM history_signals
                UNION ALL BY NAME SELECT 'stored' AS source, * FROM stored_signals
            )
        )
        WINDOW so_far AS (PARTITION BY source, ad_id ORDER BY n)
    )
)
