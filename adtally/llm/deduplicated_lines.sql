WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, coalesce(string_split(text, chr(10)), [NULL]) AS parts FROM documents)
), windows AS (
    SELECT doc_id, place, list(trim(line, ' ' || chr(9) || chr(13))) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), repeats AS (
    SELECT doc_id, place, len(content) = 3
        AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), marks AS (
    SELECT doc_id, place,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS covered
    FROM repeats
)
SELECT doc_id, count(covered)::INT AS n_lines, count(*) FILTER (covered)::INT AS n_removed,
    if(count(line) = 0, NULL,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (covered IS NOT TRUE), '')) AS text
FROM lines LEFT JOIN marks USING (doc_id, place)
GROUP BY doc_id
