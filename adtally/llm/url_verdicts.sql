WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT p.*, r.host || r.path AS rule, r.verdict,
        list_max(list_intersect(regexp_extract_all(p.host, '[a-z]+'), ['ads', 'adult', 'bets',
            'betting', 'casino', 'pills', 'poker', 'porn', 'spam', 'viagra', 'xxx'])) AS word
    FROM parts p
    LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, word, NULL) AS banned_word
FROM ruled
