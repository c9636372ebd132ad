WITH rules(rule_verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id, if(url LIKE '%://%', url[strpos(url, '://') + 3:], '') AS rest,
        translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(rest[length(host) + 1:], '^[^?#]*') AS path,
        regexp_matches(host, '(^|[.@])(ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org)\.?(:\d*)?$') AS listed
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(rule_verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM parsed LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, rule_verdict FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
