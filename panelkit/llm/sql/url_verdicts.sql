-- Every page with the longest rule that fits its host and path.
WITH rules(rule_host, rule_path, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id, if(url LIKE '%://%', split_part(split_part(url[strpos(url, '://') + 3:], '#', 1), '?', 1), '') AS address
    FROM pages
), urls AS (
    SELECT page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(split_part(address, '/', 1)) + 1:] AS path
    FROM addresses
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
