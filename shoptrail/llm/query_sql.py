"""Reference implementations of some of the predefined queries in plain DuckDB SQL.

These statements are used only by tests and are written for clarity, not for scale.
"""

EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    doc_id = keep_id AS kept,
    text_sha256
FROM hashed
"""

URL_VERDICTS_SQL = r"""
WITH split AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(site_verdict, site, start) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
)
SELECT page_id, host, path, site || start AS rule,
    coalesce(site_verdict, if(
        regexp_matches(path, '/(wp-admin|cgi-bin)/|(/wp-login\.php|\.exe|\.mp[34])$'),
        'block', 'allow'
    )) AS verdict
FROM split
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || start) DESC) = 1
"""
