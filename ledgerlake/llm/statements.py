"""DuckDB queries over the corpus tables, for job logic that can be expressed in plain SQL."""

URL_RULE_MATCHES_SQL = """
    WITH rules (verdict, host, path) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
               ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'),
               ('block', 'com', '/de/')
    ), urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
    FROM urls LEFT JOIN rules
        ON (urls.host = rules.host OR ends_with(urls.host, '.' || rules.host))
        AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

TEXT_MEASURES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               list_filter(string_split(body, chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), runs AS (
        SELECT doc_id, place,
               word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS run
        FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, count(DISTINCT place + step) AS covered
        FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
             range(3) AS steps (step)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeated USING (doc_id)
"""
