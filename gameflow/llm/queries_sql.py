"""DuckDB reference queries for the parts of the corpus job results that SQL can express."""

from gameflow.llm.url_filter import BLOCKED_HOST_WORDS

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest,
           strlen(payload) >= 1000 AND largest IS DISTINCT FROM page_id AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, largest, NULL) AS refers_to, true AS is_intact
FROM payloads
"""

URL_VERDICTS = f"""
WITH site_rules (domain, prefix, ruling) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
addresses AS (
    SELECT page_id, if(contains(url, '://'), url[instr(url, '://') + 3:], '') AS rest,
           split_part(split_part(rest, '#', 1), '?', 1) AS address,
           translate(split_part(address, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(host) + 1:] AS path,
           list_has_any(regexp_extract_all(host, '[a-z0-9]+'), {BLOCKED_HOST_WORDS}) AS is_unwanted
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(ruling, if(is_unwanted, 'block', 'allow')) AS verdict
FROM addresses
LEFT JOIN site_rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

QUALITY_COUNTS = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS run
    FROM placed
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS size
    FROM repeated, range(8) AS steps (step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(size, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""
