"""What three of the corpus queries return, stated a second time in plain DuckDB SQL.

The statements favour being obviously right over being fast, and the tests use them as an independent check.
"""

QUALITY_VERDICTS = r"""
WITH cut AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i] || ' ' || words[i + 1] || ' ' || words[i + 2] FOR i IN range(1, len(words) - 1)]) AS content
    FROM cut),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(3) AS steps(step)
    GROUP BY doc_id),
checked AS (
    SELECT doc_id, host, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           concat_ws(',', if(n_words < 50, 'too_short', NULL), if(2 * n_repeat_words > n_words, 'repetitive', NULL),
                     if(10 * n_symbols > n_words, 'symbol_heavy', NULL),
                     if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL)) AS failed_rules
    FROM cut LEFT JOIN repeats USING (doc_id)),
hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed_rules <> '') AS k, sum(k) OVER () / sum(n) OVER () AS mean
    FROM checked WHERE host IS NOT NULL GROUP BY host),
shrunk AS (
    SELECT host, mean,
           (sum(n * (k / n - mean) ** 2) OVER () / (mean * (1 - mean)) - (count(*) OVER () - 1))
               / (sum(n) OVER () - sum(n * n) OVER () / sum(n) OVER () - (count(*) OVER () - 1)) AS correlation,
           1 / if(isfinite(correlation), least(greatest(correlation, 1e-6), 0.5), 1e-6) - 1 AS strength,
           (k + mean * strength) / (n + strength) AS host_rate,
           sqrt(host_rate * (1 - host_rate) / (n + strength + 1)) AS deviation,
           host_rate > 0.5 AND host_rate - 2 * deviation > mean AS rejected
    FROM hosts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AND rejected IS NOT TRUE AS kept,
       failed_rules, host, host_rate, rejected IS TRUE AS host_rejected
FROM checked LEFT JOIN shrunk USING (host)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE cut AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
          FROM (SELECT doc_id, unnest(words[:greatest(len(words) - 1, 1)]) AS word, unnest(words[2:]) AS next_word
                FROM cut))),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON found = one)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(found) AS component_id, doc_id = min(found) AS kept,
       count(*) AS component_size
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
GROUP BY doc_id, size
"""

ARCHIVED_PAGES = """
WITH sized AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM sized
"""
