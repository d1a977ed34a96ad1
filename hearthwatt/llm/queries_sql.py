"""DuckDB reference queries for the reports whose columns can all be reproduced exactly in SQL."""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, width = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS list
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(list[place:place + 2], ' ') FOR place IN range(1, greatest(len(list) - 1, 2))]
    ) AS shingle
    FROM words
    WHERE len(list) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
