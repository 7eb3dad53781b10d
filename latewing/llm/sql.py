"""Brute-force DuckDB reference queries for the two deduplication operators with exact results."""

from string import ascii_lowercase, ascii_uppercase

# Compare every pair of documents that share a shingle, using the unhashed shingle text.
NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(
               translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT node, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT node, count(*) AS size FROM shingles GROUP BY node
), links AS MATERIALIZED (
    SELECT a.node, b.node AS partner
    FROM (FROM shingles JOIN sizes USING (node)) a
    JOIN (FROM shingles JOIN sizes USING (node)) b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached (node, doc_id) AS (
    SELECT node, doc_id FROM texts
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (node)
)
SELECT texts.doc_id, coalesce(size, 0) AS n_shingles, min(reached.doc_id) AS component_id
FROM texts JOIN reached USING (node) LEFT JOIN sizes USING (node)
GROUP BY node, texts.doc_id, size
"""

# Count every 200-byte window of the hex-encoded text (two digits per byte). Split texts into
# overlapping blocks first, because the cost of substr grows linearly with its start offset.
EXACT_REPEAT_REMOVAL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, strlen(coalesce(text, '')) AS n_bytes,
           hex(encode(coalesce(text, ''))) AS digits
    FROM documents
), blocks AS MATERIALIZED (
    SELECT node, base, substr(digits, 2 * base + 1, 2 * (500 + 199)) AS digits
    FROM (SELECT node, digits, unnest(range(0, n_bytes, 500)) AS base FROM texts)
), windows AS MATERIALIZED (
    SELECT node, base + step AS place, md5_number(substr(digits, 2 * step + 1, 400)) AS content
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 199)) AS step FROM blocks)
), repeated AS (
    SELECT node, place,
           lag(place + 200) OVER (PARTITION BY node ORDER BY place) AS covered
    FROM windows
    WHERE content IN (SELECT content FROM windows GROUP BY content HAVING count(*) > 1)
), gaps AS (
    SELECT node, coalesce(covered, 0) AS low, place AS high
    FROM repeated
    WHERE covered IS NULL OR covered < place
    UNION ALL
    SELECT node, coalesce(max(place) + 200, 0), n_bytes
    FROM texts LEFT JOIN repeated USING (node)
    GROUP BY node, n_bytes
)
SELECT doc_id, n_bytes, (n_bytes - sum(high - low))::BIGINT AS n_removed, count(*) - 1 AS n_spans,
       sha256(unhex(string_agg(substr(digits, 2 * low + 1, 2 * (high - low)), '' ORDER BY low)))
           AS kept_sha256
FROM texts JOIN gaps USING (node)
GROUP BY node, doc_id, n_bytes
"""
