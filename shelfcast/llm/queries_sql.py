"""DuckDB equivalents of the corpus queries expressible in SQL, used as references in tests."""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

_NUMBERED_CTE = """numbered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS n, doc_id, text FROM documents)"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE {_NUMBERED_CTE},
split AS (SELECT n, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM numbered),
shingles AS MATERIALIZED (
    SELECT DISTINCT n, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT n, count(*) AS size FROM shingles GROUP BY n),
shared AS (
    SELECT a.n AS a, b.n AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.n <> b.n GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.n = a JOIN sizes y ON y.n = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)),
reach(n, other) AS (
    SELECT n, n FROM numbered UNION SELECT n, b FROM reach JOIN links ON a = other)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    (SELECT min(o.doc_id) FROM reach r JOIN numbered o ON o.n = r.other WHERE r.n = d.n)
        AS component_id,
    (SELECT count(*) FROM links WHERE a = d.n) AS n_links
FROM numbered d LEFT JOIN sizes USING (n)
"""

EXACT_DUPLICATES = rf"""
WITH {_NUMBERED_CTE},
bare AS (
    SELECT n, doc_id, length(coalesce(text, '')) AS points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM numbered)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(bare) AS text_sha256
FROM bare WINDOW ranked AS (PARTITION BY bare ORDER BY points DESC, n)
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH {_NUMBERED_CTE},
texts AS MATERIALIZED (SELECT n, doc_id, {_WORDS_SQL} AS words FROM numbered),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 8, 2)),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM items WHERE len(words) > 0),
places AS (
    SELECT n, unnest(range(1, len(words) - size + 2)) AS first, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT n, item_id, unnest(range(first, first + size)) AS word
    FROM places JOIN windows USING (phrase)),
found AS (
    SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.n IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (n)
"""

# Omits the CRC32 text checksum, which DuckDB does not support and which is only a tiebreaker.
BALANCED_SHARDS = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
placed AS (
    SELECT doc_id, size, row_number() OVER so_far AS n,
        ((2 * sum(size) OVER so_far - size) * 24 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized WINDOW so_far AS (ORDER BY doc_id NULLS LAST, size ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, 'bytes' AS law, shard, n - min(n) OVER (PARTITION BY shard) AS slot,
    NULL::INTEGER AS grown_shard
FROM placed
"""
