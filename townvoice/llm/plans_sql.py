"""Straightforward DuckDB reference queries that define the expected output of the `plans` reports."""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 13) AS size
    FROM benchmark
),
item_windows AS (
    SELECT item_id, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0)
),
doc_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[n:n + size - 1], ' ')
                FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM doc_windows JOIN item_windows USING (passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS covered, count(DISTINCT item_id) AS found,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit, coalesce(found, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

RELATED_DOCUMENTS = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
corpus AS (SELECT count(*) AS size, avg(len(words)) AS mean_length FROM docs),
postings AS (
    SELECT doc_id, term, length, count(*) AS repeats, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT doc_id, len(words) AS length, unnest(words) AS term FROM docs)
    GROUP BY doc_id, term, length
),
impacts AS (
    SELECT doc_id, term,
        ln(1 + (size - holders + 0.5) / (holders + 0.5)) * repeats * 2.2
            / (repeats + 1.2 * (0.25 + 0.75 * length / mean_length)) AS impact
    FROM postings, corpus
),
scores AS (
    SELECT asking.doc_id AS query_id, impacts.doc_id, sum(ceil(impact * 2 ** 28)) / 2 ** 28 AS score
    FROM postings AS asking JOIN impacts USING (term)
    WHERE asking.doc_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores
QUALIFY rank <= 10
"""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([array_to_string(words[n:n + 49], ' ')
                FOR n IN range(1, len(words) - 48)]) AS passage
    FROM docs
),
later AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
        ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(size, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

REPEATED_LINES = r"""
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM docs)
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""
