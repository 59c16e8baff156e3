"""DuckDB reference SQL that computes the expected results of the exact corpus queries."""

from __future__ import annotations

_WORDS = (
    "regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',"
    r" 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item, size, array_to_string(words[place:place + size - 1], ' ') AS passage
    FROM (SELECT *, least(10, len(words)) AS size FROM items WHERE len(words) > 0),
        unnest(range(1, len(words) - size + 2)) AS places(place)),
passages AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[p:p + size - 1], ' ')
                FOR p IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS word
          FROM passages JOIN windows USING (size, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""
