"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
item_starts AS (
    SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start
    FROM items WHERE len(words) > 0),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           array_to_string(words[start : start + 9], ' ') AS phrase
    FROM item_starts),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_WORDS} AS words FROM documents),
phrases AS (
    SELECT number, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i : i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT number, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM phrases JOIN windows USING (size, phrase))
SELECT any_value(doc_id) AS doc_id,
       any_value(n_words) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT number, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (number)
GROUP BY number
"""
