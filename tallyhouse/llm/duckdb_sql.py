"""DuckDB reference implementations of the corpus queries, as far as SQL can express them."""

_ALPHANUMERIC_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAPS = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT item, width, unnest(list_transform(range(1, len(words) - width + 2),
                   lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
        FROM (SELECT *, least(len(words), 10) AS width FROM items WHERE len(words) > 0)),
    places AS (
        SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM docs)),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word
        FROM (SELECT doc_id, place, width, array_to_string(next[:width], ' ') AS phrase
              FROM places, (SELECT DISTINCT width FROM windows))
        JOIN windows USING (width, phrase)),
    found AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS quoted
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(len(quoted), 0) AS n_items,
           sha256(coalesce(array_to_string(quoted, ','), '')) AS items_sha256,
           quoted IS NOT NULL AS contaminated
    FROM docs LEFT JOIN found USING (doc_id)"""
