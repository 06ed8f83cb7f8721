"""DuckDB SQL for the queries that are fully expressible in SQL, run against views of the tables."""

_NUMBERED_DOCS = "SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text FROM documents"
_NORMALISED_WORDS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_UNNEST_WORDS = "unnest(words) AS word, generate_subscripts(words, 1) AS place"
_NGRAM_WINDOW = """WINDOW ahead AS (
    PARTITION BY row, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)"""
_NGRAM = (
    "CASE WHEN count(*) OVER ahead = size THEN string_agg(word, ' ') OVER ahead END"
)

WORDS_OUTSIDE_REPEATS = rf"""
    WITH texts AS MATERIALIZED (
        SELECT row, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
        FROM ({_NUMBERED_DOCS})),
    words AS (SELECT row, 35 AS size, {_UNNEST_WORDS} FROM texts),
    windows AS (SELECT *, {_NGRAM} AS phrase FROM words {_NGRAM_WINDOW}),
    starts AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS opens FROM windows),
    judged AS (
        SELECT *, bool_or(opens) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM starts)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM texts LEFT JOIN judged USING (row) GROUP BY row, doc_id"""

BENCHMARK_HITS = f"""
    WITH texts AS MATERIALIZED (
        SELECT row, doc_id, {_NORMALISED_WORDS} AS words FROM ({_NUMBERED_DOCS})),
    items AS MATERIALIZED (
        SELECT row_number() OVER () AS row, item_id, {_NORMALISED_WORDS} AS words FROM benchmark),
    item_words AS (SELECT row, item_id, least(len(words), 13) AS size, {_UNNEST_WORDS} FROM items),
    text_words AS (
        FROM (SELECT row, {_UNNEST_WORDS} FROM texts), (SELECT DISTINCT size FROM item_words)),
    ngrams AS (SELECT item_id, {_NGRAM} AS phrase FROM item_words {_NGRAM_WINDOW}),
    windows AS (SELECT row, size, place, {_NGRAM} AS phrase FROM text_words {_NGRAM_WINDOW}),
    hits AS (
        SELECT row, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
        FROM windows JOIN ngrams USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT row, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (row)
    GROUP BY row, doc_id, n_words"""
