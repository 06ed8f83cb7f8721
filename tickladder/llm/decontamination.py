"""Detect and remove benchmark contamination in training text.

The benchmark's normalised n-grams are broadcast with a set of their hashes. Every token window in a
document is looked up in that set, and each match is verified against the n-gram's text. The
documents are not shuffled.

If the benchmark is too large to broadcast, a fixed-size Bloom filter is broadcast instead.
Candidate windows are verified by a join with the n-grams, and the matches are joined back to the
documents. This scans the documents twice, regardless of the benchmark size.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.llm import bloom
from tickladder.llm.batches import (
    with_batch_columns,
    distinct,
    flat_map,
    group_values_by_row,
    sizes_to_offsets,
    concat_ranges,
)
from tickladder.llm.frames import ColumnIsolator, Store, scratch_tables, stored
from tickladder.llm.words import (
    Words,
    lookup_indices,
    pack,
    find_runs,
    split_words,
    window_hashes,
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NGRAM_OVERHEAD_BYTES = 32
_FILTER_BITS = 22
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_words` (zero-based positions), `item_ids` and `contaminated`.

    `benchmark` has an integer `item_id` and a `text`. A-Z are lowercased, and text is split on
    non-alphanumeric ASCII characters. Each item yields n-grams of `window` words; a shorter item
    yields a single n-gram, and an empty or null item yields none. A hit is a word inside a matching
    n-gram. A document is contaminated if it has at least one hit and hits make up at least
    `min_percent` of its words. Item ids are deduplicated; items with a null id produce hits but
    are omitted from `item_ids`.

    The n-grams are broadcast only if they fit in `max_broadcast_bytes`. This threshold affects
    only the query plan, never the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    isolator = ColumnIsolator(docs, "text")
    with scratch_tables(docs.sparkSession, "benchmark") as store:
        items = benchmark.select("text", F.col("item_id").cast("bigint"))
        schema = "ngram binary, length int, hash bigint, item_id bigint"
        ngrams = store(
            flat_map(items, schema, partial(_extract_ngrams, window)).distinct(),
            "ngrams",
        )
        ngram_bytes = (
            ngrams.agg(F.sum(F.length("ngram") + _NGRAM_OVERHEAD_BYTES)).first()[0] or 0
        )
        if ngram_bytes <= max_broadcast_bytes:
            df = _match_by_broadcast(isolator.rows, ngrams)
        else:
            df = _match_by_join(isolator.rows, ngrams, max_broadcast_bytes, store)
    df = df.withColumns(
        {
            name: F.sort_array(F.array_distinct(name))
            for name in ("hit_words", "item_ids")
        }
    )
    n_hit = F.size("hit_words").cast("bigint")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    df = df.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})
    return isolator.lift(
        df, "n_words", "n_hit", "hit_words", "item_ids", "contaminated"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows flagged by `find_contamination` with `options`, returning the rest unchanged."""
    isolator = ColumnIsolator(docs, "text")
    return isolator.lift(
        find_contamination(isolator.rows, benchmark, **options).filter(
            "NOT contaminated"
        )
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Run `find_contamination` and add `clean_text`, the text with matched spans removed.

    Each span of consecutive hit words is removed from its first character to its last. All other
    text is preserved.
    """
    annotated = find_contamination(docs, benchmark, **options)
    return with_batch_columns(
        annotated, "clean_text string", _remove_matched_spans, ("text", "hit_words")
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, _SEPARATORS, lower=True)


def _extract_ngrams(window: int, texts: pa.Array, item_ids: pa.Array) -> list:
    words = _tokenize(texts)
    ngram_sizes = np.minimum(words.counts, window)
    starts = concat_ranges(
        words.bounds[:-1], np.where(ngram_sizes, words.counts - ngram_sizes + 1, 0)
    )
    row_indices = words.owners[starts]
    lengths = ngram_sizes[row_indices]
    word_hashes = words.hashes()
    hashes = np.zeros(len(starts), np.uint64)
    for length in distinct(lengths):
        hashes[lengths == length] = window_hashes(word_hashes, length)[
            starts[lengths == length]
        ]
    return [
        words.phrases(starts, lengths),
        lengths,
        hashes.view(np.int64),
        item_ids.take(row_indices),
    ]


def _build_ngram_index(ngrams: DataFrame) -> dict:
    """Build an index of n-grams, item ids, sorted hashes and a prefilter on the high hash bits."""
    grouped = ngrams.groupBy("ngram", "length", "hash").agg(
        F.collect_list("item_id").alias("items")
    )
    table = grouped.toArrow()
    hashes = np.sort(table["hash"].to_numpy().view(np.uint64))
    occupied = np.zeros(1 << _FILTER_BITS, bool)
    occupied[hashes >> _FILTER_SHIFT] = True
    return {
        "ngrams": table["ngram"].combine_chunks(),
        "items": table["items"].combine_chunks(),
        "lengths": distinct(table["length"].to_numpy()),
        "hashes": hashes,
        "occupied": occupied,
    }


def _match_by_broadcast(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(_build_ngram_index(ngrams))
    schema = "n_words bigint, hit_words array<int>, item_ids array<bigint>"
    return with_batch_columns(
        docs, schema, lambda texts: _scan_for_matches(index.value, texts)
    )


def _match_by_join(
    docs: DataFrame, ngrams: DataFrame, filter_bytes: int, store: Store
) -> DataFrame:
    """Find candidate n-grams with a Bloom filter and verify them with a join.

    Duplicate texts and repeated n-grams within a text are collapsed to one row before the join.
    """
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        bloom.build_filter(ngrams, filter_bytes)
    )
    ngram_lengths = ngrams.agg(F.collect_set("length")).first()[0]

    def extract_candidates(texts: pa.Array, digests: pa.Array) -> list:
        words = _tokenize(texts)
        starts, lengths = _find_candidate_windows(
            words, ngram_lengths, partial(bloom.passing, bloom_filter.value)
        )
        row_indices = words.owners[starts]
        return [
            digests.take(row_indices),
            words.phrases(starts, lengths),
            starts - words.bounds[row_indices],
        ]

    keyed_docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = "digest binary, ngram binary, start int"
    candidates = (
        flat_map(keyed_docs.select("text", "digest"), schema, extract_candidates)
        .groupBy("digest", "ngram")
        .agg(F.collect_set("start").alias("starts"))
    )
    positions = F.flatten(
        F.transform("starts", lambda i: F.sequence(i, i + F.col("length") - 1))
    )
    aggs = {
        "hit_words": F.flatten(F.collect_set(positions)),
        "item_ids": F.collect_set("item_id"),
    }
    hits = (
        store(candidates, "suspects")
        .join(ngrams, "ngram")
        .groupBy("digest")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    joined = keyed_docs.join(
        stored(hits, "benchmark-hits"), "digest", "left"
    ).withColumns({name: F.coalesce(name, F.array()) for name in aggs})
    return with_batch_columns(
        joined, "n_words bigint", lambda texts: [_tokenize(texts).counts]
    )


def _scan_for_matches(index: dict, texts: pa.Array) -> list:
    words = _tokenize(texts)
    starts, lengths = _find_candidate_windows(
        words, index["lengths"], partial(_find_indexed_hashes, index)
    )
    ngram_ids = lookup_indices(words.phrases(starts, lengths), index["ngrams"])
    starts, lengths, ngram_ids = (
        array[ngram_ids >= 0] for array in (starts, lengths, ngram_ids)
    )

    hit_indices = np.flatnonzero(words.covered(starts, starts + lengths))
    row_indices = words.owners[hit_indices]
    hit_words = group_values_by_row(
        hit_indices - words.bounds[row_indices], row_indices, len(texts)
    )

    row_indices, ngram_ids = np.divmod(
        distinct(words.owners[starts] << 32 | ngram_ids), 1 << 32
    )
    item_ids = index["items"].take(ngram_ids)
    row_indices = np.repeat(row_indices, pc.list_value_length(item_ids).to_numpy())
    return [
        words.counts,
        hit_words,
        group_values_by_row(item_ids.flatten(), row_indices, len(texts)),
    ]


def _find_indexed_hashes(index: dict, hashes: np.ndarray) -> np.ndarray:
    """Return the positions of the `hashes` that are present in the n-gram index."""
    positions = np.flatnonzero(index["occupied"][hashes >> _FILTER_SHIFT])
    ngram_hashes = index["hashes"]
    nearest = ngram_hashes.take(
        np.searchsorted(ngram_hashes, hashes[positions]), mode="clip"
    )
    return positions[nearest == hashes[positions]]


def _find_candidate_windows(
    words: Words, lengths: Iterable[int], probe_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the start positions and lengths of windows whose hashes `probe_fn` selects."""
    word_hashes = words.hashes()
    candidates = [np.zeros((2, 0), np.int64)]
    for length in lengths:
        starts = probe_fn(window_hashes(word_hashes, length))
        starts = starts[words.owners[starts] == words.owners[starts + length - 1]]
        candidates.append([starts, np.full_like(starts, length)])
    return np.hstack(candidates)


def _remove_matched_spans(texts: pa.Array, hit_words: pa.Array) -> list:
    words = split_words(texts, _SEPARATORS)
    row_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(hit_words).to_numpy()
    )
    hit_indices = row_offsets + hit_words.flatten().to_numpy()
    span_starts, span_stops = find_runs(
        words.covered(hit_indices, hit_indices + 1), words.bounds
    )
    span_sizes = words.ends[span_stops - 1] - words.starts[span_starts]
    clean_bytes = np.delete(
        np.frombuffer(words.data, np.uint8),
        concat_ranges(words.starts[span_starts], span_sizes),
    )
    offset_shifts = sizes_to_offsets(span_sizes)[
        np.searchsorted(span_starts, words.bounds)
    ]
    return [pack(clean_bytes.tobytes(), words.text_offsets - offset_shifts)]
