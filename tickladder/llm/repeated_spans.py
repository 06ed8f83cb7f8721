"""Remove repeated text spans by compacting a De Bruijn graph of the corpus.

Every window of k words is an edge, from its first k - 1 words to its last k - 1.

1. Candidate filtering. Identical windows have the same minimizer, the n-gram with the smallest
   hash. Only segments (runs of consecutive windows) whose minimizers occur more than once can
   contain a repeat, so only they are added to the graph.
2. Graph construction. Edges are counted. A repeated edge keeps its predecessor and its successor
   if they are the same across all its occurrences.
3. Compaction. A self-join links edges that reference each other. The unmatched edges are the
   heads and tails of the nonbranching paths. A text that enters such a path traverses all of
   it, so joining heads and tails to their source positions gives every occurrence of every
   path, regardless of length, without iterating.
4. Verification. The source words at those positions are read again. A path is a repeat only if
   the SHA-256 of its words occurs more than once, so edge hash collisions cause no false positives.

Identical segments are deduplicated and weighted by occurrence count. All counts are
pre-aggregated, array sizes are bounded by a single document, and the joins read materialized
tables, so adaptive query execution can split skewed partitions.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.llm.batches import with_batch_columns, flat_map, group_values_by_row
from tickladder.llm.frames import (
    ROW_KEY,
    ColumnIsolator,
    Store,
    scratch_tables,
    stored,
    with_row_key,
)
from tickladder.llm.words import (
    Words,
    join_words,
    find_runs,
    split_words,
    window_hashes,
)

_KEY_SCHEMA = "id_hash bigint, text_hash bigint"
_RESULT_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: int, end: int>>",
    "kept_text": "string",
}


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, edge_bits: int = 63
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Adds `n_words`, `n_removed`, `removed_spans` (zero-based word positions, end exclusive) and
    `kept_text` (the remaining words, joined by single spaces). Words are split on ASCII whitespace
    and compared exactly. All occurrences are removed, including those within a single text or in
    duplicate rows. Nothing is removed from null texts or texts shorter than a window. Lowering
    `edge_bits` causes more edge hash collisions, which adds work but never changes the result.
    """
    if window < 1 or not 1 <= edge_bits <= 63:
        raise ValueError("window must be positive, and edge_bits from 1 to 63")
    isolator = ColumnIsolator(docs, "doc_id", "text")
    keyed_docs = with_row_key(isolator.rows)
    with scratch_tables(docs.sparkSession, "de-bruijn") as store:
        candidates = store(
            _find_candidate_segments(
                keyed_docs.select("text", *ROW_KEY), window, store
            ),
            "places",
        )
        segments = store(_deduplicate_segments(candidates), "stretches")
        edges = flat_map(
            segments.select("words", "stretch", "weight"),
            "edge bigint, before bigint, after bigint, stretch bigint, position int, weight bigint",
            partial(_extract_edges, window, edge_bits),
        )
        endpoints = store(
            _find_path_endpoints(store(_find_repeated_edges(edges), "graph")),
            "path-ends",
        )
        paths = store(
            _find_path_occurrences(segments, edges, endpoints, window), "paths"
        )
        repeats = store(_verify_repeats(paths, segments, store), "verified")
        spans_by_doc = stored(
            _group_spans_by_document(candidates, repeats), "repeated-spans"
        )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    cleaned_docs = with_batch_columns(
        keyed_docs.join(spans_by_doc, ROW_KEY, "left"),
        schema,
        _remove_spans,
        ("text", "cuts"),
    )
    return isolator.lift(cleaned_docs, *_RESULT_COLUMN_TYPES)


def _find_candidate_segments(texts: DataFrame, window: int, store: Store) -> DataFrame:
    """Return the `offset`, `words` and `digest` of each run of windows with repeated minimizers."""
    schema = f"minimizer bigint, {_KEY_SCHEMA}, start int, end int"
    minimizer_runs = store(
        flat_map(texts, schema, partial(_find_minimizer_runs, window)), "minimizers"
    )
    repeated_minimizers = store(
        minimizer_runs.groupBy("minimizer").count().filter("count > 1"),
        "repeated-minimizers",
    )
    candidate_spans = (
        minimizer_runs.join(repeated_minimizers, "minimizer", "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("suspects"))
    )
    candidates = flat_map(
        texts.join(store(candidate_spans, "suspects"), ROW_KEY).select(
            "text", "suspects", *ROW_KEY
        ),
        f"{_KEY_SCHEMA}, offset int, words binary",
        partial(_extract_segments, window),
    )
    return candidates.withColumn("digest", F.unhex(F.sha2("words", 256)))


def _deduplicate_segments(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("digest")
        .agg(F.any_value("words").alias("words"), F.count("*").alias("weight"))
        .withColumn("stretch", F.monotonically_increasing_id())
    )


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Return repeated edges. `before` and `after` are -1 where the graph branches or ends."""

    def unique_neighbor(col_name: str) -> Column:
        min_neighbor = F.min(col_name)
        return (
            F.when(min_neighbor == F.max(col_name), min_neighbor)
            .otherwise(-1)
            .alias(col_name)
        )

    edge_counts = edges.groupBy("edge").agg(
        F.sum("weight").alias("n"), unique_neighbor("before"), unique_neighbor("after")
    )
    return edge_counts.filter("n > 1").drop("n")


def _find_path_endpoints(graph: DataFrame) -> DataFrame:
    """Return the first (`is_head`) and last edge of each nonbranching path.

    The edge of a single-edge path appears as both.
    """
    successors = graph.select(F.col("edge").alias("tail"), "after")
    predecessors = graph.select(F.col("edge").alias("head"), "before")
    join_condition = (F.col("after") == F.col("head")) & (
        F.col("tail") == F.col("before")
    )
    unmatched_edges = successors.join(predecessors, join_condition, "full").filter(
        "head IS NULL OR tail IS NULL"
    )
    return unmatched_edges.select(
        F.coalesce("head", "tail").alias("edge"),
        F.col("head").isNotNull().alias("is_head"),
    )


def _find_path_occurrences(
    segments: DataFrame, edges: DataFrame, endpoints: DataFrame, window: int
) -> DataFrame:
    """Return the span of each path in each segment, with the SHA-256 of its words as `content`."""

    def collect_positions(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("position"))))

    is_head = F.col("is_head")
    path_bounds = (
        edges.join(endpoints, "edge")
        .groupBy("stretch")
        .agg(
            collect_positions(is_head).alias("start"),
            collect_positions(~is_head).alias("end"),
        )
        .select("stretch", F.arrays_zip("start", "end").alias("paths"))
    )
    return flat_map(
        segments.join(path_bounds, "stretch").select(
            "words", "paths", "stretch", "weight"
        ),
        "content binary, stretch bigint, weight bigint, start int, end int",
        partial(_extract_paths, window),
    )


def _verify_repeats(paths: DataFrame, segments: DataFrame, store: Store) -> DataFrame:
    """Return, per segment `digest`, the `spans` of paths whose content occurs more than once."""
    content_counts = paths.groupBy("content").agg(F.sum("weight").alias("n"))
    return (
        paths.join(
            store(content_counts.filter("n > 1"), "contents"), "content", "left_semi"
        )
        .groupBy("stretch")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .join(segments.select("stretch", "digest"), "stretch")
    )


def _group_spans_by_document(candidates: DataFrame, repeats: DataFrame) -> DataFrame:
    def to_document_span(span: Column) -> Column:
        return F.struct(
            *(
                (span[field] + F.col("offset")).alias(field)
                for field in ("start", "end")
            )
        )

    return (
        candidates.join(repeats, "digest")
        .groupBy(*ROW_KEY)
        .agg(
            F.flatten(F.collect_set(F.transform("spans", to_document_span))).alias(
                "cuts"
            )
        )
    )


def _find_minimizer_runs(window: int, texts: pa.Array, *key: pa.Array) -> list:
    """Return the runs of consecutive windows that share the same minimizer occurrence."""
    words = split_words(texts)
    ngram_size = max(window // 3, 1)
    hashes = window_hashes(words.hashes(), ngram_size)
    starts = words.window_starts(window)
    minimizer_indices = _sliding_argmin(hashes, window - ngram_size + 1)[starts]
    run_starts = np.flatnonzero(np.diff(minimizer_indices, prepend=-1))
    row_indices = words.owners[starts[run_starts]]
    start = starts[run_starts] - words.bounds[row_indices]
    end = start + np.diff(run_starts, append=len(starts))
    return [
        hashes[minimizer_indices[run_starts]].view(np.int64),
        *(key_col.take(row_indices) for key_col in key),
        start,
        end,
    ]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    packed_minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & index_mask).astype(np.int64)


def _extract_segments(
    window: int, texts: pa.Array, suspects: pa.Array, *key: pa.Array
) -> list:
    words = split_words(texts)
    starts, ends = find_runs(
        words.covered(*_to_batch_positions(words, suspects)), words.bounds
    )
    row_indices = words.owners[starts]
    segments = words.phrases(starts, ends - starts + window - 1)
    return [
        *(key_col.take(row_indices) for key_col in key),
        starts - words.bounds[row_indices],
        segments,
    ]


def _extract_edges(
    window: int, bits: int, texts: pa.Array, stretch: pa.Array, weight: pa.Array
) -> list:
    words = split_words(texts)
    starts = words.window_starts(window)
    edge_hashes = (
        window_hashes(words.hashes(), window)[starts] >> np.uint64(64 - bits)
    ).view(np.int64)
    row_indices = words.owners[starts]
    positions = starts - words.bounds[row_indices]
    predecessors = np.where(positions > 0, np.roll(edge_hashes, 1), -1)
    successors = np.where(np.roll(positions, -1) > 0, np.roll(edge_hashes, -1), -1)
    return [
        edge_hashes,
        predecessors,
        successors,
        stretch.take(row_indices),
        positions,
        weight.take(row_indices),
    ]


def _extract_paths(
    window: int, texts: pa.Array, paths: pa.Array, stretch: pa.Array, weight: pa.Array
) -> list:
    words = split_words(texts)
    heads, tails = _to_batch_positions(words, paths)
    buffer = memoryview(words.data)
    byte_ranges = zip(
        words.starts[heads].tolist(), words.ends[tails + window - 1].tolist()
    )
    digests = [hashlib.sha256(buffer[start:end]).digest() for start, end in byte_ranges]
    row_indices = words.owners[heads]
    row_offsets = words.bounds[row_indices]
    return [
        digests,
        stretch.take(row_indices),
        weight.take(row_indices),
        heads - row_offsets,
        tails + window - row_offsets,
    ]


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> list:
    words = split_words(texts)
    is_removed = words.covered(*_to_batch_positions(words, cuts))
    n_removed = words.total(is_removed).astype(np.int64)
    starts, ends = find_runs(is_removed, words.bounds)
    row_indices = words.owners[starts]
    row_offsets = words.bounds[row_indices]
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, ends - row_offsets], ["start", "end"]
    )
    kept_text = join_words(words.values.filter(~is_removed), words.counts - n_removed)
    return [
        words.counts,
        n_removed,
        group_values_by_row(spans, row_indices, len(texts)),
        kept_text,
    ]


def _to_batch_positions(words: Words, spans: pa.Array) -> list[np.ndarray]:
    """Convert per-text (start, end) word positions to batch-level start and end index arrays."""
    row_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return [
        row_offsets + positions.to_numpy() for positions in spans.flatten().flatten()
    ]
