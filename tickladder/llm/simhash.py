"""Detect near duplicates with SimHash fingerprints and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within Hamming distance d are within d // 2 in at least one of their two segments.
Each distinct fingerprint is indexed by both segments. It probes the Hamming ball around each
segment, and the resulting candidates are verified against the full distance.

Oversized buckets are neither scanned nor truncated. They are recursively re-indexed on the free
bits, those not yet part of the bucket key. After three levels only eight bits are free, so a bucket
holds at most 256 distinct fingerprints. No probe is compared with more than `max_bucket` entries.
"""

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.llm.batches import with_batch_columns, concat_ranges
from tickladder.llm.components import connected_components
from tickladder.llm.frames import (
    ROW_KEY,
    ColumnIsolator,
    Store,
    scratch_tables,
    force_shuffle_join,
    stored,
    with_row_key,
)
from tickladder.llm.words import hash_windows, split_words
from tickladder.operators.skew import skew_join

# A bucket is identified by the offset of its contiguous free bits and the values of all other bits.
_BUCKET_KEY = ["free_at", "key"]
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add a 64-bit `fingerprint` of the bits set in more than half of the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle is
    counted. A text with fewer than `shingle` words forms a single shingle. Null texts and texts
    without words have fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("shingle must be positive")
    return with_batch_columns(
        docs, "fingerprint bigint", partial(_compute_fingerprints, shingle)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, max_bucket: int = 256
) -> DataFrame:
    """Return only the `doc_id`, `fingerprint` and `component_id` of each row.

    `component_id` is the smallest id reachable in steps of at most `max_distance` bits. Rows with a
    null id are linked like any other; a component containing only such rows has a null id.
    """
    fingerprints, representatives = _find_group_representatives(
        docs, shingle, max_distance, max_bucket
    )
    component_id = F.col("leader.doc_id").alias("component_id")
    return fingerprints.join(force_shuffle_join(representatives), "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, max_bucket: int = 256
) -> DataFrame:
    """Return exactly one unmodified row for each group in `near_duplicate_groups`.

    Keeps the row with the smallest id, ordering nulls last. Ties are broken by the smallest text
    hash, then by the smallest JSON encoding of the other columns.
    """
    _, representatives = _find_group_representatives(
        docs, shingle, max_distance, max_bucket
    )
    representative_keys = representatives.filter("leads").select("leader.*")
    isolator = ColumnIsolator(docs, "doc_id", "text")
    columns = isolator.rows.columns
    tie_breaker = F.to_json(F.struct(*(name for name in columns if name != "text")))
    deduplicated = (
        with_row_key(isolator.rows)
        .groupBy(*ROW_KEY)
        .agg(F.min_by(F.struct(*columns), tie_breaker).alias("row"))
    )
    return isolator.lift(
        deduplicated.join(
            force_shuffle_join(representative_keys), ROW_KEY, "left_semi"
        ).select("row.*")
    )


def find_hamming_neighbours(
    nodes: DataFrame, max_distance: int, max_bucket: int, store: Store
) -> DataFrame:
    """Return rows of a `node` and its neighbours (`others`) within `max_distance` bits.

    Input `node` values must be distinct. Every matching pair is listed in at least one direction.
    """
    if not 0 <= max_distance <= 7 or max_bucket < 2:
        raise ValueError("max_distance must be from 0 to 7, and max_bucket at least 2")
    node = F.col("node")

    def is_neighbour(other: Column) -> Column:
        return F.bit_count(other.bitwiseXOR(node)).between(1, max_distance)

    entries = nodes.select(
        "node", F.lit(0).alias("free_at"), F.lit(0).cast("bigint").alias("key")
    )
    probes = entries.withColumn("spent", F.lit(0))
    matches_by_level = []
    for width in (32, 16, 8, 4, 2, 1):
        entries = _explode_segment_keys(entries, width)
        probes = _expand_hamming_balls(
            _explode_segment_keys(probes, width), width, max_distance
        )
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized_buckets = store(
            bucket_sizes.filter(F.col("count") > max_bucket), "crowded"
        )
        small_bucket_entries = skew_join(
            entries, oversized_buckets, _BUCKET_KEY, "left_anti"
        )
        buckets = store(
            small_bucket_entries.groupBy(*_BUCKET_KEY).agg(
                F.collect_list(node).alias("others")
            ),
            "table",
        )
        candidates = probes.join(force_shuffle_join(buckets), _BUCKET_KEY)
        matches = candidates.withColumn("others", F.filter("others", is_neighbour))
        matches_by_level.append(
            matches.filter(F.size("others") > 0).select("node", "others")
        )
        if oversized_buckets.isEmpty():
            break
        entries = store(
            entries.join(oversized_buckets, _BUCKET_KEY, "left_semi"), "entries"
        )
        probes = store(
            probes.join(oversized_buckets, _BUCKET_KEY, "left_semi"), "probes"
        )
    return reduce(DataFrame.union, matches_by_level)


def _explode_segment_keys(df: DataFrame, width: int) -> DataFrame:
    """Explode each row into two, extending its key with the lower or upper `width` free bits."""
    segments = df.withColumn(
        "segment_at", F.explode(F.array("free_at", F.col("free_at") + width))
    )
    return segments.withColumns(
        {
            "key": F.expr(f"key | (node & shiftleft({(1 << width) - 1}L, segment_at))"),
            "free_at": 2 * F.col("free_at") + width - F.col("segment_at"),
        }
    )


def _expand_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Expand each probe by flipping bits in its newest segment, up to half its remaining budget."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    mask_array = F.expr(f"array({', '.join(f'{mask}L' for mask in flip_masks)})")
    distance = F.bit_count("flip")
    flipped_key = F.expr("key ^ shiftleft(flip, segment_at)")
    probes = probes.withColumn("flip", F.explode(mask_array))
    probes = probes.filter(2 * distance <= max_distance - F.col("spent"))
    if width == 32:
        # First-level Hamming balls are symmetric, so probing from the larger key is sufficient.
        probes = probes.filter(flipped_key <= F.col("key"))
    return probes.withColumns(
        {"key": flipped_key, "spent": F.col("spent") + distance}
    ).drop("flip")


def _find_group_representatives(
    docs: DataFrame, shingle: int, max_distance: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and the group representative (`leader`) of each distinct one."""
    keyed_docs = with_row_key(docs.select("doc_id", "text"))
    fingerprints = stored(
        with_fingerprints(keyed_docs, shingle).drop("text"), "fingerprints"
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    with scratch_tables(docs.sparkSession, "simhash") as store:
        first_rows = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(sort_key).alias("first")
        )
        nodes = store(first_rows, "distinct")
        neighbours = find_hamming_neighbours(nodes, max_distance, max_bucket, store)
        nodes_with_roots = nodes.join(
            force_shuffle_join(connected_components(neighbours, store)), "node", "left"
        )
        members = store(
            nodes_with_roots.withColumn("root", F.coalesce("root", "node")), "members"
        )
        groups = store(
            members.groupBy("root").agg(F.min("first").alias("leader")), "groups"
        )
        representatives = members.join(force_shuffle_join(groups), "root").selectExpr(
            "node AS fingerprint", "leader", "first <=> leader AS leads"
        )
        return fingerprints, stored(representatives, "simhash-leaders")


def _compute_fingerprints(shingle: int, texts: pa.Array) -> list:
    words = split_words(texts, lower=True)
    lengths = np.minimum(words.counts, shingle)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    row_indices = np.repeat(np.arange(len(texts)), n_shingles)
    hashes = hash_windows(
        words.phrases(
            concat_ranges(words.bounds[:-1], n_shingles), lengths[row_indices]
        )
    )
    bit_counts = [
        np.bincount(row_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]
