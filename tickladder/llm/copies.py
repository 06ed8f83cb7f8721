"""Group exact and near-duplicate labelled examples using MinHash LSH."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.llm.batches import with_batch_columns
from tickladder.llm.components import find_component_roots
from tickladder.llm.words import split_words, window_hashes

_SHINGLE_SIZE = 3
_HASHES, _BANDS = 64, 16
_MIN_SIMILARITY = 0.6
_PERMUTATIONS = (
    np.random.default_rng(0).integers(1 << 64, size=_HASHES, dtype=np.uint64) | 1
)


def with_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Add a zero-based `group` id and group size, `copies`, to `sample_labelled_texts` output.

    Texts with the same label are linked if the estimated Jaccard similarity of their shingles is
    at least 0.6. Fixed-size signatures are collected to the driver instead of the texts.
    """
    signature_df = with_batch_columns(
        examples, "signature array<bigint>", _compute_minhash_signatures
    ).drop("text")
    table = signature_df.toArrow().sort_by("draw")
    signatures = pc.list_flatten(table["signature"]).to_numpy().reshape(-1, _HASHES)
    roots = find_component_roots(
        len(table), *_find_similar_pairs(signatures, table["label"].to_numpy())
    )
    _, group_ids, sizes = np.unique(roots, return_inverse=True, return_counts=True)
    members = pa.table(
        {"draw": table["draw"], "group": group_ids, "copies": sizes[group_ids]}
    )
    return examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(members)), "draw"
    )


def _compute_minhash_signatures(texts: pa.Array) -> list:
    """Compute a MinHash signature per text. Texts with no words get an all-zero signature.

    A shingle starts at every word and is zero-padded past the end of the text.
    """
    words = split_words(texts, lower=True)
    indices = np.arange(len(words)) + (_SHINGLE_SIZE - 1) * words.owners
    padded = np.zeros(len(words) + (_SHINGLE_SIZE - 1) * len(texts), np.uint64)
    padded[indices] = words.hashes()
    shingles = window_hashes(padded, _SHINGLE_SIZE)[indices]
    nonempty = np.flatnonzero(words.counts)
    signatures = np.zeros((len(texts), _HASHES), np.uint64)
    for i, multiplier in enumerate(_PERMUTATIONS):
        signatures[nonempty, i] = np.minimum.reduceat(
            shingles * multiplier, words.bounds[nonempty]
        )
    offsets = np.arange(len(texts) + 1) * _HASHES
    return [pa.LargeListArray.from_arrays(offsets, signatures.view(np.int64).ravel())]


def _find_similar_pairs(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pair each text with the first in each (label, band) bucket if they meet `_MIN_SIMILARITY`."""
    pairs = []
    for band in np.hsplit(signatures, _BANDS):
        keys = np.column_stack([labels, band])
        _, first_indices, buckets = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        candidates = first_indices[buckets]
        matches = np.flatnonzero(
            (signatures == signatures[candidates]).mean(axis=1) >= _MIN_SIMILARITY
        )
        pairs.append(np.stack([matches, candidates[matches]]))
    return np.hstack(pairs)
