"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

A text is represented by hashed n-gram indicator features: lowercased word unigrams and bigrams, and
word-shape n-grams of order 1 to 4, which let the model detect low-quality text made of unseen
words. Each indicator is scaled by its log-count ratio between the classes. A linear model with
hinge loss is fitted to these vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.llm.batches import with_batch_columns, distinct, group_values_by_row
from tickladder.llm.examples import sample_labelled_texts
from tickladder.llm.frames import scratch_tables
from tickladder.llm.logistic import sigmoid
from tickladder.llm.words import Words, split_words, unpack, window_hashes

FEATURE_BITS = 21
_WORD_ORDERS = (1, 2)
_SHAPE_ORDERS = (1, 2, 3, 4)
# One bit per ASCII character group. Lowercase letters and non-ASCII bytes map to 1.
_CHARACTER_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-[]",
    b"#$%&*+/<=>@\\^_`{|}~",
)
_GROUP_BITS = bytes(
    next((2 << bit for bit, group in enumerate(_CHARACTER_GROUPS) if byte in group), 1)
    for byte in range(256)
)
# A text on the margin gets a score of 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_indicators: int = 12_000_000,
    cost: float = 10.0,
) -> QualityModel:
    """Train a classifier for `labels.quality` on a sample of the labelled documents.

    The sample has at most `max_examples` whole texts and `max_indicators` indicators in total.
    Spark extracts the indicators and counts them by class; coordinate descent is sequential, so it
    holds them in driver memory. With no examples, every text scores 0.5.
    """
    with scratch_tables(docs.sparkSession, "quality-classifier") as materialize:
        texts = sample_labelled_texts(docs, labels, "quality", max_examples)
        examples = materialize(
            with_batch_columns(
                texts, "features array<int>", _extract_feature_lists
            ).drop("text"),
            "examples",
        )
        ratios = _log_count_ratios(examples)
        sample = _sample_within_budget(examples, max_indicators).toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    vectors = [row.values.to_numpy() for row in sample["features"]]
    targets = 2.0 * sample["label"].to_numpy()[order] - 1
    weights, bias = dual_coordinate_descent(
        [vectors[i] for i in order], targets, ratios, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, from 0 to 1, where 0.5 or higher predicts good quality.

    A null or empty text has no indicators and is scored by the bias alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    def score_batch(texts: pa.Array) -> list:
        ratios, weights, bias = broadcast_model.value
        row_indices, features = _extract_indicators(texts)
        values = ratios[features]
        norms = np.sqrt(np.bincount(row_indices, values * values, len(texts)))
        dot_products = np.bincount(row_indices, values * weights[features], len(texts))
        return [
            sigmoid(_SCORE_SLOPE * (dot_products / np.where(norms, norms, 1) + bias))
        ]

    return with_batch_columns(docs, "score double", score_batch)


def dual_coordinate_descent(
    vectors: list[np.ndarray],
    targets: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 30,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias minimizing half their squared norm plus `cost` times hinge loss.

    Each vector lists an example's feature indices. Its values are their L2-normalized `ratios`.
    """
    values = [
        ratios[features] / (np.linalg.norm(ratios[features]) or 1)
        for features in vectors
    ]
    weights = np.zeros(len(ratios), ratios.dtype)
    bias = 0.0
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_step = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            features, x, y = vectors[i], values[i], float(targets[i])
            active_weights = weights.take(features)
            gradient = y * (float(active_weights @ x) + bias) - 1
            dual = min(max(duals[i] - gradient / (float(x @ x) + 1), 0.0), cost)
            if step := dual - duals[i]:
                weights.put(features, active_weights + step * y * x)
                bias += step * y
                duals[i] = dual
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights, bias


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in good vs. bad texts.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of 0.
    """
    feature_counts = (
        examples.select(F.explode("features").alias("feature"), "label")
        .groupBy("feature")
        .agg(*(F.count_if(F.col("label") == label).cast("int") for label in (0, 1)))
        .toArrow()
    )
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    counts[:, feature_counts["feature"].to_numpy()] = [
        column.to_numpy() for column in feature_counts.columns[1:]
    ]
    totals = counts.sum(axis=1, keepdims=True) + 1
    bad_freqs, good_freqs = counts / totals + 2 / totals.min()
    return np.log(good_freqs / bad_freqs)


def _sample_within_budget(examples: DataFrame, max_indicators: int) -> DataFrame:
    """Select examples in ascending `draw` order, up to a total of `max_indicators` indicators."""
    for sample_key, n_features in sorted(
        examples.select("draw", F.size("features")).collect()
    ):
        max_indicators -= n_features
        if max_indicators < 0:
            return examples.filter(F.col("draw") < sample_key)
    return examples


def _extract_feature_lists(texts: pa.Array) -> list:
    row_indices, features = _extract_indicators(texts)
    return [group_values_by_row(features, row_indices, len(texts))]


def _extract_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs as two arrays."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    pairs = []
    for tokens, orders in (
        (hashes, _WORD_ORDERS),
        (_compute_word_shapes(texts, words, hashes), _SHAPE_ORDERS),
    ):
        for order in orders:
            starts = words.window_starts(order)
            features = window_hashes(tokens, order)[starts] >> np.uint64(
                64 - FEATURE_BITS
            )
            pairs.append(words.owners[starts] << FEATURE_BITS | features.view(np.int64))
    pairs = distinct(np.concatenate(pairs))
    return pairs >> FEATURE_BITS, pairs & (1 << FEATURE_BITS) - 1


def _compute_word_shapes(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Return a bitmask per word: its character groups and whether it repeats the previous word."""
    bits = np.frombuffer(unpack(texts)[0].translate(_GROUP_BITS) + b"\0", np.uint8)
    group_masks = np.bitwise_or.reduceat(
        bits, np.column_stack([words.starts, words.ends]).ravel()
    )[::2]
    is_repeat = np.zeros(len(words), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return group_masks | is_repeat << np.uint64(8)
