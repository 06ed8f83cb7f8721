"""Score documents with a GRU language model and a unigram baseline.

Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end token to each text.

The network predicts the most frequent words directly. Every other word is bucketed into an open
class by its first two bytes; the network predicts the class, and that probability is divided among
its words by their exact corpus counts. Both models therefore cover all training words as well as
unseen words, and the untrained network is equivalent to the baseline.

Training runs for one epoch, split into stages. In each stage, every task starts from the same
weights and runs truncated backpropagation on its partition, and Spark averages the results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickladder.llm.batches import (
    group_values_by_row,
    sizes_to_offsets,
    to_record_batch,
    slice_by_bytes,
)
from tickladder.llm.frames import scratch_tables, stored
from tickladder.llm.gru import END_TOKEN, Architecture, Network, initialize_weights
from tickladder.llm.vocabulary import select_most_frequent, count_words
from tickladder.llm.words import Words, lookup_indices, split_words, unpack

# Each stage is (start percentile, end percentile, learning rate); percentiles select documents.
TRAINING_STAGES = ((0, 10, 0.02), (10, 35, 0.01), (35, 100, 0.005))
_STREAM_TOKENS = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    shape: Architecture
    weights: np.ndarray
    counts: DataFrame  # every training `word` with its count `n`
    common: Broadcast  # table of the most frequent words, by descending count
    open_totals: (
        np.ndarray
    )  # per open class: sum of (count + 1), plus 1 for unseen words
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit(
    docs: DataFrame,
    arch: Architecture = Architecture(),
    max_broadcast_words: int = 250_000,
) -> LanguageModel:
    """Train on all of `docs`. Empty input gives an empty vocabulary and a baseline score of 0.

    Up to `max_broadcast_words` word counts are broadcast; the rest are joined at scoring time.
    """
    spark = docs.sparkSession
    counts = stored(
        count_words(docs, lambda texts: _tokenize(texts).values), "word-counts"
    )
    top_words = select_most_frequent(counts, max_broadcast_words).toArrow()
    top_words = top_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    ).combine_chunks()
    vocab = top_words.take(np.arange(min(len(top_words), arch.listed_words - 1)))

    token_counts, distinct_counts = np.zeros((2, arch.open_classes), np.int64)
    class_counts_df = counts.groupBy(_open_class_column(arch)).agg(
        F.sum("n"), F.count("*")
    )
    for class_id, class_tokens, class_words in class_counts_df.collect():
        token_counts[class_id], distinct_counts[class_id] = class_tokens, class_words
    vocab_mass = vocab["n"].to_numpy() + 1
    vocab_classes = _open_classes(vocab["word"].combine_chunks(), arch)
    open_totals = (
        token_counts
        + distinct_counts
        + 1
        - np.bincount(vocab_classes, vocab_mass, len(token_counts))
    )

    n_texts = docs.count()
    padding = np.zeros(arch.listed_words - 1 - len(vocab))
    weights = initialize_weights(
        arch, np.concatenate([[n_texts + 1], vocab_mass, padding, open_totals])
    )
    percentile = F.pmod(F.xxhash64("doc_id"), F.lit(100))
    for low, high, learning_rate in TRAINING_STAGES:
        stage_df = docs.where((percentile >= low) & (percentile < high))
        weights = _train_and_average(
            stage_df, arch, vocab["word"], weights, learning_rate
        )
    return LanguageModel(
        arch,
        weights,
        counts,
        spark.sparkContext.broadcast(top_words),
        open_totals,
        n_texts,
        n_tokens=int(token_counts.sum()) + n_texts,
        n_distinct=int(distinct_counts.sum()) + (n_texts > 0),
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning only `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    Both scores are log10 probabilities of the whole text with its end token: `base_score` under
    add-one unigrams and `score` under the network. A null or empty text is just the end token.
    """
    with scratch_tables(docs.sparkSession, "language-model") as store:
        partial_df = _score_without_rare_counts(docs, model)
        partial_df = store(
            partial_df.withColumn("row", F.monotonically_increasing_id()),
            "partly-scored",
        )
        rare_df = (
            partial_df.select("row", F.explode("rare_words").alias("word"))
            .join(model.counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("n") + 1)).alias("gain"),
            )
        )
        adjustment = F.coalesce("gain", F.lit(0.0))
        scores_df = partial_df.join(rare_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            (F.col("base_score") + adjustment).alias("base_score"),
            (F.col("score") + adjustment).alias("score"),
        )
        return stored(scores_df, "text-scores")


def _train_and_average(
    docs: DataFrame,
    arch: Architecture,
    vocab: pa.ChunkedArray,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train on each partition and average the resulting weights, weighted by token count."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for (texts,) in slice_by_bytes(batch.columns):
                words = _tokenize(texts)
                yield (
                    _build_token_stream(
                        words,
                        _encode_words(words, lookup_indices(words.values, vocab), arch),
                    ),
                )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(arch, weights)
        if n_tokens := network.train(
            (stream for stream, _ in _batch_streams(encode_batches(batches))),
            learning_rate,
        ):
            slots = np.arange(len(weights), dtype=np.int32)
            yield pa.record_batch(
                {
                    "slot": slots,
                    "weight": network.weights,
                    "seen": np.full(len(slots), n_tokens),
                }
            )

    weights_df = docs.select("text").mapInArrow(
        train_partition, "slot int, weight float, seen bigint"
    )
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("seen")) / F.sum(
        "seen"
    )
    averaged = weights_df.groupBy("slot").agg(weighted_mean.alias("weight")).toArrow()
    result = weights.copy()
    result[averaged["slot"].to_numpy()] = averaged["weight"].to_numpy()
    return result


def _score_without_rare_counts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents, treating `rare_words` (those not in the broadcast table) as unseen."""
    arch = model.shape
    weights = model.weights
    top_words = model.common
    n_texts = model.n_texts
    log_open_totals = np.log10(model.open_totals)
    log_base_total = np.log10(model.n_tokens + model.n_distinct + 1)
    schema = StructType.fromDDL(
        "n_tokens bigint, n_known bigint, base_score double, score double, rare_words array<binary>"
    ).add("doc_id", docs.select("doc_id").schema[0].dataType)
    arrow_schema = to_arrow_schema(schema)

    def prepare_chunk(
        texts: pa.Array, doc_ids: pa.Array
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        words = _tokenize(texts)
        ranks = lookup_indices(words.values, top_words.value["word"])
        tokens = _encode_words(words, ranks, arch)
        log_counts = np.log10(np.append(top_words.value["n"].to_numpy(), 0) + 1)[ranks]
        open_class = tokens - arch.listed_words
        log_p_in_class = (
            log_counts - log_open_totals.take(open_class, mode="clip")
        ) * (open_class >= 0)
        n_tokens, is_rare = words.counts + 1, ranks < 0
        columns = [
            n_tokens,
            words.total(~is_rare) + (n_texts > 0),
            words.total(log_counts) + np.log10(n_texts + 1) - n_tokens * log_base_total,
            words.total(log_p_in_class),
            group_values_by_row(
                words.values.filter(is_rare), words.owners[is_rare], len(texts)
            ),
            doc_ids,
        ]
        return _build_token_stream(words, tokens), to_record_batch(
            columns, arrow_schema
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(arch, weights)
        chunks = (
            prepare_chunk(*columns)
            for batch in batches
            for columns in slice_by_bytes(batch.columns)
        )
        for stream, group in _batch_streams(chunks):
            table = pa.Table.from_batches([batch for _, batch in group])
            starts = sizes_to_offsets(table["n_tokens"].to_numpy())[:-1]
            log_p = np.add.reduceat(
                network.log_probabilities(stream), starts, dtype=np.float64
            )
            scores = table["score"].to_numpy() + log_p / np.log(10)
            yield from table.set_column(
                arrow_schema.get_field_index("score"), "score", [scores]
            ).to_batches()

    return docs.select("text", "doc_id").mapInArrow(score_partition, schema)


def _batch_streams(chunks: Iterable[tuple]) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Group `(stream, ...)` chunks into token streams long enough to fill a network batch."""
    group = []
    for chunk in chunks:
        group.append(chunk)
        if sum(len(stream) for stream, *_ in group) >= _STREAM_TOKENS:
            yield np.concatenate([stream for stream, *_ in group]), group
            group = []
    if group:
        yield np.concatenate([stream for stream, *_ in group]), group


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, lower=True)


def _encode_words(words: Words, ranks: np.ndarray, arch: Architecture) -> np.ndarray:
    """Map words to token IDs by frequency rank, where a rank of -1 means unknown."""
    in_vocab = (ranks >= 0) & (ranks < arch.listed_words - 1)
    return np.where(
        in_vocab, ranks + 1, arch.listed_words + _open_classes(words.values, arch)
    )


def _build_token_stream(words: Words, tokens: np.ndarray) -> np.ndarray:
    return np.insert(tokens.astype(np.int32), words.bounds[1:], END_TOKEN)


def _open_classes(words: pa.Array, arch: Architecture) -> np.ndarray:
    """Return each word's first two bytes as an integer, modulo the number of open classes."""
    data, offsets = unpack(words)
    data = np.frombuffer(data + b" ", np.uint8)
    starts = offsets[:-1]
    first_byte = data[starts].astype(np.int32)
    return (
        np.where(np.diff(offsets) > 1, first_byte * 256 + data[starts + 1], first_byte)
        % arch.open_classes
    )


def _open_class_column(arch: Architecture) -> Column:
    """Return the Spark expression equivalent to `_open_classes` for the binary column `word`."""
    return (
        F.conv(F.hex(F.substring("word", 1, 2)), 16, 10).cast("int") % arch.open_classes
    )
