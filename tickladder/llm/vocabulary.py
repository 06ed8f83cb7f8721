"""Count word frequencies in a corpus and select a bounded vocabulary of the most frequent words."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.llm.batches import slice_by_bytes

# Longer words are excluded so that limiting the vocabulary's row count also bounds its byte size.
MAX_COMMON_WORD_LENGTH = 64
_COUNT_BATCH_BYTES = 24 << 20


def count_words(docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Return each distinct `word` (binary) produced by `tokenize`, with its count `n`."""

    def count_chunks(chunks: list[pa.Array]) -> pa.RecordBatch:
        values, counts = pc.value_counts(pa.chunked_array(chunks)).flatten()
        return pa.record_batch({"word": values.cast(pa.binary()), "n": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for (texts,) in slice_by_bytes(batch.columns):
                buffer.append(tokenize(texts))
                if sum(words.nbytes for words in buffer) > _COUNT_BATCH_BYTES:
                    yield count_chunks(buffer)
                    buffer = []
        if buffer:
            yield count_chunks(buffer)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def select_most_frequent(counts: DataFrame, max_words: int) -> DataFrame:
    """Return all short words above a count threshold that yields at most `max_words` rows.

    `counts` should be materialised. The threshold comes from a histogram of at most 504 bins, so
    no task has to sort the vocabulary.
    """
    short_words = counts.filter(F.length("word") <= MAX_COMMON_WORD_LENGTH)
    frequency_bin = F.floor(F.log2("n") * 8)
    cumulative_size = 0
    for bin_index, bin_size in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_size += bin_size
        if cumulative_size > max_words:
            return short_words.filter(frequency_bin > bin_index)
    return short_words
