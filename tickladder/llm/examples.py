"""Deterministic, size-limited sampling of labelled training texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return up to `max_examples` rows of `text`, `label` (0 or 1) and `draw` (a hash of the id).

    The ids with the smallest hashes are sampled. Null ids, labels other than 0 and 1, and ids with
    conflicting labels are excluded. An id with multiple texts appears once, with the text that
    sorts first.
    """
    label = F.col(label_col).cast("int")
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("greatest"))
        .filter("label = greatest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
        .select("text", "label", "draw")
    )
