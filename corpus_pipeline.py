"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact, encode, decode.

Each stage takes (spark, docs, data_dir), where `data_dir` holds the `labels` and `benchmark` tables.
All but the last return only the columns of `documents`. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.llm import decontamination, pieces, pii, quality_rules, simhash, tables
from tickladder.llm.frames import scratch_tables, stored
from tickladder.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows that pass all base and learned quality rules. Null and empty texts are dropped."""
    rules = quality_rules.fit(docs, tables.read(spark, data_dir, "labels"))
    return quality_rules.apply_rules(docs, rules).filter("kept").select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest `doc_id` in each group (nulls last)."""
    return simhash.drop_near_duplicates(
        docs.select(*COLUMNS), shingle=3, max_distance=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap the benchmark. Keep rows with no words."""
    benchmark = tables.read(spark, data_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*COLUMNS), benchmark)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` for redacted texts. Keep all rows."""
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    masked = pii.redact(docs.select(*COLUMNS), pii.fit(docs))
    return masked.withColumns({"text": F.col("redacted"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with its token `ids`, including BOS and EOS, and `n_tokens`.

    The ids are then decoded, and `decoded_sha256` holds the digest of the decoded text.
    """
    model = pieces.read_model()
    encoded = pieces.encode(docs, model).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
    )
    decoded = pieces.decode(encoded, model)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_texts),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = tables.read(spark, data_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with scratch_tables(spark, "corpus") as materialize:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, data_dir), name)
        return stored(last_stage(spark, docs, data_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of raw documents into token ids."
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
