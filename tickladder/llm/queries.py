"""Queries that run each operator on a corpus directory and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.llm import (
    decontamination,
    html_text,
    language_model,
    pieces,
    pii,
    quality_classifier,
    quality_rules,
    repeated_spans,
    simhash,
    tables,
    toxicity,
)
from tickladder.llm.pii_kinds import KINDS


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_text.extract_main_text(tables.read(spark, data_dir, "pages")).drop(
        "html"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = quality_classifier.fit(
        docs, tables.read(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(quality_classifier.score(docs, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = toxicity.fit(docs, tables.read(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(toxicity.score(docs, model), held_out)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on six sevenths of the corpus."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = language_model.fit(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated spans, and hash the remaining text."""
    deduplicated_df = repeated_spans.remove_repeated_spans(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text", "kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the rule that rejects it, if any."""
    docs = _read_texts(spark, data_dir)
    rules = quality_rules.fit(docs, tables.read(spark, data_dir, "labels"))
    return quality_rules.apply_rules(docs, rules).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and hash the matched item ids."""
    benchmark = tables.read(spark, data_dir, "benchmark")
    item_ids = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    return decontamination.find_contamination(
        _read_texts(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(item_ids, "items_sha256"),
        "contaminated",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return pieces.encode_and_decode(
        _read_texts(spark, data_dir), pieces.read_model()
    ).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        _sha256("packed_ids", "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's base PII spans by kind and hash them, and serialize all its spans."""

    def serialize_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.format_string("%s:%d:%d", span["kind"], span["start"], span["end"])

        return F.concat_ws(",", F.transform(spans, format_span))

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    docs = _read_texts(spark, data_dir)
    return pii.find_pii_spans(docs, pii.fit(docs)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.is_base
        ),
        _sha256(
            serialize_spans(F.filter("spans", lambda span: span["is_base"])),
            "base_sha256",
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check if the CRC-32 of the id string modulo `of` equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _sha256(value: Column | str, name: str) -> Column:
    return F.sha2(value, 256).alias(name)
