import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickladder.llm import bloom, decontamination, tables


# An 8-byte Bloom filter is saturated, so nearly every n-gram passes it.
@pytest.mark.parametrize(
    ("corpus", "n_bytes"), [("small_dir", 50_000), ("odd_corpus_dir", 8)]
)
def test_join_fallback_matches_broadcast_result(spark, request, corpus, n_bytes):
    data_dir = request.getfixturevalue(corpus)
    docs, benchmark = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    docs = docs.withColumns({"digest": F.lit("own"), "hit_words": F.lit("replaced")})
    broadcast_rows = decontamination.find_contamination(docs, benchmark).collect()
    joined = decontamination.find_contamination(
        docs, benchmark, max_broadcast_bytes=n_bytes
    )
    assert sorted(joined.collect(), key=repr) == sorted(broadcast_rows, key=repr)
    assert any(row.contaminated for row in broadcast_rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    inserted, absent = np.random.default_rng(0).integers(
        2**64, size=(2, 20_000), dtype=np.uint64
    )
    hashes_df = spark.createDataFrame(pa.table({"hash": inserted.view(np.int64)}))
    bloom_filter = bloom.build_filter(hashes_df, n_bytes=2 * len(inserted))
    assert bloom_filter.nbytes == 2 * len(inserted)
    assert len(bloom.passing(bloom_filter, inserted)) == len(inserted)
    assert len(bloom.passing(bloom_filter, absent)) < len(absent) / 125


def test_removes_contaminated_spans_or_documents(spark, as_docs):
    benchmark = spark.createDataFrame(
        [(1, "What is the café's name?")], "item_id int, text string"
    )
    texts = [
        "Quiz: WHAT is\nthe café's name? Ask é.",
        "what is the",
        f"{'x ' * 200}is the café s",
        None,
    ]
    docs = as_docs(texts).withColumn("contaminated", F.lit("own"))
    cleaned = decontamination.remove_benchmark_spans(
        docs, benchmark, window=4
    ).collect()
    assert [row.clean_text for row in cleaned] == [
        "Quiz: ? Ask é.",
        "what is the",
        "x " * 200,
        "",
    ]
    assert (
        decontamination.drop_contaminated(docs, benchmark, window=4).collect()
        == docs.collect()[1:]
    )


def test_hash_collision_is_not_a_match(spark):
    texts = pa.array(["two words"])
    _, _, (ngram_hash,), _ = decontamination._extract_ngrams(2, texts, pa.array([1]))
    for ngram, hit_words in ((b"two words", [0, 1]), (b"other text", [])):
        schema = "ngram binary, length int, hash bigint, item_id bigint"
        index = decontamination._build_ngram_index(
            spark.createDataFrame([(ngram, 2, int(ngram_hash), 1)], schema)
        )
        assert decontamination._scan_for_matches(index, texts)[1].to_pylist() == [
            hit_words
        ]
