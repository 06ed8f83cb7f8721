import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tickladder.llm import quality_classifier, queries, tables


def test_held_out_accuracy(spark, medium_dir):
    scored = queries.quality_scores(spark, medium_dir).filter("held_out")
    rows = scored.join(tables.read(spark, medium_dir, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    ratios = rng.normal(size=12)
    labels = rng.choice([-1.0, 1.0], 40)
    vectors = [rng.choice(12, 4, replace=False) for _ in labels]
    dense = np.array([np.isin(range(12), vector) * ratios for vector in vectors])
    dense = np.column_stack(
        [dense / np.linalg.norm(dense, axis=1, keepdims=True), np.ones(40)]
    )

    def objective(weights):
        return (
            weights @ weights / 2 + np.maximum(1 - labels * (dense @ weights), 0).sum()
        )

    solution = np.append(
        *quality_classifier.dual_coordinate_descent(vectors, labels, ratios, 1, 0, 2000)
    )
    assert all(
        objective(solution) < objective(solution + step)
        for step in rng.normal(0, 0.01, (300, 13))
    )


def test_capped_sample_detects_low_quality_text_and_ignores_extra_columns(
    spark, as_docs
):
    texts = [
        generate_text(seed, 50).replace(" ", " | " if seed % 2 else " ")
        for seed in range(120)
    ]
    docs = as_docs(texts).withColumns({"score": F.lit("old"), "features": F.lit(1)})
    labels = spark.range(100).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    model = quality_classifier.fit(docs, labels, max_examples=60, max_indicators=4000)
    rows = quality_classifier.score(docs, model).collect()
    assert [row.score >= 0.5 for row in rows] == [True, False] * 60
    assert {row.features for row in rows} == {1}


def test_scores_are_neutral_without_labels(spark, as_docs):
    docs = as_docs(["some text", "", None])
    model = quality_classifier.fit(
        docs, spark.createDataFrame([], "doc_id bigint, quality int")
    )
    scores = [row.score for row in quality_classifier.score(docs, model).collect()]
    assert scores == pytest.approx([0.5] * 3)
