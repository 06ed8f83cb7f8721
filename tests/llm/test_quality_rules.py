import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import text_counts
from tests.llm.corpus import generate_text
from tickladder.llm import quality_rules, tables
from tickladder.llm.frames import stored
from tickladder.llm.quality_rules import Condition, Rule
from tickladder.llm.text_statistics import COUNTS


def make_examples(spark, is_bad):
    rng = random.Random(0)
    points = [[rng.randrange(10) for _ in "abc"] for _ in range(3000)]
    rows = [
        (int(not is_bad(rng, *point)), index, *point)
        for index, point in enumerate(points)
    ]
    return stored(
        spark.createDataFrame(rows, "label int, draw int, a int, b int, c int"), "rules"
    )


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    examples = make_examples(
        spark, lambda rng, a, b, c: (a > 5 and b < 4 or c > 8) ^ (rng.random() < 0.02)
    )
    rules = quality_rules.learn_rules(examples, "abc")
    is_rejected = quality_rules.first_matching_rule(rules).isNotNull()
    assert (
        examples.filter(is_rejected != F.expr("a > 5 AND b < 4 OR c > 8")).count() < 30
    )
    assert any(
        {"a > 5.5", "b < 3.5"} <= set(map(str, rule.conditions)) for rule in rules
    )


@pytest.mark.parametrize("bad_share", [0, 0.2, 1])
def test_learns_no_rules_when_labels_are_independent_of_features(spark, bad_share):
    examples = make_examples(spark, lambda rng, *_: rng.random() < bad_share)
    assert quality_rules.learn_rules(examples, "abc") == []


def test_reports_first_matching_rule_without_python_udfs(as_docs):
    rules = [
        Rule((Condition("n_symbols", True, 2),)),
        Rule((Condition("digit_share", True, 0),)),
    ]
    texts = [
        "# # # 1",
        f"{generate_text(1, 60)} ### 1",
        f"{generate_text(1, 60)} 1",
        generate_text(1, 60),
    ]
    docs = as_docs(texts).withColumns({"words": F.lit("own"), "KEPT": F.lit("old")})
    result = quality_rules.apply_rules(docs, rules)
    assert [(row.rejected_by, row.kept, row.words) for row in result.collect()] == [
        ("n_words < 50", False, "own"),
        ("n_symbols > 2", False, "own"),
        ("digit_share > 0", False, "own"),
        (None, True, "own"),
    ]
    plan = result.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("sort_array") == 1


def test_counts_match_brute_force_on_random_texts(as_docs):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ab#é  \n\r\v", k=rng.randrange(120))) for _ in range(400)
    ]
    counts = quality_rules.apply_rules(as_docs(texts), []).select(
        *COUNTS, "base_failed"
    )
    assert counts.collect() == [text_counts(text) for text in texts]


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (
        tables.read(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = quality_rules.fit(docs, labels.filter("doc_id % 2 = 0"))
    held_out = quality_rules.apply_rules(docs, rules).filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    assert (
        np.mean(
            [
                row.kept == row.quality
                for row in held_out.join(labels, "doc_id").collect()
            ]
        )
        > 0.98
    )
