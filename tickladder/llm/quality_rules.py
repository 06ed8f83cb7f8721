"""Quality rules as a learned decision list.

Rules are learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994). A
rule is grown on two thirds of the examples, one threshold at a time, and pruned on the remaining
third; the examples it covers are removed, and the next rule is grown on the rest. Spark does all
the aggregation, and the final list is a single CASE expression. No Python runs on the executors.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickladder.llm.examples import sample_labelled_texts
from tickladder.llm.frames import ColumnIsolator, scratch_tables
from tickladder.llm.text_statistics import COUNTS, RATIOS, with_statistics


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<'} {self.threshold:.4g}"

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value < self.threshold


@dataclass(frozen=True)
class Rule:
    """Rejects the documents that meet all of its conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self) -> Column:
        return reduce(
            operator.and_, (condition.holds() for condition in self.conditions)
        )


BASE_RULES = (
    Rule((Condition("n_words", above=False, threshold=50),)),
    Rule((Condition("repeat_word_share", above=True, threshold=0.5),)),
)


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **options
) -> list[Rule]:
    """Learn rules to follow the base rules, using up to `max_examples` `labels.quality` labels."""
    with scratch_tables(docs.sparkSession, "quality-rules") as materialize:
        examples = with_statistics(
            sample_labelled_texts(docs, labels, "quality", max_examples)
        )
        statistics = (*RATIOS, "n_words")
        unmatched_df = examples.filter(first_matching_rule(BASE_RULES).isNull())
        train_df = materialize(
            unmatched_df.select("label", "draw", *statistics), "examples"
        )
        return learn_rules(train_df, statistics, **options)


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text's counts, `base_failed`, `rejected_by` (the first matching rule) and `kept`.

    The base rules are applied before `rules`. A null or empty text has no words, so it fails the
    first base rule.
    """
    isolator = ColumnIsolator(docs, "text")
    rejected_by = first_matching_rule([*BASE_RULES, *rules])
    evaluated_df = with_statistics(isolator.rows).withColumns(
        {
            "base_failed": first_matching_rule(BASE_RULES).isNotNull(),
            "rejected_by": rejected_by,
            "kept": rejected_by.isNull(),
        }
    )
    return isolator.lift(evaluated_df, *COUNTS, "base_failed", "kept", "rejected_by")


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the description of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(), str(rule))
    return case_expr


def learn_rules(
    examples: DataFrame,
    statistics: Sequence[str],
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules over non-negative numeric columns that cover the bad rows (`label` 0).

    The integer `draw` assigns each row to the growing or pruning set. Learning stops at the first
    rule with too little support or precision, or that covers no more bad than good pruning rows.
    """
    in_pruning_set = F.pmod("draw", F.lit(3)) == 0
    rules = []
    while len(rules) < max_rules:
        conditions = _grow_rule(
            examples.filter(~in_pruning_set), statistics, max_conditions
        )
        if not conditions:
            break
        rule, coverage = _prune_rule(conditions, examples, in_pruning_set)
        is_reliable = coverage.bad >= max(
            min_support, min_precision * (coverage.bad + coverage.good)
        )
        if not is_reliable or coverage.unseen_bad <= coverage.unseen_good:
            break
        rules.append(rule)
        examples = examples.filter(~rule.holds())
    return rules


def _grow_rule(
    examples: DataFrame, statistics: Sequence[str], max_conditions: int
) -> list[Condition]:
    """Greedily add conditions by FOIL gain while it is positive, breaking ties by widest gap."""
    conditions = []
    while len(conditions) < max_conditions:
        splits = [
            split
            for i, bins in groupby(
                _compute_histograms(examples, statistics), operator.itemgetter("pos")
            )
            for split in _generate_candidate_splits(statistics[i], list(bins))
        ]
        if not splits:
            break
        _, condition, is_pure = max(splits, key=operator.itemgetter(0))
        conditions.append(condition)
        if is_pure:
            break
        examples = examples.filter(condition.holds())
    return conditions


def _compute_histograms(examples: DataFrame, statistics: Sequence[str]) -> list[Row]:
    """Return counts sorted by statistic and log-scale bin. Each statistic has under 1,300 bins."""
    values = F.array(*(F.col(name).cast("double") for name in statistics))
    return sorted(
        examples.select("label", F.posexplode(values))
        .groupBy("pos", F.floor(16 * F.log2(F.col("col") + 1e-4)).alias("bin"))
        .agg(
            F.count_if(F.col("label") == 0).alias("bad"),
            F.count("*").alias("size"),
            F.min("col").alias("least"),
            F.max("col").alias("greatest"),
        )
        .collect()
    )


def _generate_candidate_splits(
    statistic: str, bins: list[Row]
) -> Iterator[tuple[tuple[float, float], Condition, bool]]:
    """Yield ((gain, gap), condition, is_pure) for each positive-gain split midway between bins."""
    total_bad = sum(row.bad for row in bins)
    total_size = sum(row.size for row in bins)
    bad_below = size_below = 0
    for lower, upper in pairwise(bins):
        bad_below = bad_below + lower.bad
        size_below = size_below + lower.size
        threshold = (lower.greatest + upper.least) / 2
        gap = (upper.least - lower.greatest) / (bins[-1].greatest - bins[0].least)
        sides = {
            False: (bad_below, size_below),
            True: (total_bad - bad_below, total_size - size_below),
        }
        for above, (n_bad, size) in sides.items():
            if n_bad * total_size > total_bad * size:
                gain = n_bad * math.log2(n_bad / size * total_size / total_bad)
                yield (gain, gap), Condition(statistic, above, threshold), n_bad == size


def _prune_rule(
    conditions: list[Condition], examples: DataFrame, in_pruning_set: Column
) -> tuple[Rule, Row]:
    """Return the shortest prefix that scores best on the pruning set, and its coverage counts."""
    prefixes = [Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))]
    is_bad = F.col("label") == 0
    filters = {
        "bad": is_bad,
        "good": ~is_bad,
        "unseen_bad": is_bad & in_pruning_set,
        "unseen_good": ~is_bad & in_pruning_set,
    }

    def count_coverage(rule: Rule) -> Column:
        return F.struct(
            *(
                F.count_if(rule.holds() & predicate).alias(name)
                for name, predicate in filters.items()
            )
        )

    def smoothed_precision(candidate: tuple[Rule, Row]) -> float:
        _, coverage = candidate
        return (coverage.unseen_bad + 1) / (
            coverage.unseen_bad + coverage.unseen_good + 2
        )

    return max(
        zip(prefixes, examples.agg(*map(count_coverage, prefixes)).first()),
        key=smoothed_precision,
    )
