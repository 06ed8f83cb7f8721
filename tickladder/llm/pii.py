"""PII detection and redaction using weak supervision.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each. Expectation-maximization estimates each labeler's accuracy from their agreement, without
ground-truth labels. The resulting probabilities train a logistic span classifier, which also uses
shape features and so can classify spans on which all labelers abstain.

All text processing uses row-level Spark built-in functions. Training collects only the counts per
combination of kind, votes and shape, of which there are at most 61,236 in any corpus.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.functions.columns import evaluate_once
from tickladder.llm.frames import ColumnIsolator, with_computed_columns
from tickladder.llm.logistic import fit_logistic, sigmoid
from tickladder.llm.pii_kinds import KINDS, LABELERS, PREFILTER_PATTERNS, PiiKind

_CONTEXT_WINDOW_CHARS = 48
_SHAPES_PER_KIND = 8
_BLOCK_SIZE = 256
# Prior on labeler accuracy, as pseudo-counts: 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20


@dataclass(frozen=True)
class PiiModel:
    reliabilities: dict[str, float]
    vote_weights: list[float]
    shape_weights: list[float]


def fit(docs: DataFrame) -> PiiModel:
    """Fit on all candidate spans in `docs`. If there are none, all labelers get equal weight."""
    spans = _with_candidates(docs.select("text")).select(F.inline("candidates"))
    groups = sorted(spans.groupBy("votes", "shapes").count().collect())
    votes = np.array([group["votes"] for group in groups], float).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([group["count"] for group in groups], float)
    shapes = np.zeros((len(groups), len(KINDS) * _SHAPES_PER_KIND))
    for i, group in enumerate(groups):
        shapes[i, group["shapes"]] = 1

    accuracies = estimate_labeler_accuracies(votes, counts)
    log_odds = np.log(accuracies / (1 - accuracies))
    # Regularize toward a fraction of the labelers' log-odds so shape features explain the rest.
    prior = np.concatenate([0.75 * log_odds, np.zeros(shapes.shape[1])])
    sample_weights = counts * votes.any(axis=1)
    weights = fit_logistic(
        np.hstack([votes, shapes]),
        sigmoid(votes @ log_odds),
        sample_weights,
        prior,
        1.0,
    )
    vote_weights, shape_weights = np.split(weights, [len(LABELERS)])
    return PiiModel(
        dict(zip(LABELERS, accuracies.tolist())),
        vote_weights.tolist(),
        shape_weights.tolist(),
    )


def find_pii_spans(
    docs: DataFrame, model: PiiModel, threshold: float = 0.7
) -> DataFrame:
    """Add `spans` (start, end, kind, is_base, probability), sorted by start and then by kind.

    Offsets are zero-based code point positions, and ends are exclusive. Every valid email, ip, card
    and phone is a base span; invalid ones are dropped. A span of another kind is included if its
    probability is at least `threshold` and no earlier span contains it. A null text has no spans.
    """
    isolator = ColumnIsolator(docs, "text")
    return isolator.lift(_with_spans(isolator.rows, model, threshold), "spans")


def redact(docs: DataFrame, model: PiiModel, threshold: float = 0.7) -> DataFrame:
    """Add `spans` and `redacted`, the text with each span replaced by a placeholder like [EMAIL].

    Overlapping spans share the first span's placeholder. Nulls and texts without spans are
    unchanged.
    """
    isolator = ColumnIsolator(docs, "text")
    spans = F.col("spans")
    chars = F.col("letters")
    max_ends = F.col("reach")
    spans_df = with_computed_columns(
        _with_spans(isolator.rows, model, threshold),
        letters=F.when(F.size(spans) > 0, F.split(_sanitized_text(), "")),
        reach=_running(spans["end"], F.greatest),
    )

    def slice_text(start: Column, end: Column) -> Column:
        return F.concat_ws("", F.slice(chars, start + 1, end - start))

    def redact_segment(span: Column, i: Column) -> Column:
        placeholder = F.format_string("[%s]", F.upper(span["kind"]))
        return F.when(
            span["start"] >= max_ends[i],
            F.concat(slice_text(max_ends[i], span["start"]), placeholder),
        )

    tail = slice_text(F.element_at(max_ends, -1), F.size(chars))
    masked = F.concat_ws("", F.transform(spans, redact_segment), tail)
    redacted = F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))
    return isolator.lift(
        with_computed_columns(spans_df, redacted=redacted), "spans", "redacted"
    )


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    `counts` holds the number of spans for each row of `votes`. Labelers are assumed to make
    independent errors and to be better than chance. A single vote carries no information about
    accuracy, so only rows with multiple votes are used.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(1000):
        pii_probs = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        estimates = (expected_correct + _PRIOR_RIGHT) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(estimates, 0.55, 0.97)
        if np.allclose(previous, accuracies, rtol=0, atol=1e-9):
            break
    return accuracies


def _sanitized_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add `candidates`: start, end, kind index, validity, labeler votes and shape features."""

    def find_matches(kind_index: int, kind: PiiKind) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.split(_sanitized_text(), kind.pattern)
            matches = F.struct(
                F.lit(kind_index).alias("kind"),
                values.alias("values"),
                gaps.alias("gaps"),
            )
            return F.when(F.size(values) > 0, matches)

        values = F.regexp_extract_all(_sanitized_text(), F.lit(kind.pattern), 0)
        return F.when(F.col("screens")[kind.screen], evaluate_once(values, with_gaps))

    prefilters = F.struct(
        *(
            F.col("text").rlike(pattern).alias(name)
            for name, pattern in PREFILTER_PATTERNS.items()
        )
    )
    matches_by_kind = F.array_compact(
        F.array(*(find_matches(*entry) for entry in enumerate(KINDS)))
    )
    candidates = F.transform(
        F.flatten(F.transform(matches_by_kind, _locate_matches)), _apply_labelers
    )
    return with_computed_columns(
        with_computed_columns(docs, screens=prefilters), candidates=candidates
    )


def _locate_matches(found: Column) -> Column:
    """Convert one kind's matches to spans, deriving offsets and context from the gaps between."""
    values, gaps = found["values"], found["gaps"]
    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )

    def build_span(ends: Column, value: Column, i: Column) -> Column:
        is_valid = _dispatch_by_kind(
            found["kind"], lambda kind: kind.is_valid and kind.is_valid(value), True
        )
        return F.struct(
            (ends[i + 1] - F.length(value)).alias("start"),
            ends[i + 1].alias("end"),
            found["kind"].alias("kind"),
            value.alias("value"),
            is_valid.alias("is_valid"),
            F.substring(gaps[i], -_CONTEXT_WINDOW_CHARS, _CONTEXT_WINDOW_CHARS).alias(
                "before"
            ),
            F.substring(gaps[i + 1], 1, _CONTEXT_WINDOW_CHARS).alias("after"),
        )

    return evaluate_once(
        _running(segment_lengths, operator.add),
        lambda ends: F.transform(values, lambda value, i: build_span(ends, value, i)),
    )


def _apply_labelers(span: Column) -> Column:
    def get_vote(labeler: Callable) -> Column:
        return _dispatch_by_kind(span["kind"], lambda kind: labeler(kind, span), 0)

    value = span["value"]
    shapes = [
        F.when(F.length(value) < 12, 0).when(F.length(value) < 24, 1).otherwise(2),
        F.when(~value.rlike("[0-9]"), 3).when(~value.rlike(r"\p{L}"), 4).otherwise(5),
        F.when(span["before"].rlike("""[=:] ?["']?$"""), 6).otherwise(7),
    ]
    return F.struct(
        *(span[name].alias(name) for name in ("start", "end", "kind", "is_valid")),
        F.array(*map(get_vote, LABELERS.values())).alias("votes"),
        F.array(*(span["kind"] * _SHAPES_PER_KIND + shape for shape in shapes)).alias(
            "shapes"
        ),
    )


def _with_spans(docs: DataFrame, model: PiiModel, threshold: float) -> DataFrame:
    shape_weights = F.lit(model.shape_weights)
    base_kinds = [i for i, kind in enumerate(KINDS) if kind.is_base]

    def classify(span: Column) -> Column:
        logit = sum(
            span["votes"][i] * weight for i, weight in enumerate(model.vote_weights)
        )
        logit = F.aggregate(
            span["shapes"], logit, lambda acc, shape: acc + shape_weights[shape]
        )
        probability = 1 / (1 + F.exp(-logit))
        is_base = span["kind"].isin(base_kinds)
        accepted = F.struct(
            *(span[name].alias(name) for name in ("start", "kind", "end")),
            is_base.alias("is_base"),
            probability.alias("probability"),
        )
        return F.when(
            F.when(is_base, span["is_valid"]).otherwise(probability >= threshold),
            accepted,
        )

    def drop_nested_spans(spans: Column) -> Column:
        return evaluate_once(
            _running(spans["end"], F.greatest),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
            ),
        )

    def with_kind_name(span: Column) -> Column:
        return span.withField(
            "kind", F.lit([kind.name for kind in KINDS])[span["kind"]]
        )

    accepted = F.sort_array(F.array_compact(F.transform("candidates", classify)))
    return with_computed_columns(
        _with_candidates(docs),
        spans=F.transform(evaluate_once(accepted, drop_nested_spans), with_kind_name),
    )


def _dispatch_by_kind(
    kind_index: Column, build_expr: Callable[[PiiKind], Column | None], default: object
) -> Column:
    result = F.when(F.lit(False), default)
    for i, kind in enumerate(KINDS):
        if (expr := build_expr(kind)) is not None:
            result = result.when(kind_index == i, expr)
    return result.otherwise(default)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of `values` with a leading 0. Uses blocks for speed on long arrays."""

    def scan(array: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(array, F.array(F.lit(0)).cast("array<int>"), append_next)

    def scan_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(array, start, _BLOCK_SIZE))
        )

    def apply_offset(block: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(block, 1, _BLOCK_SIZE), lambda value: combine(offset, value)
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), apply_offset)
        )

    return evaluate_once(evaluate_once(values, scan_blocks), merge_blocks)
