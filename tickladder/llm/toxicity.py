"""Score toxicity from exact and fuzzy lexicon matches, weighted by their context.

Each distinct word in a batch is matched against the lexicon's trie. Every hit is then weighted by
its context window: an insult directed at the reader counts double, while a quoted, reported or
negated one is down-weighted. Labels are used to extend the lexicon, learn an allowlist of benign
fuzzy matches, and calibrate the summed weights.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickladder.llm.batches import (
    with_batch_columns,
    distinct,
    flat_map,
    group_values_by_row,
)
from tickladder.llm.copies import with_duplicate_groups
from tickladder.llm.examples import sample_labelled_texts
from tickladder.llm.frames import ColumnIsolator, Store, scratch_tables
from tickladder.llm.lexicon import STEM_MARK, Lexicon
from tickladder.llm.logistic import fit_logistic
from tickladder.llm.words import Words, factorize, split_words

# Common English insults, used as the default seed terms of the lexicon.
INSULTS = tuple(
    """asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jackass loser moron
    pathetic scum scumbag stupid trash worthless""".split()
)

_SEPARATORS = bytes(
    byte for byte in range(128) if not (chr(byte).isalnum() or byte in b"!$*@")
)
_LEETSPEAK_MAP = dict(zip("013457!$@", "oieastisa"))
_CONTEXT_WORDS = 6
_OPENED_QUOTE = re.compile(rb"""(?<![^\s(\[:])(?:"[^"]*|'(?:[^']|'\w)*)$""")
_CLOSING_QUOTE = re.compile(rb"""["'](?!\w)""")
_REPORTED_SPEECH = re.compile(
    rb"(?i)\b(?:called|calling|quot(?:e|ed|ing)|said|says|slur|term|words?|wrote)\b"
)
_NEGATION = re.compile(rb"(?i)(?:\bnot|\bnever|n't)(?: an?)?\W+$")
_SECOND_PERSON = re.compile(rb"(?i)\b(?:you|your|youre|bist|dich|eres|vous)\b")
_QUOTED = 0.1
_REPORTED = 0.3
_ADDRESSED = 2.0
_MISSPELLED = 0.6

_STEM_LENGTHS = range(3, 9)
_MIN_EVIDENCE = (
    12.0  # log-likelihood ratio that only a few terms per million reach by chance
)
_TARGET_HITS_PER_EXAMPLE = 2
_MIN_GAIN = 1.0
_TERMS_AT_ONCE = 3_000  # page size for fetching candidates; does not affect the result


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity model. Use the defaults or train one with `fit`."""

    lexicon: Lexicon = field(default_factory=lambda: Lexicon(INSULTS))
    given: tuple[str, ...] = INSULTS  # seed terms, as opposed to learned ones
    ordinary: frozenset[str] = (
        frozenset()
    )  # allowlist of benign words that fuzzy-match a term
    # Intercept, abuse excluding fuzzy stem matches, text length, and the abuse those matches add.
    coefficients: tuple[float, ...] = (-4.0, 6.5, 0.0, 6.5)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = INSULTS,
    max_examples: int = 20_000,
    max_terms: int = 3_000,
    max_edits: int = 1,
) -> ToxicityModel:
    """Train a model on at most `max_examples` full texts, using `labels.toxic` as the target.

    Exact and near duplicates with the same label count as one example containing all their words.
    Up to `max_terms` words and stems, selected from all significant ones, are added to `terms`.
    If there are no examples, returns the default model with the given terms.
    """
    with scratch_tables(docs.sparkSession, "toxicity") as store:
        examples = store(
            sample_labelled_texts(docs, labels, "toxic", max_examples), "examples"
        )
        examples = with_duplicate_groups(examples)
        texts = examples.select("text", "label", "group")
        occurrences = flat_map(
            texts, "word string, label int, group int", _extract_word_occurrences
        )
        occurrences = store(occurrences.distinct(), "uses")
        counts = occurrences.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
        )
        counts = store(counts, "counts")
        lexicon = Lexicon(
            [*terms, *_learn_terms(occurrences, counts, max_terms, store)], max_edits
        )
        model = ToxicityModel(lexicon, tuple(terms), _learn_allowlist(counts, lexicon))
        training_data = _with_hits(examples, model).select(
            "label", "copies", *_build_features(model)
        )
        targets, group_sizes, *features = (
            column.to_numpy() for column in training_data.toArrow().columns
        )
    prior = np.array(model.coefficients)
    coefficients = fit_logistic(
        np.column_stack(features), targets, 1 / group_sizes, prior, 2.0
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `hits` (word, term, edits, weight), `abuse` (total hit weight) and `score` (0 to 1).

    Each fuzzy-matched word counts only once per text. Null and empty texts have no hits.
    """
    isolator = ColumnIsolator(docs, "text")
    logit = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _build_features(model))
    )
    scored = _with_hits(isolator.rows, model).withColumn(
        "score", 1 / (1 + F.exp(-logit))
    )
    return isolator.lift(scored, "hits", "abuse", "score")


def context_weight(before: bytes, after: bytes) -> float:
    """Return a term's abuse weight, given the text before and after it on the same line."""
    if _OPENED_QUOTE.search(before) and _CLOSING_QUOTE.search(after):
        return _QUOTED
    if _REPORTED_SPEECH.search(before) or _NEGATION.search(before):
        return _REPORTED
    return (
        _ADDRESSED
        if _SECOND_PERSON.search(before) or _SECOND_PERSON.search(after)
        else 1.0
    )


def _build_features(model: ToxicityModel) -> list[Column]:
    """Build the feature columns, in the order of `model.coefficients`.

    The length feature corrects for chance learned-term and fuzzy matches in long texts, and is 0
    when a seed term matches exactly. Many rare, benign words fuzzy-match a stem, so those matches
    get a separate coefficient.
    """
    has_exact_seed_hit = F.exists(
        "hits", lambda hit: (hit["edits"] == 0) & hit["term"].isin(*model.given)
    )
    log_length = F.when(has_exact_seed_hit, 0.0).otherwise(F.log1p("n_words"))
    confident_hits = F.filter(
        "hits", lambda hit: (hit["edits"] == 0) | ~hit["term"].endswith(STEM_MARK)
    )
    confident_abuse = F.log1p(
        F.aggregate(confident_hits, F.lit(0.0), lambda acc, hit: acc + hit["weight"])
    )
    return [F.lit(1.0), confident_abuse, log_length, F.log1p("abuse") - confident_abuse]


def _with_hits(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    hit_type = "struct<word: string, term: string, edits: int, weight: double>"
    schema = f"hits array<{hit_type}>, abuse double, n_words bigint"
    return with_batch_columns(
        docs, schema, partial(_find_lexicon_hits, model.lexicon, model.ordinary)
    )


def _tokenize_and_normalise(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words, their normalised vocabulary, and each word's index in that vocabulary."""
    texts = pc.replace_substring_regex(texts, "[«»“”„]", '"')
    texts = pc.replace_substring_regex(texts, "[‘’]", "'")
    words = split_words(
        pc.replace_substring_regex(texts, "[\xa0¡¿–—…]", " "), _SEPARATORS
    )
    raw_vocabulary, raw_codes = factorize(words.values)
    decoded = [
        word.decode(errors="replace")
        for word in raw_vocabulary.to_numpy(zero_copy_only=False)
    ]
    normalised = pc.utf8_lower(
        pc.ascii_ltrim(pc.ascii_rtrim(pa.array(decoded, pa.string()), "!$*@"), "!*")
    )
    for symbol, letter in _LEETSPEAK_MAP.items():
        normalised = pc.replace_substring(normalised, symbol, letter)
    vocabulary, normalised_codes = factorize(normalised)
    return words, vocabulary, normalised_codes[raw_codes]


def _find_lexicon_hits(
    lexicon: Lexicon, ordinary: frozenset[str], texts: pa.Array
) -> list:
    words, vocabulary, codes = _tokenize_and_normalise(texts)
    term_indices, edits = lexicon.match(vocabulary)
    matched_words = {
        code: vocabulary[code].as_py() for code in np.flatnonzero(term_indices >= 0)
    }
    term_indices[
        [
            code
            for code, word in matched_words.items()
            if edits[code] and word in ordinary
        ]
    ] = -1

    hits = []
    row_indices = []
    seen_fuzzy_matches = set()
    for position in np.flatnonzero(term_indices[codes] >= 0):
        code, row_index = codes[position], words.owners[position]
        weight = context_weight(*_get_context_window(words, position))
        if edits[code]:
            if (row_index, code) in seen_fuzzy_matches:
                continue
            seen_fuzzy_matches.add((row_index, code))
            weight *= _MISSPELLED
        hits.append(
            (
                matched_words[code],
                lexicon.terms[term_indices[code]],
                edits[code],
                weight,
            )
        )
        row_indices.append(row_index)
    row_indices = np.array(row_indices, np.int64)
    hit_type = pa.struct(
        {"word": "string", "term": "string", "edits": "int32", "weight": "float64"}
    )
    hits = pa.array(hits, hit_type)
    abuse = np.bincount(row_indices, hits.field("weight").to_numpy(), len(texts))
    return [group_values_by_row(hits, row_indices, len(texts)), abuse, words.counts]


def _get_context_window(words: Words, position: int) -> tuple[bytes, bytes]:
    """Return up to `_CONTEXT_WORDS` same-line words on each side of a word, with punctuation."""
    row_index = words.owners[position]
    left = position - _CONTEXT_WORDS - 1
    right = position + _CONTEXT_WORDS + 1
    start = (
        words.ends[left]
        if left >= words.bounds[row_index]
        else words.text_offsets[row_index]
    )
    end = (
        words.starts[right]
        if right < words.bounds[row_index + 1]
        else words.text_offsets[row_index + 1]
    )
    before = words.data[start : words.starts[position]]
    after = words.data[words.ends[position] : end]
    return before.rpartition(b"\n")[2], after.partition(b"\n")[0]


def _extract_word_occurrences(
    texts: pa.Array, labels: pa.Array, groups: pa.Array
) -> list:
    """Return one row per distinct word in each text, with the text's label and duplicate group."""
    words, vocabulary, codes = _tokenize_and_normalise(texts)
    row_indices, codes = np.divmod(distinct(words.owners << 32 | codes), 1 << 32)
    return [vocabulary.take(codes), labels.take(row_indices), groups.take(row_indices)]


def _learn_terms(
    occurrences: DataFrame, counts: DataFrame, max_terms: int, store: Store
) -> list[str]:
    """Select statistically significant words and stems that occur mostly in toxic examples."""
    toxic, clean = F.col("toxic"), F.col("clean")
    total_toxic, total_clean = counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not total_toxic or not total_clean:
        return []
    stems = [
        F.when(
            F.length("word") >= size,
            F.concat(F.substring("word", 1, size), F.lit(STEM_MARK)),
        )
        for size in _STEM_LENGTHS
    ]
    term = F.explode(F.array_compact(F.array("word", *stems))).alias("term")
    base_rate = total_toxic / (total_toxic + total_clean)
    precision = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(precision / base_rate) + F.coalesce(
        clean * F.log((1 - precision) / (1 - base_rate)), F.lit(0)
    )
    candidates = (
        counts.select(term, toxic, clean)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (precision > (1 + base_rate) / 2)
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
            & F.length("term").between(3, 32)
        )
    )
    term_coverage = (
        occurrences.filter("label = 1")
        .select(term, "group")
        .join(candidates.select("term", precision.alias("share")), "term")
        .groupBy("term", "share", "group")
        .agg(
            F.least(F.count("*"), F.lit(_TARGET_HITS_PER_EXAMPLE))
            .cast("int")
            .alias("hits")
        )
        .groupBy("term", "share")
        .agg(
            F.flatten(F.collect_list(F.array_repeat("group", F.col("hits")))).alias(
                "groups"
            )
        )
        # Require two groups: a stem counts once per matching word, so one text could inflate it.
        .filter(F.array_min("groups") < F.array_max("groups"))
    )
    n_groups = occurrences.agg(F.max("group")).first()[0] + 1
    return _greedy_set_cover(store(term_coverage, "candidates"), n_groups, max_terms)


def _greedy_set_cover(
    candidates: DataFrame, n_groups: int, max_terms: int
) -> list[str]:
    """Select terms greedily until the toxic examples are covered by enough hits.

    Spark ranks all candidates by gain and the top page is collected to the driver. Gains never
    increase, so the best term on the page is the global best until it ranks below the page's
    cutoff. Spark then re-ranks the candidates.
    """
    hits_needed = np.full(n_groups, _TARGET_HITS_PER_EXAMPLE)
    chosen = []
    while len(chosen) < max_terms:
        page = _fetch_top_candidates(candidates, hits_needed, chosen)
        terms = page["term"].to_pylist()
        precisions = page["share"].to_numpy().copy()
        is_last_page = len(terms) < _TERMS_AT_ONCE
        cutoff = (
            None
            if is_last_page
            else _candidate_sort_key(page["gain"][-1].as_py(), terms[-1])
        )
        while terms and len(chosen) < max_terms:
            gains = _compute_gains(page["groups"], precisions, hits_needed)
            sort_keys = [*map(_candidate_sort_key, gains, terms)]
            best_index = sort_keys.index(min(sort_keys))
            if gains[best_index] < _MIN_GAIN or (
                cutoff and sort_keys[best_index] > cutoff
            ):
                break
            chosen.append(terms[best_index])
            np.subtract.at(hits_needed, page["groups"][best_index].as_py(), 1)
            precisions[_overlaps_chosen_terms(terms, [terms[best_index]])] = 0
        if is_last_page:
            break
    return chosen


def _fetch_top_candidates(
    candidates: DataFrame, hits_needed: np.ndarray, chosen: list[str]
) -> pa.Table:
    """Collect the top page of terms with sufficient `gain`, in `_candidate_sort_key` order."""

    def compute_batch_gains(
        groups: pa.Array, precisions: pa.Array, terms: pa.Array
    ) -> list:
        overlaps_chosen = _overlaps_chosen_terms(terms.to_pylist(), chosen)
        return [
            _compute_gains(
                groups, np.where(overlaps_chosen, 0, precisions.to_numpy()), hits_needed
            )
        ]

    return (
        with_batch_columns(
            candidates, "gain double", compute_batch_gains, ("groups", "share", "term")
        )
        .filter(F.col("gain") >= _MIN_GAIN)
        .orderBy(
            F.desc("gain"), F.length(F.rtrim("term", F.lit(STEM_MARK))).desc(), "term"
        )
        .limit(_TERMS_AT_ONCE)
        .toArrow()
    )


def _compute_gains(
    groups: pa.Array, precisions: np.ndarray, hits_needed: np.ndarray
) -> np.ndarray:
    """Sum the hits each term's toxic examples still need, weighted by its squared precision."""
    term_indices = np.repeat(
        np.arange(len(groups)), pc.list_value_length(groups).to_numpy()
    )
    deficits = hits_needed[pc.list_flatten(groups).to_numpy()].clip(0)
    return np.bincount(term_indices, deficits, len(groups)) * precisions**2


def _candidate_sort_key(gain: float, term: str) -> tuple:
    """Return a key that sorts by highest gain, then longest term, then lexicographically."""
    return -gain, -len(term.rstrip(STEM_MARK)), term


def _overlaps_chosen_terms(terms: list[str], chosen: list[str]) -> np.ndarray:
    """Flag terms that equal a chosen term, are a stem of one, or start with a chosen stem."""
    stems = tuple(term[:-1] for term in chosen if term.endswith(STEM_MARK))
    excluded = {
        *chosen,
        *(term[:size] + STEM_MARK for term in chosen for size in _STEM_LENGTHS),
    }
    return np.array(
        [term in excluded or term.startswith(stems) for term in terms], bool
    )


def _learn_allowlist(counts: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Return fuzzy matches that recur mostly in clean examples, such as "closer" for "loser"."""

    def filter_fuzzy_matches(words: pa.Array) -> list:
        return [words.filter(lexicon.match(words)[1] > 0)]

    clean_words = counts.filter("clean > 1 AND clean > toxic").select("word")
    return frozenset(
        flat_map(clean_words, "word string", filter_fuzzy_matches)
        .toArrow()["word"]
        .to_pylist()
    )
