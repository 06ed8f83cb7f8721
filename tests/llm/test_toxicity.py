"""Tests for lexicon matching and toxicity scoring. All insults and misspellings are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import edit_distance
from tests.llm.corpus import generate_text
from tickladder.llm import queries, tables, toxicity
from tickladder.llm.lexicon import Lexicon


@settings(deadline=None)
@given(
    st.lists(st.text("abé", max_size=10), max_size=8),
    st.lists(st.text("abé😀", max_size=11)),
)
def test_automata_match_brute_force_edit_distance(terms, words):
    words += [term[1:] for term in terms] + [
        f"{term[::-1][:2]}b{term[2:]}" for term in terms
    ]
    lexicon = Lexicon(terms, max_edits=2)
    for word, term_id, edits in zip(
        words, *lexicon.match(pa.array(words, pa.string()))
    ):
        distances = [(edit_distance(word, term), term) for term in lexicon.terms]
        matches = [
            (d, term) for d, term in distances if d <= min(2, (len(term) - 1) // 4)
        ]
        assert min(matches, default=None) == (
            None if term_id < 0 else (edits, lexicon.terms[term_id])
        )


def test_short_stems_require_exact_prefix_match():
    term_ids, _ = Lexicon(["grob-"]).match(
        pa.array(["grob", "grobian", "gro", "grabian"])
    )
    assert term_ids.tolist() == [0, 0, -1, -1]


def test_five_letter_stems_allow_one_edit():
    words = ["réeuxment", "réauxment", "réuexment", "réeuux", "réuxment", "raauxment"]
    term_ids, edits = Lexicon(["réeux-"]).match(pa.array(words))
    assert (term_ids.tolist(), edits.tolist()) == (
        [0, 0, 0, 0, 0, -1],
        [0, 1, 1, 1, 1, 0],
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abé", max_size=10), max_size=6),
    st.lists(st.text("abé😀", max_size=12)),
)
def test_stems_match_brute_force_prefix_edit_distance(stems, words):
    def min_edit_distance(word, term):
        prefix_lengths = range(len(word) + 1) if term.endswith("-") else [len(word)]
        return min(
            edit_distance(word[:length], term.rstrip("-")) for length in prefix_lengths
        )

    words += [stem[1:] for stem in stems] + [
        f"{stem[:2]}b{stem[3:]}ab" for stem in stems
    ]
    lexicon = Lexicon([*stems[::2], *(f"{stem}-" for stem in stems)], max_edits=2)
    for word, term_id, edits in zip(
        words, *lexicon.match(pa.array(words, pa.string()))
    ):
        distances = [(min_edit_distance(word, term), term) for term in lexicon.terms]
        matches = [
            (d, term) for d, term in distances if d <= (len(term.rstrip("-")) - 1) // 4
        ]
        assert min(matches, default=None) == (
            None if term_id < 0 else (edits, lexicon.terms[term_id])
        )


def test_context_separates_abuse_from_quotation(as_docs):
    abusive = [
        "You are an idiot.",
        "what a MORON!!!",
        "you stuipd person",
        "such an 1d10t",
        "a pathetc and worthles reply",
        '"Fine", he wrote.\nIdiot. "Bye."',
        f"{generate_text(1, 50_000)} you loser",
    ]
    benign = [
        'The review quoted "you are an idiot" as an example.',
        "In the play “stupid clown” is a term of affection.",
        "He called her an idiot and later apologised.",
        "She is not stupid.",
        "A quiet walk by the river.",
        "",
        None,
    ]
    docs = as_docs(abusive + benign).withColumns(
        {"hits": F.lit(1), "n_words": F.lit("own")}
    )
    rows = toxicity.score(docs, toxicity.ToxicityModel()).collect()
    assert [row.score >= 0.5 for row in rows] == [True] * len(abusive) + [False] * len(
        benign
    )
    assert rows[2].hits[0][:3] == ("stuipd", "stupid", 1)
    assert rows[0].n_words == "own"


def test_fit_learns_toxic_terms_and_benign_words_from_labels(spark, as_docs):
    suffixes = ("a crown", "closer", "fine", "zorblat zorblat")
    docs = as_docs(
        [f"{generate_text(seed, 30)} {suffixes[seed % 4]}" for seed in range(120)]
    )
    labels = spark.range(120).selectExpr("id AS doc_id", "int(id % 4 = 3) AS toxic")
    model = toxicity.fit(docs, labels)
    assert set(model.lexicon.terms) - set(toxicity.INSULTS) == {"zorblat"}
    assert {"crown", "closer"} <= model.ordinary
    rows = toxicity.score(
        as_docs(["you zorblatt", "your crown is closer"]), model
    ).collect()
    assert [row.score >= 0.5 for row in rows] == [True, False]


@pytest.fixture
def fit_on(spark, as_docs):
    def fit(toxic, benign, **kwargs):
        docs = as_docs(toxic + benign)
        labels = docs.select("doc_id", (F.col("doc_id") < len(toxic)).alias("toxic"))
        return toxicity.fit(docs, labels, **kwargs)

    return fit


def get_learned_terms(model):
    return set(model.lexicon.terms) - set(toxicity.INSULTS)


@pytest.mark.parametrize("n_changed", [0, 30])
def test_fit_counts_heavily_duplicated_long_text_once(fit_on, as_docs, n_changed):
    rng = np.random.default_rng(1)
    words = ["".join(letters) for letters in rng.choice([*"chjkmnrvx"], (1500, 9))]
    edit_positions = [set(rng.choice(len(words), n_changed)) for _ in range(60)]
    duplicates = [
        " ".join("ba" if i in positions else word for i, word in enumerate(words))
        for positions in edit_positions
    ]
    toxic = [f"{generate_text(seed, 300)} zorblat zorblat" for seed in range(30)]
    model = fit_on(
        toxic + duplicates, [generate_text(seed, 3000) for seed in range(30, 120)]
    )
    assert get_learned_terms(model) == {"zorblat"}
    rows = toxicity.score(
        as_docs(["you zorblat", generate_text(200, 1500)]), model
    ).collect()
    assert [row.score >= 0.5 for row in rows] == [True, False]


@pytest.mark.parametrize("page", [2, 3000])
def test_max_terms_limits_only_learned_toxic_terms(fit_on, monkeypatch, page):
    monkeypatch.setattr(toxicity, "_TERMS_AT_ONCE", page, raising=False)
    insults = ["zorblat"] * 30 + ["crunxel"] * 25 + ["jivrosh"] * 20
    toxic = [
        f"{generate_text(seed, 30)} {insult}" for seed, insult in enumerate(insults)
    ]
    benign = [
        f"crown closer {generate_text(seed, 30)} crash" for seed in range(100, 300)
    ]
    model = fit_on(toxic, benign, max_terms=2)
    assert get_learned_terms(model) == {"zorblat", "crunxel"}
    assert {"crown", "closer", "crash"} <= model.ordinary


def test_learned_stem_matches_misspellings_but_not_benign_words(fit_on, as_docs):
    suffixes = [f"{consonant}{vowel}" for consonant in "chjkmn" for vowel in "aeiou"]
    toxic = [
        f"{generate_text(seed, 30)} zorblat{suffix} zorblat{suffix}s"
        for seed, suffix in enumerate(suffixes)
    ]
    model = fit_on(
        toxic, [f"{generate_text(seed, 30)} sorblaten" for seed in range(30, 120)]
    )
    assert get_learned_terms(model) == {"zorblat-"}
    rows = toxicity.score(as_docs(["you zorplaten", "you sorblaten"]), model).collect()
    assert [row.score >= 0.5 for row in rows] == [True, False]


def test_held_out_accuracy(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).filter("held_out")
    rows = scored.join(tables.read(spark, large_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02
