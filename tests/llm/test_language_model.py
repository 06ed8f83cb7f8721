from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tickladder.llm import language_model, queries
from tickladder.llm.gru import END_TOKEN, Architecture, Network, initialize_weights

TINY_ARCHITECTURE = Architecture(
    hidden=3, word_classes=2, class_size=3, open_classes=2, window=4
)


@pytest.fixture
def weights():
    size = len(initialize_weights(TINY_ARCHITECTURE, np.ones(TINY_ARCHITECTURE.tokens)))
    return np.random.default_rng(0).normal(size=size)


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(TINY_ARCHITECTURE.tokens, size=(2, 5, 4))
    window = (
        inputs,
        targets,
        np.arange(5)[:, None] < [5, 5, 3, 1],
        rng.normal(size=(3, 4)),
    )

    def loss(params):
        return Network(TINY_ARCHITECTURE, params).loss(*window)[0]

    steps = 1e-6 * np.eye(len(weights))
    numeric_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert Network(TINY_ARCHITECTURE, weights).loss(*window)[1] == pytest.approx(
        numeric_grad, abs=1e-7
    )


def test_next_token_probabilities_sum_to_one(weights):
    streams = [
        np.array([3, 7, token, END_TOKEN]) for token in range(TINY_ARCHITECTURE.tokens)
    ]
    log_p = [
        Network(TINY_ARCHITECTURE, weights).log_probabilities(stream)[2]
        for stream in streams
    ]
    assert np.exp(log_p).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(weights):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, 8, size), END_TOKEN)
        for size in [0, 301, *rng.integers(9, size=700)]
    ]
    single_window_network = Network(replace(TINY_ARCHITECTURE, window=400), weights)
    expected = np.concatenate(
        [single_window_network.log_probabilities(text) for text in texts]
    )
    assert Network(TINY_ARCHITECTURE, weights).log_probabilities(
        np.concatenate(texts)
    ) == pytest.approx(expected)


def test_learns_word_order_and_broadcast_limit_does_not_affect_counts(as_docs):
    sentence = "the cat sat on a mat"
    docs = as_docs(
        [f"{sentence} {generate_text(seed, 3)} {sentence}" for seed in range(1500)]
    )
    eval_docs = as_docs(
        [sentence, "mat a on sat cat the", generate_text(1, 40)]
    ).withColumn("row", F.lit(0))

    def fit_and_score(**options):
        model = language_model.fit(
            docs, Architecture(word_classes=4, class_size=4), **options
        )
        return sorted(language_model.score(eval_docs, model).collect())

    joined = fit_and_score(max_broadcast_words=20)
    broadcast = fit_and_score()
    assert joined[0].base_score == pytest.approx(joined[1].base_score)
    assert joined[0].score > joined[1].score + 5
    assert joined[2][:4] == pytest.approx(broadcast[2][:4])


def test_network_outperforms_unigram_baseline_on_held_out_texts(spark, medium_dir):
    rows = queries.text_likelihoods(spark, medium_dir).filter("held_out").collect()
    assert np.mean([row.score > row.base_score for row in rows]) > 0.9
