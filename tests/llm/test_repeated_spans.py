import random

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import remove_repeated_ngrams, words
from tests.llm.corpus import generate_text
from tickladder.llm.repeated_spans import remove_repeated_spans


@pytest.mark.parametrize(("window", "edge_bits"), [(1, 63), (7, 63), (7, 3)])
def test_handles_branching_graphs_and_edge_hash_collisions(as_docs, window, edge_bits):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)]
    shared_words = generate_text(1, 40).split()
    for seed in range(30):
        start, end = sorted(rng.sample(range(41), 2))
        texts.append(
            f"{generate_text(seed + 2, 5)} {' '.join(shared_words[start:end])} {generate_text(seed + 50, 5)}"
        )
    docs = as_docs(texts).withColumns({"cuts": F.lit("own"), "id_hash": F.lit(0)})

    rows = sorted(remove_repeated_spans(docs, window, edge_bits).collect())
    assert [row.kept_text.split() for row in rows] == remove_repeated_ngrams(
        texts, window
    )
    for row in rows:
        removed_positions = {pos for span in row.removed_spans for pos in range(*span)}
        kept_words = [
            word
            for pos, word in enumerate(words(row.text))
            if pos not in removed_positions
        ]
        assert (kept_words, len(removed_positions), row.cuts) == (
            row.kept_text.split(),
            row.n_removed,
            "own",
        )
