import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickladder.llm import pieces


@pytest.mark.parametrize("max_chunks", [0, 30, 100_000])
def test_encode_and_decode_match_sentencepiece_for_any_table_size(as_docs, max_chunks):
    rng, model = random.Random(0), pieces.read_model()
    parts = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "ing",
        "é",
        "😀",
        "42",
        "<s>",
        "\0",
        "�",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1500)] + [
        None
    ]
    docs = as_docs(texts).withColumn("IDS", F.lit("old"))
    add_bos_eos = max_chunks != 30

    rows = pieces.decode(
        pieces.encode(docs, model, add_bos_eos, max_chunks), model
    ).collect()
    tokenizer = SentencePieceProcessor(
        model_proto=model, add_bos=add_bos_eos, add_eos=add_bos_eos
    )
    expected = [tokenizer.encode(text or "") for text in texts]
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == [
        tokenizer.decode(ids) or "" for ids in expected
    ]


def test_null_array_decodes_to_empty_string(spark):
    df = spark.createDataFrame([(None,)], "ids array<int>")
    assert pieces.decode(df, pieces.read_model()).first().decoded == ""


def test_rejects_model_with_pieces_spanning_whitespace(as_docs):
    # Modify one vocabulary piece so that it spans whitespace.
    invalid_model = pieces.read_model().replace("▁which".encode(), "wh▁ich".encode(), 1)
    with pytest.raises(ValueError, match="cross white space"):
        pieces.encode(as_docs(["text"]), invalid_model)
