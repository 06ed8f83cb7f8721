from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.brute_force import sha256
from tests.llm.corpus import make_document, generate_text, write_corpus
from tickladder.llm import pieces, tables
from tickladder.llm.frames import stored


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(30)}
    junk = {
        doc_id: generate_text(doc_id, 80).replace(" ", "### ")
        for doc_id in range(30, 50)
    }
    question = generate_text(99, 30)
    # The email address is synthetic.
    special = {50: "too short", 51: texts[0], 52: f"{generate_text(52, 90)} {question}"}
    special[53] = f"{generate_text(53, 90)} jo@example.org"
    data_dir = write_corpus(
        tmp_path,
        documents=[make_document(*entry) for entry in (texts | junk | special).items()],
        labels=[(doc_id, int(doc_id < 30), 0) for doc_id in range(10, 45)],
        benchmark=[(1, question)],
    )
    conflicting_cols = dict.fromkeys(
        ["kept", "fingerprint", "contaminated", "spans", "ids"], F.lit("own")
    )
    docs, ids_by_stage = tables.read(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == tables.read(spark, data_dir, "documents").dtypes
        docs = stored(stage(spark, docs.withColumns(conflicting_cols), data_dir), name)
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))

    assert ids_by_stage == [[*texts, 51, 52, 53], [*texts, 52, 53], *[[*texts, 53]] * 3]
    tokenizer = SentencePieceProcessor(model_proto=pieces.read_model())
    decoded = {row.doc_id: tokenizer.decode(row.ids) for row in docs.collect()}
    assert decoded == texts | {53: f"{generate_text(53, 90)} [EMAIL]"}


def test_last_stage_decodes_every_row(spark, tmp_path):
    texts = [generate_text(1, 300), "  two   words ", "ﬁ 😀 日本語", "", None]
    data_dir = write_corpus(
        tmp_path, documents=[make_document(*entry) for entry in enumerate(texts)]
    )
    encoded = corpus_pipeline.encode_texts(
        spark, tables.read(spark, data_dir, "documents"), data_dir
    )
    tokenizer = SentencePieceProcessor(
        model_proto=pieces.read_model(), add_bos=True, add_eos=True
    )
    expected = [
        sha256(tokenizer.decode(tokenizer.encode(text or ""))) for text in texts
    ]
    assert [row.decoded_sha256 for row in sorted(encoded.collect())] == expected


def test_edge_case_rows_are_filtered_and_deduplicated(spark, odd_corpus_dir):
    rows = corpus_pipeline.run_pipeline(spark, odd_corpus_dir).collect()
    doc_ids = [row.doc_id for row in rows]
    assert [doc_ids.count(doc_id) for doc_id in (0, 14, 15, 17, 100, 101, None)] == [
        0,
        1,
        0,
        0,
        1,
        2,
        2,
    ]
    assert all(row.n_tokens == len(row.ids) > 2 for row in rows)


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus_dir).collect() == []
