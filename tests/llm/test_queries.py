"""Check every query against brute force, and two against SQL, on sample, edge-case and empty tables."""

import html
import re
import struct
from collections import Counter

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm import brute_force
from tests.llm.brute_force import sha256, words
from tests.llm.corpus import read_rows
from tickladder.llm import pieces, queries, queries_sql


@pytest.fixture
def docs(corpus_dir):
    return read_rows(corpus_dir, "documents", "doc_id", "text")


def assert_rows(result_df, expected):
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def query_row_counts(sql, folder):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return Counter(conn.sql(sql).fetchall())


def test_page_texts(spark, corpus_dir):
    def extract_article(page):
        body = (page or "").rpartition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", body)
        )
        text = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        return text, len(text)

    pages = read_rows(corpus_dir, "pages", "page_id", "url", "html")
    expected = [(page_id, url, *extract_article(page)) for page_id, url, page in pages]
    assert_rows(queries.page_texts(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("query", "fold"),
    [(queries.quality_scores, (1, 3)), (queries.toxicity_scores, (0, 5))],
)
def test_classifiers_score_every_row(spark, corpus_dir, docs, query, fold):
    rows = query(spark, corpus_dir).collect()
    expected = [(doc_id, brute_force.in_fold(doc_id, *fold)) for doc_id, _ in docs]
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_text_likelihoods(spark, corpus_dir, docs):
    def sort_key(row):
        return str(row[:5]), row[5]

    rows = sorted(
        map(tuple, queries.text_likelihoods(spark, corpus_dir).collect()), key=sort_key
    )
    expected = sorted(brute_force.unigram_scores(docs), key=sort_key)
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row[5] for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-1e7 < row[6] < 0 for row in rows)


def test_repeated_span_removal(spark, corpus_dir, docs):
    deduplicated = brute_force.remove_repeated_ngrams([text for _, text in docs], 35)
    expected = [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for (doc_id, text), kept_words in zip(docs, deduplicated)
    ]
    assert_rows(queries.repeated_span_removal(spark, corpus_dir), expected)
    assert query_row_counts(queries_sql.WORDS_OUTSIDE_REPEATS, corpus_dir) == Counter(
        expected
    )


def test_simhash_groups(spark, corpus_dir, docs):
    assert_rows(
        queries.simhash_groups(spark, corpus_dir), brute_force.simhash_groups(docs)
    )


def test_quality_verdicts(spark, corpus_dir, docs):
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [(doc_id, *brute_force.text_counts(text)) for doc_id, text in docs]
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_benchmark_overlap(spark, corpus_dir, docs):
    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (doc_id, *brute_force.benchmark_overlap(text, items)) for doc_id, text in docs
    ]
    assert_rows(queries.benchmark_overlap(spark, corpus_dir), expected)
    assert query_row_counts(queries_sql.BENCHMARK_HITS, corpus_dir) == Counter(expected)


def test_piece_round_trip(spark, corpus_dir, docs):
    tokenizer = SentencePieceProcessor(
        model_proto=pieces.read_model(), add_bos=True, add_eos=True
    )

    def summarize_tokens(ids):
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(tokenizer.decode(ids)),
        )

    expected = [
        (doc_id, *summarize_tokens(tokenizer.encode(text or "")))
        for doc_id, text in docs
    ]
    assert_rows(queries.piece_round_trip(spark, corpus_dir), expected)


def test_personal_data_spans(spark, corpus_dir, docs):
    def summarize_spans(spans):
        pii_types = [pii_type for pii_type, _, _ in spans]
        serialized = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        return *map(pii_types.count, ("email", "ip", "card", "phone")), sha256(
            serialized
        )

    expected = [
        (doc_id, *summarize_spans(brute_force.find_pii_spans(text)))
        for doc_id, text in docs
    ]
    assert_rows(queries.personal_data_spans(spark, corpus_dir).drop("spans"), expected)
