"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
_SYLLABLES = "ba de fi go ku la me ni po qu ré sü ta ve wo zy".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", "web", None if text is None else len(text)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns.items()))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with nulls, empty and very long texts, duplicate rows/ids and rare characters."""
    passage = generate_text(1, 60)
    question = generate_text(2, 30)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two WORDS",
        "  leading and   trailing  ",
        "﻿École ÉCOLE İstanbul ǅ 😀 a\xa0b c\x85d\x1ce\x00f ▁marked▁ word 日本語",
        "a " * 200,
        "x y z " * 40,
        "same line\nsame line\n\n \n \nsame line\r\nother",
        f"{generate_text(3, 80)} {passage} {generate_text(4, 20)}",
        f"{passage}\n{generate_text(5, 90)}",
        " ".join(passage.split()[:34]),
        f"{generate_text(6, 40)} {generate_text(7, 10)} {generate_text(6, 40)}",
        generate_text(8, 400),
        generate_text(8, 400),
        f"{generate_text(8, 400)} appendix",
        f"{generate_text(9, 100)}; {question.upper().replace('É', 'é').replace('Ü', 'ü')}!",
        f"{generate_text(10, 900)} {question}",
        f"{generate_text(11, 60)} Short, item.",
        f"😀 {generate_text(12, 60)} mail a.b@example.org, +1 (202) 555-0100, 4111 1111 1111 1111, 10.0.0.1",
        generate_text(13, 60_000),
        "w" * 200_000,
        *(generate_text(100 + i, 80) for i in range(20)),
    ]
    documents = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    documents += [
        *[make_document(100, generate_text(14, 70))] * 2,
        make_document(101, generate_text(15, 70)),
        make_document(101, generate_text(16, 70)),
        make_document(None, generate_text(17, 70)),
        *[make_document(None, generate_text(18, 70))] * 2,
        make_document(None, generate_text(8, 400)),
        make_document(-(2**63), generate_text(19, 70)),
        (102, generate_text(20, 70), None, None, None),
        (None,) * 5,
    ]
    return {
        "documents": documents,
        "labels": [(14, 1, 0), (7, 0, 1), (7, 0, 1), (8, 0, 0), (8, 1, 1), (0, 0, 0)]
        + [(9, None, None), (None, 1, 1), (999, 1, 0), (101, 1, 0)],
        "benchmark": [
            (9, question),
            (10, question),
            (10, "short item"),
            (11, ""),
            (12, None),
        ]
        + [(None, "one"), (13, "...")],
        "pages": [(1, None, None), (2, "u", ""), *[(None, "u", "<p>Twice.</p>")] * 2],
    }
