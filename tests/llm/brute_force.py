"""Exact brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import zlib
from collections import Counter

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(tokens: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def in_fold(doc_id: int | None, fold: int, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


def find_repeated_positions(tokens: list[str], size: int, counts: Counter) -> set[int]:
    starts = [
        start for start, ngram in enumerate(ngrams(tokens, size)) if counts[ngram] > 1
    ]
    return {start + offset for start in starts for offset in range(size)}


def remove_repeated_ngrams(texts: list[str | None], size: int) -> list[list[str]]:
    counts = Counter(ngram for text in texts for ngram in ngrams(words(text), size))
    repeated_positions = [
        find_repeated_positions(words(text), size, counts) for text in texts
    ]
    return [
        [word for position, word in enumerate(words(text)) if position not in to_remove]
        for text, to_remove in zip(texts, repeated_positions)
    ]


def unigram_scores(docs: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str | None]:
        return [*words(ascii_lower(text)), None]

    train_texts = (text for doc_id, text in docs if not in_fold(doc_id, 2, 7))
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    return [
        (
            doc_id,
            in_fold(doc_id, 2, 7),
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in tokenize(text)
            ),
        )
        for doc_id, text in docs
    ]


def fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = ngrams(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_components(fingerprints: set[int], max_dist: int) -> list[set[int]]:
    unvisited, components = set(fingerprints), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                b
                for a in frontier
                for b in unvisited
                if (a ^ b).bit_count() <= max_dist
            }
            unvisited -= frontier
        components.append(component)
    return components


def simhash_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    rows = []
    for component in hamming_components({value for _, value in fingerprints}, 3):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows += [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]
    return rows


def text_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = len(find_repeated_positions(tokens, 3, Counter(ngrams(tokens, 3))))
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens),
    )


def benchmark_overlap(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(raw: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw))

    item_ids_by_ngram = {}
    for item_id, item_text in items:
        if item_tokens := tokenize(item_text):
            for ngram in ngrams(item_tokens, min(13, len(item_tokens))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    tokens = tokenize(text)
    hits = set()
    hit_ids = set()
    for size in {len(ngram) for ngram in item_ids_by_ngram}:
        for start, ngram in enumerate(ngrams(tokens, size)):
            if ngram in item_ids_by_ngram:
                hits.update(range(start, start + size))
                hit_ids |= item_ids_by_ngram[ngram] - {None}
    digest = sha256(",".join(sorted(map(str, hit_ids))))
    return (
        len(tokens),
        len(hits),
        len(hit_ids),
        digest,
        bool(hits) and 20 * len(hits) >= len(tokens),
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value: str) -> bool:
        digits = get_digits(value)
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def edit_distance(source: str, target: str) -> int:
    """Return the edit distance: insertions, deletions, substitutions, adjacent transpositions."""
    table = [[i + j for j in range(len(target) + 1)] for i in range(len(source) + 1)]
    for i in range(1, len(source) + 1):
        for j in range(1, len(target) + 1):
            substitution_cost = table[i - 1][j - 1] + (source[i - 1] != target[j - 1])
            table[i][j] = min(
                table[i - 1][j] + 1, table[i][j - 1] + 1, substitution_cost
            )
            if i > 1 and j > 1 and source[i - 2 : i] == target[j - 2 : j][::-1]:
                table[i][j] = min(table[i][j], table[i - 2][j - 2] + 1)
    return table[-1][-1]
