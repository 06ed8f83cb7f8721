"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

If no piece has a whitespace marker after another character, no piece can cross a word boundary.
A text's token ids are then the concatenated ids of its chunks, where a chunk is a run of markers
and the word that follows.

Spark counts the distinct chunks in the corpus and tokenizes the most frequent ones once each. The
resulting table is broadcast, and tasks look up each chunk's ids in it. Rare chunks that do not fit
in the table are deduplicated and tokenized within their batch, which is cheaper than shuffling them
twice. The table's size limit never affects the result.
"""

import os
from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tickladder.llm.batches import with_batch_columns, flat_map, sizes_to_offsets
from tickladder.llm.frames import scratch_tables
from tickladder.llm.vocabulary import select_most_frequent, count_words
from tickladder.llm.words import factorize, lookup_indices, pack, unpack

_WORD_START_MARKER = "▁"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Read a model file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode(
    docs: DataFrame, model: bytes, add_bos_eos: bool = True, max_chunks: int = 400_000
) -> DataFrame:
    """Add `ids`, the SentencePiece token ids, wrapped in BOS and EOS if `add_bos_eos` is set.

    A null or empty text gets only BOS and EOS, if requested. Raises ValueError if the model's
    pieces can cross whitespace or it does not prefix the first word with a marker.
    """
    table = _broadcast_chunk_table(docs, model, max_chunks)
    return with_batch_columns(
        docs, "ids array<int>", lambda texts: [_encode(table.value, add_bos_eos, texts)]
    )


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode the `ids` column into a new `decoded` column. A null list gives an empty string."""
    return with_batch_columns(
        df, "decoded string", lambda ids: [_decode(model, ids)], ("ids",)
    )


def encode_and_decode(
    docs: DataFrame, model: bytes, max_chunks: int = 400_000
) -> DataFrame:
    """Encode with BOS and EOS tokens and decode the result in a single pass.

    Adds `packed_ids`, the ids as little-endian unsigned 32-bit integers, and `decoded`.
    """
    table = _broadcast_chunk_table(docs, model, max_chunks)

    def round_trip(texts: pa.Array) -> list:
        ids = _encode(table.value, True, texts)
        packed = pack(
            ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy() * 4
        )
        return [packed, _decode(table.value["model"], ids)]

    return with_batch_columns(docs, "packed_ids binary, decoded string", round_trip)


def _broadcast_chunk_table(docs: DataFrame, model: bytes, max_chunks: int) -> Broadcast:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    if any(_WORD_START_MARKER in piece.lstrip(_WORD_START_MARKER) for piece in pieces):
        raise ValueError("the model has pieces that cross white space")
    if (
        processor.normalize("a b") != f"{_WORD_START_MARKER}a{_WORD_START_MARKER}b"
        or _WORD_START_MARKER not in pieces
    ):
        raise ValueError("the model does not put a whitespace marker before every word")

    counts = count_words(docs, lambda texts: _split_into_chunks(_load(model), texts)[0])
    with scratch_tables(docs.sparkSession, "chunks") as materialize:
        frequent_chunks = select_most_frequent(
            materialize(counts, "counts"), max_chunks
        ).select("word")
        table = flat_map(
            frequent_chunks,
            "chunk binary, ids array<int>",
            partial(_chunks_with_token_ids, model),
        ).toArrow()
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    return docs.sparkSession.sparkContext.broadcast({"model": model, **columns})


def _load(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model, num_threads=1)


def _chunks_with_token_ids(model: bytes, chunks: pa.Array) -> list:
    return [chunks, _tokenize_chunks(_load(model), chunks)]


def _split_into_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized chunks, with markers as spaces, and each text's offset into them."""
    raw_texts = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    normalized = [
        (processor.normalize(text) or b"").replace(_WORD_START_MARKER.encode(), b" ")
        for text in raw_texts
    ]
    data, text_offsets = unpack(pa.array(normalized, pa.large_binary()))
    is_marker = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _tokenize_chunks(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    """Return each chunk's ids. SentencePiece restores the leading marker unless nothing follows."""
    marker_only_ids = [processor.piece_to_id(_WORD_START_MARKER)]
    unprefixed = [chunk[1:] for chunk in chunks.to_numpy(zero_copy_only=False)]
    return _to_list_array(
        [ids or marker_only_ids for ids in processor.encode(unprefixed)]
    )


def _to_list_array(id_lists: Sequence[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
    return pa.ListArray.from_arrays(
        sizes_to_offsets([*map(len, id_lists)]).astype(np.int32), ids
    )


def _encode(table: dict, add_bos_eos: bool, texts: pa.Array) -> pa.LargeListArray:
    processor = _load(table["model"])
    chunks, chunk_offsets = _split_into_chunks(processor, texts)
    indices = lookup_indices(chunks, table["chunk"]).copy()
    is_rare = indices < 0
    rare_chunks, rare_codes = factorize(chunks.filter(is_rare))
    indices[is_rare] = len(table["chunk"]) + rare_codes
    ids_per_chunk = pa.concat_arrays(
        [table["ids"].cast(_TOKEN_IDS_TYPE), _tokenize_chunks(processor, rare_chunks)]
    ).take(indices)

    ids = ids_per_chunk.flatten().to_numpy()
    offsets = ids_per_chunk.offsets.to_numpy()[chunk_offsets].astype(np.int64)
    if add_bos_eos:
        special_ids = np.tile([processor.bos_id(), processor.eos_id()], len(texts))
        ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], special_ids)
        offsets += 2 * np.arange(len(offsets))
    return pa.LargeListArray.from_arrays(offsets, ids)


def _decode(model: bytes, id_lists: pa.Array) -> list[str]:
    processor = _load(model)
    ids = id_lists.flatten().to_numpy()
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return [
        processor.decode(ids[start:end].tolist()) or ""
        for start, end in pairwise(offsets)
    ]
