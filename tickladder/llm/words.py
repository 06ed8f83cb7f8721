"""Tokenize a batch of texts into flat arrays of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickladder.llm.batches import sizes_to_offsets, concat_ranges

WHITE_SPACE = b"\t\n\v\f\r "
# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """All words in a batch of texts, in order. A word's position is its index in that sequence."""

    values: pa.Array
    bounds: np.ndarray  # text i spans the word positions [bounds[i], bounds[i + 1])
    owners: np.ndarray  # row index of the text containing each word
    data: bytes  # the concatenated texts
    text_offsets: np.ndarray  # byte offset of each text in `data`
    starts: np.ndarray  # byte offset of each word in `data`
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, codes = factorize(self.values)
        return hash_windows(vocabulary)[codes]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start position of every window of `length` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return `lengths` words from each start position, joined by single spaces."""
        lengths = np.broadcast_to(lengths, starts.shape)
        return join_words(self.values.take(concat_ranges(starts, lengths)), lengths)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall in any [start, end) range of positions."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.bincount(self.owners, values, minlength=len(self.bounds) - 1)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split on runs of ASCII `separators`; `lower` affects A-Z only. Null texts have no words."""
    data, text_offsets = unpack(texts)
    if lower:
        data = data.lower()
    is_word_byte = bytes(byte not in separators for byte in range(256))
    starts, ends = find_runs(
        np.frombuffer(data.translate(is_word_byte), bool), text_offsets
    )
    bounds = np.searchsorted(starts, text_offsets)
    values = pack(data.translate(None, separators), sizes_to_offsets(ends - starts))
    row_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(values, bounds, row_indices, data, text_offsets, starts, ends)


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of True in `mask`, split at `boundaries`."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[boundaries] = True
    return (
        np.flatnonzero(mask & is_boundary[:-1]),
        np.flatnonzero(mask & is_boundary[1:]) + 1,
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window `hashes[i : i + length]`. The high bits are best mixed."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = np.full(n_windows, length, np.uint64)
    for offset in range(length):
        combined += hashes[offset : offset + n_windows]
        combined *= _HASH_MULTIPLIER
    return combined


def hash_windows(values: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each byte string."""
    digest = xxhash.xxh64_intdigest
    strings = values.to_numpy(zero_copy_only=False)
    return np.array([digest(string, HASH_SEED) for string in strings], np.uint64)


def factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and the indices into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_indices(values: pa.Array, table: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each value's index in `table`, or -1 if it is not found."""
    return pc.index_in(values, table.cast(values.type)).fill_null(-1).to_numpy()


def join_words(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Split `values` into consecutive groups of the given `sizes` and join each with spaces."""
    lists = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), values)
    return pc.binary_join(lists, pa.scalar(b" ", values.type))


def unpack(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def pack(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
