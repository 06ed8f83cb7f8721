"""Iterate over a task's sorted Arrow batches by group without materializing an entire group."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


def group_batches(batches: Batches, keys: Sequence[str]) -> Iterator[Batches]:
    """Lazily yield the batch slices for each group of consecutive rows with equal `keys`."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(_run_starts(batch, keys)), len(batch)]
        )
    )
    return (
        group
        for _, group in groupby(slices, lambda batch: [batch[key][0] for key in keys])
    )


def deduplicate_consecutive(batches: Batches, key: str) -> Batches:
    """Keep the first of consecutive rows with the same `key`, including across batch boundaries."""
    last_key = None
    for batch in filter(len, batches):
        is_run_start = _run_starts(batch, [key])
        is_run_start[0] = batch[key][0] != last_key
        last_key = batch[key][-1]
        yield batch.filter(is_run_start)


def rebatch(batches: Batches, batch_size: int) -> Batches:
    """Yield the input rows in batches of `batch_size`; the last may be smaller."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield from _concat_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = batch_size
        if len(batch):
            buffer.append(batch)
            remaining -= len(batch)
    if buffer:
        yield from _concat_batches(buffer)


def _concat_batches(batches: Batches) -> Batches:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()


def _run_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row and each row whose `keys` differ from the previous row's."""
    is_run_start = np.arange(len(batch)) == 0
    for column in batch.select(keys).columns:
        is_run_start[1:] |= np.asarray(
            pc.not_equal(column[1:], column[:-1]).fill_null(True)
        )
    return is_run_start
