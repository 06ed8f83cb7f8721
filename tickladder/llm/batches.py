"""Running numpy and Arrow code over a text column, a few megabytes at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickladder.llm.frames import ColumnIsolator, with_fields

# Takes the input columns of some rows and returns output columns.
BatchFunction = Callable[..., Sequence]

TARGET_SLICE_BYTES = 2 << 20


def with_batch_columns(
    rows: DataFrame,
    schema: str,
    compute: BatchFunction,
    inputs: Sequence[str] = ("text",),
) -> DataFrame:
    """`rows` with the columns of `schema`, for which `compute` returns a value per input row."""
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in slice_by_bytes(batch.flatten()):
                yield to_record_batch(compute(*columns), layout).to_struct_array()

    shield = ColumnIsolator(rows, *inputs)
    annotated = with_fields(shield.rows, F.arrow_udf(run, fields)(F.struct(*inputs)))
    return shield.lift(annotated, *fields.names)


def flat_map(rows: DataFrame, schema: str, compute: BatchFunction) -> DataFrame:
    """The rows of `schema`, in any number, that `compute` makes from the columns of `rows`."""
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in slice_by_bytes(batch.columns):
                yield to_record_batch(compute(*columns), layout)

    return rows.mapInArrow(run, fields)


def slice_by_bytes(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Cut `columns` into runs of whole rows that hold about `SLICE_BYTES` in the first column."""
    lead = columns[0]
    if pa.types.is_list(lead.type):
        sizes = (
            pc.list_value_length(lead).fill_null(0).to_numpy()
            * lead.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(lead).fill_null(0).to_numpy()
    numbers = sizes_to_offsets(sizes)[:-1] // TARGET_SLICE_BYTES
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(numbers, prepend=-1)), len(lead)]
    ):
        yield [column[start:stop] for column in columns]


def to_record_batch(columns: Sequence, layout: pa.Schema) -> pa.RecordBatch:
    """Arrow arrays, numpy arrays or lists as a batch of the given types."""
    arrays = [
        (
            pa.array(column, kind)
            if isinstance(column, list)
            else pa.array(column).cast(kind, False)
        )
        for column, kind in zip(columns, layout.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start to just before start + size, one run after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct `numbers` in order. For millions, sorting is far quicker than `np.unique`."""
    ordered = np.sort(numbers)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def group_values_by_row(values, owners: np.ndarray, n_rows: int) -> pa.Array:
    """One list for each row, from `values` and the ascending numbers of the rows that own them."""
    return pa.LargeListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_rows + 1)), values
    )
