"""DataFrame helpers for isolating columns, evaluating expressions once and checkpointing."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder import storage
from tickladder.session import session_defaults

Store = Callable[[DataFrame, str], DataFrame]

ROW_KEY = ["id_hash", "text_hash"]

# Upstream shuffle files are no longer needed once a table has been written.
_STORE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class ColumnIsolator:
    """Renames pass-through columns to avoid name collisions with an operator's own columns."""

    def __init__(self, df: DataFrame, *input_cols: str):
        self._names = {
            name.lower() if name.lower() in input_cols else f"_{index}": name
            for index, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def lift(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the original columns and append `output_cols`, replacing same-named columns."""
        original_cols = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in output_cols
        ]
        return df.select(*original_cols, *output_cols)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the deterministic `ROW_KEY` columns. Only rows with the same id and text share a key."""
    return docs.withColumns(
        {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}
    )


def with_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as columns, evaluating it once per row.

    Catalyst inlines projected expressions into the filters and lambdas that reference them, but
    never inlines the output of a generator.
    """
    return rows.select("*", F.inline(F.array(struct_col)))


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive `columns`, evaluating each once per row however often it is referenced."""
    return with_fields(
        rows, F.struct(*(expr.alias(name) for name, expr in columns.items()))
    )


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of `rows`, so that neither side is broadcast.

    Spark estimates each side's size from its compressed source files, ignoring later explodes, so
    a broadcast could collect many times the estimated size on the driver.
    """
    return rows.hint("merge")


def stored(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Checkpoint `rows` to a new Parquet table in shared storage and read it back.

    The table survives executor loss. It also gets its own shuffle when joined, which adaptive
    query execution needs in order to split skewed join partitions.
    """
    spark = rows.sparkSession
    path = f"{folder or storage.get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    with session_defaults(spark, _STORE_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Store]:
    """Yield `stored` bound to a new temporary directory that is deleted on exit."""
    folder = storage.new_workspace(spark, name)
    storage.make_folder(spark, folder)
    try:
        yield partial(stored, folder=folder)
    finally:
        file_system, path = storage.hadoop_path(spark, folder)
        file_system.delete(path, True)
