"""Output tables with writes that can be retried after a failure."""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickladder import storage
from tickladder.functions.times import utc_date, utc_hour

# Takes the existing rows and the changes, and returns the merged rows to write.
Merge = Callable[[DataFrame, DataFrame], DataFrame]

BY_LABEL_AND_DATE = ("label", "utc_date")
# For tables updated by a stream: a micro-batch rewrites only the affected hourly partitions.
BY_HOUR = ("utc_date", "utc_hour")

_STAGING = "_staging"
# Derived partition columns: name -> (data type, expression builder taking the time column).
_DERIVED_PARTITIONS = {
    "utc_date": ("date", utc_date),
    "utc_hour": ("int", utc_hour),
    "label": ("string", lambda _: safe_folder_name("window_label")),
    "target": ("string", lambda _: safe_folder_name("target_name")),
}
# Beyond this many time ranges, a filter costs more planning time than it saves.
_MAX_RANGES = 32
# All part files from a single write share the same UUID in their names.
_WRITE_ID = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


@dataclass(frozen=True)
class Table:
    """A file-based table whose DDL schema is given by `columns`.

    `partition_by` may include `utc_date` and `utc_hour`, derived from `time_column`, and `label`
    and `target`, the path-safe forms of `window_label` and `target_name`. Partition columns are
    never null, and concurrent writers are not supported. Unless `gather` is False, rows are
    rebalanced by partition before writing.
    """

    path: str
    columns: str
    partition_by: Sequence[str] = ()
    time_column: str = "ts"
    file_format: str = "parquet"
    gather: bool = True

    def exists(self, spark: SparkSession) -> bool:
        return storage.exists(spark, self.path)

    def is_complete(self, spark: SparkSession) -> bool:
        """Return whether a `replace` has completed, based on the `_SUCCESS` marker."""
        return storage.exists(spark, f"{self.path}/_SUCCESS")

    def read(self, spark: SparkSession, predicate: Column | None = None) -> DataFrame:
        """Read the table (empty before the first write). `predicate` may use partition columns."""
        df = self._load(spark, [self.path])
        return (df if predicate is None else df.filter(predicate)).select(
            *self._names()
        )

    def replace(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").save(
            self.path, partitionOverwriteMode="static"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._writer(df).mode("overwrite").save(
            self.path, partitionOverwriteMode="dynamic"
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").save(self.path)

    def append_step(self, df: DataFrame, step: str) -> None:
        """Append the rows of one job step; retrying the step overwrites its previous output."""
        Table(f"{self.path}/step={step}", self.columns).replace(df)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once."""
        writer = self._with_partitions(df.select(*self._names())).writeStream
        writer = writer.format(self.file_format).partitionBy(*self.partition_by)
        return writer.option("path", self.path)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table. `keys` must include the time column.

        Keys must be unique in `df`. Only the time range it covers in each partition is read.
        """
        if not self.exists(df.sparkSession):
            self.append(df)
            return
        with storage.cached(df):
            ts = F.col(self.time_column)
            micros = F.unix_micros(self.time_column)
            by_partition = self._with_partitions(df).groupBy(self._partition_name())
            ranges = by_partition.agg(F.min(micros), F.max(micros)).collect()
            existing_df = self._read_partitions(
                df.sparkSession, [name for name, *_ in ranges]
            )
            if 0 < len(ranges) <= _MAX_RANGES:
                bounds = (
                    map(F.timestamp_micros, map(F.lit, range_us))
                    for _, *range_us in ranges
                )
                existing_df = existing_df.filter(
                    reduce(or_, (ts.between(*pair) for pair in bounds))
                )
            self.append(df.join(existing_df, list(keys), "left_anti"))

    def upsert(self, changes_df: DataFrame, merge: Merge) -> None:
        """Merge `changes_df` into the table, rewriting only the affected partitions.

        `merge` must be idempotent: applying the same changes twice must match applying them once.
        Merged partitions are fully staged before they overwrite the existing ones, so a failure
        between the two steps loses no data.
        """
        spark = changes_df.sparkSession
        if not self.exists(spark):
            self.replace_partitions(merge(self.read(spark), changes_df))
            return
        self.recover(spark)
        with storage.cached(changes_df):
            if partitions := self._partitions_of(changes_df):
                self._rewrite(
                    merge(self._read_partitions(spark, partitions), changes_df)
                )

    def recover(self, spark: SparkSession) -> None:
        """Complete any upsert that an interrupted run had fully staged."""
        for staging_path in storage.list_subfolders(spark, f"{self.path}/{_STAGING}"):
            staging_table = Table(staging_path, self.columns)
            marker = f"{staging_path}/_recovered"
            if staging_table.is_complete(spark) and not storage.exists(spark, marker):
                self.replace_partitions(staging_table.read(spark))
                storage.make_folder(spark, marker)

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite whole partitions with rows derived from them, using a staging table."""
        spark = df.sparkSession
        staging_table = Table(
            f"{self.path}/{_STAGING}/{uuid.uuid4().hex}", self.columns
        )
        staging_table.replace(df)
        self.replace_partitions(staging_table.read(spark))
        # Delete `_SUCCESS` first so a partially deleted staging table never looks complete.
        for path in (f"{staging_table.path}/_SUCCESS", staging_table.path):
            file_system, jvm_path = storage.hadoop_path(spark, path)
            file_system.delete(jvm_path, True)

    def _load(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Load rows and their partition columns from `paths`, skipping paths that don't exist."""
        fields = (
            f"{name} {_DERIVED_PARTITIONS[name][0]}"
            for name in self._derived_partitions()
        )
        reader = spark.read.format(self.file_format).schema(
            ", ".join([self.columns, *fields])
        )
        if not (
            existing_paths := [path for path in paths if storage.exists(spark, path)]
        ):
            return reader.load([]).limit(0)
        # Spark reads an empty-string partition value back as null.
        return reader.load(existing_paths, basePath=self.path).fillna(
            "", list(self.partition_by)
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the table partitions present in `df`."""
        return (
            self._with_partitions(df)
            .agg(F.collect_set(self._partition_name()))
            .first()[0]
        )

    def _read_partitions(self, spark: SparkSession, names: list[str]) -> DataFrame:
        """Read the named partitions without listing the table's other directories."""
        return self._load(spark, [f"{self.path}/{name}" for name in names]).select(
            *self._names()
        )

    def _partition_name(self) -> Column:
        return F.concat_ws(
            "/", *(F.concat_ws("=", F.lit(c), c) for c in self.partition_by)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._with_partitions(df.select(*self._names()))
        if self.partition_by and self.gather:
            # Rebalance to write small partitions as few files and split large ones across tasks.
            # Clustering by hour lets a time filter skip most of a day's files.
            hour_cols = (
                [utc_hour(self.time_column)] if "utc_date" in self.partition_by else []
            )
            shuffle_key = F.xxhash64(*self.partition_by, *hour_cols)
            df = (
                df.withColumn("stretch", shuffle_key)
                .hint("rebalance", "stretch")
                .drop("stretch")
            )
        return df.write.format(self.file_format).partitionBy(*self.partition_by)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        columns = self._derived_partitions()
        return df.withColumns(
            {c: _DERIVED_PARTITIONS[c][1](self.time_column) for c in columns}
        )

    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).fieldNames()

    def _derived_partitions(self) -> list[str]:
        return [name for name in self.partition_by if name in _DERIVED_PARTITIONS]


@dataclass(frozen=True, kw_only=True)
class ChangeTable(Table):
    """A merge-on-read table: changes are appended, and reads merge them by key with `combine`.

    Append cost depends only on the size of the changes. A partition is compacted once it exceeds
    `max_writes` writes. `combine` must return the same result for duplicated or already merged
    rows, and all rows for a key must belong to the same partition.
    """

    combine: Callable[[DataFrame], DataFrame]
    max_writes: int = 64

    def read(self, spark: SparkSession, predicate: Column | None = None) -> DataFrame:
        """Read the current merged rows. `predicate` may use the key and partition columns."""
        return self.combine(super().read(spark, predicate)).select(*self._names())

    def add(self, changes_df: DataFrame) -> None:
        spark = changes_df.sparkSession
        self.recover(spark)
        with storage.cached(changes_df):
            if partitions := self._partitions_of(changes_df):
                self.append(changes_df)
        if to_compact := [
            p for p in partitions if self._writes(spark, p) > self.max_writes
        ]:
            self._rewrite(self.combine(self._read_partitions(spark, to_compact)))

    def _writes(self, spark: SparkSession, partition: str) -> int:
        files = self._read_partitions(spark, [partition]).inputFiles()
        return len({_WRITE_ID.search(file)[1] for file in files})


def safe_folder_name(column: str) -> Column:
    """Return the value if it is a safe directory name on any file system, otherwise its hash."""
    digest = F.concat(F.lit("~"), F.left(F.sha2(column, 256), F.lit(32)))
    is_safe = F.col(column).rlike(r"\A[a-z0-9][a-z0-9_-]{0,63}\z")
    return F.coalesce(F.when(is_safe, F.col(column)), digest, F.lit("~"))


def upsert_by_key(keys: Sequence[str]) -> Merge:
    """Return a merge function that replaces rows with matching keys and inserts the rest."""
    return lambda old_df, new_df: old_df.join(
        new_df, list(keys), "left_anti"
    ).unionByName(new_df)
