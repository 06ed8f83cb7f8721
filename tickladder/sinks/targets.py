"""Loader targets: one directory or document collection per routed window label.

Every target type accepts routed score entries and writes idempotently, so retrying after a
failure creates no duplicates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.functions.times import floor_time, format_iso_timestamp
from tickladder.operators.messages import ENTRY_ORDER
from tickladder.operators.skew import estimate_task_count
from tickladder.sinks.tables import Table


@dataclass(frozen=True)
class FolderTargets:
    """One subdirectory of `path` per target, all populated by a single partitioned write."""

    path: str

    def append(
        self, entries_df: DataFrame, target_names: Sequence[str], step: str
    ) -> None:
        """Append the entries of one step; retrying the step overwrites its previous output."""
        table, entries_df = _balance_write_tasks(self._table(), entries_df)
        table.replace_partitions(entries_df.withColumn("step", F.lit(step)))

    def replace(self, entries_df: DataFrame) -> None:
        table, entries_df = _balance_write_tasks(self._table(), entries_df)
        table.replace(entries_df.withColumn("step", F.lit("all")))

    def read(self, spark: SparkSession) -> DataFrame:
        stored_df = self._table().read(spark)
        return stored_df.select(
            "target_name", "ts", "symbol", "window_label", "zscore_price"
        )

    def _table(self) -> Table:
        return Table(
            self.path,
            "ts timestamp, symbol string, window_label string, zscore_price double, "
            "target_name string, step string",
            ("target", "step"),
        )


@dataclass(frozen=True)
class CollectionTargets:
    """One MongoDB collection per target. Requires MongoDB Spark Connector 10 or later.

    The URI and credentials come from `options` or the session's
    `spark.mongodb.write.connection.uri`. A document's `_id` combines the entry's `source`, its
    position there and its append time, which distinguishes a recreated topic from the original.
    """

    database: str
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    connector: str = "mongodb"

    def append(
        self, entries_df: DataFrame, target_names: Sequence[str], step: str
    ) -> None:
        """Upsert the entries by `_id`, one collection at a time."""
        documents_df = _to_documents(entries_df)
        for name in target_names:
            target_df = documents_df.filter(F.col("target_name") == name).drop(
                "target_name"
            )
            target_df.write.format(self.connector).mode("append").options(
                **self.options
            ).save(
                database=self.database,
                collection=name,
                operationType="replace",
                upsertDocument=True,
            )


@dataclass(frozen=True)
class DocumentFiles:
    """A file export of `CollectionTargets` documents, for a database that Spark can't reach.

    Each collection is a subdirectory of `export_path` with Extended JSON lines for `mongoimport`.
    """

    export_path: str

    def append(
        self, entries_df: DataFrame, target_names: Sequence[str], step: str
    ) -> None:
        """Append the entries of one step; retrying the step overwrites its previous output."""
        table = Table(
            self.export_path,
            "_id string, timestamp struct<`$date` string>, symbol string, window string, "
            "zscore_price struct<`$numberDouble` string>, target_name string, step string",
            ("target_name", "step"),
            file_format="json",
        )
        table, entries_df = _balance_write_tasks(table, entries_df)
        typed_fields = {
            "timestamp": format_iso_timestamp(floor_time("timestamp", 0.001)).alias(
                "$date"
            ),
            "zscore_price": F.col("zscore_price").cast("string").alias("$numberDouble"),
        }
        documents_df = _to_documents(entries_df).withColumns(
            {
                c: F.when(F.col(c).isNotNull(), F.struct(expr))
                for c, expr in typed_fields.items()
            }
        )
        table.replace_partitions(documents_df.withColumn("step", F.lit(step)))


Targets = FolderTargets | CollectionTargets | DocumentFiles


def _balance_write_tasks(
    table: Table, entries_df: DataFrame
) -> tuple[Table, DataFrame]:
    """Range-partition a large load by target and entry order, and disable the table's rebalance.

    Each task sorts everything it writes. Entries compress so well that Spark, which sizes tasks
    by shuffle bytes, would otherwise assign millions of rows for one target to a single task.
    """
    num_tasks = estimate_task_count(entries_df.sparkSession, entries_df.count())
    if num_tasks <= 1:
        return table, entries_df
    repartitioned_df = entries_df.repartitionByRange(
        num_tasks, "target_name", *ENTRY_ORDER
    )
    return replace(table, gather=False), repartitioned_df


def _to_documents(entries_df: DataFrame) -> DataFrame:
    position_cols = ("shard_id", "msg_offset", F.unix_millis("appended_at"), "entry_no")
    return entries_df.select(
        F.concat_ws(":", "source", *position_cols).alias("_id"),
        F.col("ts").alias("timestamp"),
        "symbol",
        F.col("window_label").alias("window"),
        "zscore_price",
        "target_name",
    )
