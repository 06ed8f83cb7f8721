"""Message topics backed by a directory or a Kafka broker.

Both types are read as log records (`shard_id`, `msg_offset`, `appended_at`, `payload`) and
written from messages (`symbol`, `ts`, `payload`), so any job can consume another's output.
"""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickladder import storage
from tickladder.sources.tables import ParquetSource


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of log records: an exported log or a job's output.

    A stream can't assign offsets to its messages, so each file it writes is treated as a separate
    shard, with the row index as the offset.

    `start_at` is the starting position of a stream without a checkpoint: "earliest" or "latest".
    With `tolerate_loss`, a stream skips files that were deleted before it could read them.
    """

    path: str
    start_at: str = "earliest"
    tolerate_loss: bool = False

    def __post_init__(self) -> None:
        if self.start_at not in ("earliest", "latest"):
            raise ValueError(
                f"start_at must be 'earliest' or 'latest', not {self.start_at!r}"
            )

    @property
    def name(self) -> str:
        """A short topic identifier derived from a hash of the path."""
        return hashlib.sha256(self.path.encode()).hexdigest()[:16]

    def read(self, spark: SparkSession) -> DataFrame:
        return _fill_missing_offsets(self._files().read(spark, spread=True))

    def stored_bytes(self, spark: SparkSession) -> int:
        return self._files().stored_bytes(spark)

    def stream(
        self, spark: SparkSession, checkpoint: str, batch_limit: int | None
    ) -> DataFrame:
        """Read the topic as a stream, with at most `batch_limit` files per micro-batch."""
        df = _fill_missing_offsets(self._files().stream(spark, checkpoint, batch_limit))
        if self.start_at == "earliest":
            return df
        backlog_df = self.skipped_backlog(spark, checkpoint)
        is_new = F.col("end_offset").isNull() | (
            F.col("msg_offset") > F.col("end_offset")
        )
        return (
            df.join(backlog_df, "shard_id", "left").filter(is_new).select(*df.columns)
        )

    def skipped_backlog(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return each shard's `end_offset` and `skipped` record count as of the first start.

        The offsets are saved with the checkpoint, so a restart doesn't skip newer records.
        """
        offsets_path = f"{checkpoint}/start-{self.name}"
        if not storage.exists(spark, f"{offsets_path}/_SUCCESS"):
            by_shard = self.read(spark).groupBy("shard_id")
            aggregates = F.max("msg_offset").alias("end_offset"), F.count("*").alias(
                "skipped"
            )
            by_shard.agg(*aggregates).write.mode("overwrite").parquet(offsets_path)
        schema = "shard_id bigint, end_offset bigint, skipped bigint"
        return spark.read.schema(schema).parquet(offsets_path)

    def replace(self, messages_df: DataFrame) -> None:
        """Overwrite a job's own output topic, so that a rerun adds no duplicates."""
        _to_records(messages_df).write.mode("overwrite").parquet(self.path)

    def append(self, messages_df: DataFrame) -> None:
        _to_records(messages_df).write.mode("append").parquet(self.path)

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once appends. It must be the topic's only writer."""
        storage.make_folder(messages_df.sparkSession, self.path)
        return (
            _to_records(messages_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _files(self) -> ParquetSource:
        return ParquetSource(self.path, "log_records", self.tolerate_loss)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the spark-sql-kafka package.

    `start_at` is "earliest", "latest" or offsets as JSON. With `tolerate_loss`, a stream skips
    offsets that the broker no longer retains. `client_options` are passed to the Kafka client, e.g.
    `max.poll.records` or security settings. Delivery is at-least-once. Messages are keyed by symbol
    and timestamp, which keeps revisions in order and distributes a hot symbol across partitions.
    """

    servers: str
    name: str
    start_at: str = "earliest"
    tolerate_loss: bool = False
    client_options: Mapping[str, object] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        return _from_kafka(
            spark.read.format(self.connector).load(**self._read_options())
        )

    def stored_bytes(self, spark: SparkSession) -> int:
        """Return 0, since the connector doesn't report a topic's size."""
        return 0

    def stream(
        self, spark: SparkSession, checkpoint: str, batch_limit: int | None
    ) -> DataFrame:
        """Read the topic as a stream, with at most `batch_limit` records per micro-batch."""
        reader = spark.readStream.format(self.connector).option(
            "startingOffsets", self.start_at
        )
        if batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return _from_kafka(reader.load(**self._read_options()))

    def append(self, messages_df: DataFrame) -> None:
        writer = _to_kafka(messages_df).write.format(self.connector).mode("append")
        writer.save(topic=self.name, **self._connection())

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        writer = _to_kafka(messages_df).writeStream.format(self.connector)
        return writer.options(topic=self.name, **self._connection())

    def _connection(self) -> dict[str, object]:
        options = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{key}": value for key, value in options.items()}

    def _read_options(self) -> dict[str, object]:
        subscription = {
            "subscribe": self.name,
            "failOnDataLoss": not self.tolerate_loss,
        }
        return subscription | self._connection()


Topic = FolderTopic | KafkaTopic


def _fill_missing_offsets(records_df: DataFrame) -> DataFrame:
    fallbacks = {
        "shard_id": F.xxhash64("_metadata.file_name"),
        "msg_offset": F.col("_metadata.row_index"),
    }
    # Unlike `coalesce`, this keeps the columns nullable, as the streaming state schema expects.
    return records_df.withColumns(
        {
            c: F.when(F.isnull(c), fallback).otherwise(F.col(c))
            for c, fallback in fallbacks.items()
        }
    )


def _to_records(messages_df: DataFrame) -> DataFrame:
    position_cols = [
        name for name in ("shard_id", "msg_offset") if name in messages_df.columns
    ]
    return messages_df.select(
        *position_cols, F.current_timestamp().alias("appended_at"), "payload"
    )


def _from_kafka(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        F.col("partition").cast("long").alias("shard_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def _to_kafka(messages_df: DataFrame) -> DataFrame:
    key = F.concat("symbol", F.lit("@"), F.unix_micros("ts").cast("string"))
    return messages_df.select(key.alias("key"), F.col("payload").alias("value"))
