"""Input tables with explicit schemas. Schemas are never inferred from the files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickladder import storage

SCHEMAS = {
    "price_ticks": (
        "tick_id bigint, symbol string, price double, ts timestamp, received_at timestamp"
    ),
    "poll_responses": (
        "poll_id bigint, collector_id bigint, poll_ms int, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "log_records": "shard_id bigint, msg_offset bigint, appended_at timestamp, payload binary",
    "stored_scores": (
        "score_id bigint, ts timestamp, symbol string, window_label string, "
        "zscore_price double, loaded_at timestamp"
    ),
    "tick_reviews": "review_id bigint, tick_id bigint, is_bad boolean, reviewed_at timestamp",
    "ladder_rungs": "window_label string, length_s int, slide_s int",
    "score_routes": "route_id bigint, window_label string, target_name string",
    "events": "event_id bigint, ts timestamp, event_type string, value double",
}

# Distinct settings are inlined as literals in the query plan, so their number must be bounded.
MAX_SETTINGS_ROWS = 100_000
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory with the schema `SCHEMAS[kind]`."""

    path: str
    kind: str
    tolerate_loss: bool = False

    def read(self, spark: SparkSession, spread: bool = False) -> DataFrame:
        """Read the table. `spread` repartitions a small file for costly work like JSON parsing."""
        df = spark.read.schema(SCHEMAS[self.kind]).parquet(self.path)
        return (
            _repartition_small_file(df, storage.file_size(spark, self.path))
            if spread
            else df
        )

    def stored_bytes(self, spark: SparkSession) -> int:
        return storage.total_size(spark, self.path)

    def stream(
        self, spark: SparkSession, checkpoint: str, batch_limit: int | None
    ) -> DataFrame:
        """Read the table as a stream, with at most `batch_limit` files per micro-batch."""
        reader = spark.readStream.schema(SCHEMAS[self.kind])
        reader = reader.option("ignoreMissingFiles", self.tolerate_loss)
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        file_size = storage.file_size(spark, self.path)
        if file_size is None:
            return reader.parquet(self.path)
        # File streams require a directory or glob, so express a single file as a glob pattern.
        parent, separator, name = self.path.rpartition("/")
        return _repartition_small_file(
            reader.parquet(f"{parent}{separator}{{{name}}}"), file_size
        )


def read_table(
    spark: SparkSession, path: str, schema_name: str, spread: bool = False
) -> DataFrame:
    return ParquetSource(path, schema_name).read(spark, spread)


def collect_settings_rows(settings_df: DataFrame) -> list[Row]:
    """Collect distinct settings rows (e.g. windows or routes); raise above `MAX_SETTINGS_ROWS`."""
    rows = settings_df.distinct().take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"a table of settings may hold at most {MAX_SETTINGS_ROWS} distinct rows"
        )
    return rows


def _repartition_small_file(df: DataFrame, file_size: int | None) -> DataFrame:
    """Repartition a single file in contiguous row chunks if it is too small to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if file_size is None or file_size > num_cores * _MIN_SPLIT_BYTES * 3 // 4:
        return df
    # A row takes a few tens of bytes on disk, so this gives each core several chunks.
    chunk_rows = max(256, file_size // num_cores // 128)
    return df.repartitionById(
        num_cores, (F.col("_metadata.row_index") / chunk_rows).cast("int")
    )
