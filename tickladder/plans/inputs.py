"""Locate and read input tables, each stored as `<name>.parquet` in the data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickladder.operators.routing import Routes, read_routes
from tickladder.sources.tables import ParquetSource, read_table
from tickladder.sources.topics import FolderTopic

# Default timestamp at which plans split historical from current data.
DEFAULT_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, path(data_dir, name), name, spread)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "price_ticks")


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stored_scores")


def routes(spark: SparkSession, data_dir: str) -> Routes:
    return read_routes(table(spark, data_dir, "score_routes"))


def tick_archive(data_dir: str) -> ParquetSource:
    return ParquetSource(path(data_dir, "price_ticks"), "price_ticks")


def topic(data_dir: str, name: str, tolerate_loss: bool = False) -> FolderTopic:
    return FolderTopic(path(data_dir, name), tolerate_loss=tolerate_loss)


def read_topic_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return topic(data_dir, name).read(spark)
