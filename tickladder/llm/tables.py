"""Read corpus tables from a directory that stores each one as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickladder import storage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

_MIN_BYTES_PER_TASK = 512 << 10
_SPLIT_SIZE_BYTES = 4 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single file too small for Spark to split across all cores."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    size_bytes = storage.file_size(spark, path) or 0
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _SPLIT_SIZE_BYTES
        else df
    )
