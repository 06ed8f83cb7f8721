"""Replay recorded rows in arrival order to simulate a live job."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickladder.operators.skew import skew_join


def split_by_arrival(
    df: DataFrame, arrival_column: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows at `cutoffs` into [start, end) batches; the first and last are open-ended."""
    arrival_ts = F.col(arrival_column)
    batches = []
    for start, end in pairwise([None, *cutoffs, None]):
        batch = df if start is None else df.filter(arrival_ts >= F.lit(start))
        batches.append(batch if end is None else batch.filter(arrival_ts < F.lit(end)))
    return batches


def split_log(records: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split a log into the records present as of `cutoff` and the remaining records.

    Each shard is split after the highest offset appended before the cutoff.
    """
    before_cutoff = records.filter(F.col("appended_at") < F.lit(cutoff))
    end_offsets = before_cutoff.groupBy("shard_id").agg(
        F.max("msg_offset").alias("end_offset")
    )
    joined = skew_join(records, end_offsets, ["shard_id"], "left")
    in_snapshot = F.coalesce(F.col("msg_offset") <= F.col("end_offset"), F.lit(False))
    return joined.filter(in_snapshot).drop("end_offset"), joined.filter(
        ~in_snapshot
    ).drop("end_offset")


def deliver(batches: Sequence[DataFrame], landing_path: str) -> Iterator[int]:
    """Append batches to `landing_path` one at a time, yielding each one's 1-based number."""
    for batch_number, batch in enumerate(batches, start=1):
        batch.write.mode("append").parquet(landing_path)
        yield batch_number
