"""Build a statistics table from on-time ticks and repair it with late-arriving ticks."""

from functools import reduce
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.functions import moments
from tickladder.functions.times import HOUR_S, MICROS, add_seconds
from tickladder.ladder import DEFAULT_LATENESS_S, STANDARD_LADDER, Ladder
from tickladder.operators.moving_stats import WINDOW_KEY, window_summaries
from tickladder.operators.ticks import priced
from tickladder.sinks.tables import BY_HOUR, Table
from tickladder.sources.tables import read_table

_FILE_KEY = ["file_path", "file_size", "file_modification_time"]
# Above this limit, time ranges are merged across the smallest gaps, which only reads extra ticks.
_MAX_TIME_RANGES = 32


def repair_stats(
    spark: SparkSession,
    ticks_path: str,
    output_dir: str,
    lateness_s: int = DEFAULT_LATENESS_S,
    ladder: Ladder = STANDARD_LADDER,
) -> DataFrame:
    """Merge the archive's late ticks into `stats` and return the corrected windows.

    The first run builds the table from on-time ticks. A manifest tracks the processed archive
    files. Subsequent runs find the windows affected by ticks in new or modified files, regardless
    of arrival time, and recompute them from the archive. Ticks are therefore never double-counted,
    even if the job is interrupted or rerun, or a file is rewritten.
    """
    stats_table = Table(
        f"{output_dir}/stats",
        "symbol string, ts timestamp, window_label string, ticks bigint, avg_price double, "
        f"std_price double, punctual {moments.SCHEMA}, late {moments.SCHEMA}",
        BY_HOUR,
    )
    manifest = Table(
        f"{stats_table.path}/_archive/files",
        "file_path string, file_size bigint, file_modification_time timestamp",
    )
    # List files before reading ticks so that a file arriving in between is still new next run.
    files_df = (
        spark.read.format("binaryFile")
        .load(ticks_path)
        .select("_metadata.*")
        .select(*_FILE_KEY)
    )
    archive_df = read_table(spark, ticks_path, "price_ticks")
    is_late = F.col("received_at") > add_seconds("ts", lateness_s)

    def summarize_windows(col_name: str, condition: Column) -> DataFrame:
        windows_df = window_summaries(priced(archive_df).filter(condition), ladder)
        return windows_df.select(*WINDOW_KEY, F.struct(*moments.FIELDS).alias(col_name))

    if not stats_table.is_complete(spark):
        null_summary = F.lit(None).cast(moments.SCHEMA)
        stats_table.replace(
            _with_price_stats(
                summarize_windows("punctual", ~is_late).withColumn("late", null_summary)
            )
        )
        stats_table.upsert(summarize_windows("late", is_late), _upsert_summaries)
        manifest.append(files_df)
    elif new_files := files_df.join(
        manifest.read(spark), _FILE_KEY, "left_anti"
    ).toArrow():
        is_new = F.col("_metadata.file_path").isin(new_files["file_path"].to_pylist())
        new_ticks_df = priced(archive_df.filter(is_new))
        in_range = _build_overlap_filter(
            new_ticks_df, max((rung.length_s for rung in ladder), default=0)
        )
        summaries_df = summarize_windows("punctual", in_range & ~is_late).join(
            summarize_windows("late", in_range & is_late), WINDOW_KEY, "full"
        )
        affected_keys_df = window_summaries(new_ticks_df, ladder).select(*WINDOW_KEY)
        stats_table.upsert(
            summaries_df.join(affected_keys_df, WINDOW_KEY, "left_semi"),
            _upsert_summaries,
        )
        manifest.append(spark.createDataFrame(new_files))
    return stats_table.read(spark, F.col("late").isNotNull()).select(
        *WINDOW_KEY,
        F.col("late.ticks").alias("late_ticks"),
        "ticks",
        moments.average(F.col("punctual").getField).alias("old_avg_price"),
        "avg_price",
        "std_price",
    )


def _build_overlap_filter(ticks_df: DataFrame, length_s: int) -> Column:
    """Build a `ts` predicate covering all rows that may share a `length_s` window with `ticks_df`."""
    micros = F.unix_micros("ts")
    padding = length_s * MICROS
    bounds_df = ticks_df.groupBy(F.floor(micros / (HOUR_S * MICROS))).agg(
        F.min(micros), F.max(micros)
    )
    if not (
        ranges := sorted(
            (low - padding, high + padding) for _, low, high in bounds_df.collect()
        )
    ):
        return F.lit(False)
    gaps = [(end, start) for (_, end), (start, _) in pairwise(ranges) if end < start]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    boundaries = sorted([ranges[0][0], *chain(*largest_gaps), ranges[-1][1]])
    merged_ranges = batched(
        (F.timestamp_micros(F.lit(boundary)) for boundary in boundaries), 2
    )
    return reduce(
        or_,
        ((F.col("ts") > start) & (F.col("ts") < end) for start, end in merged_ranges),
    )


def _upsert_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert `new` windows into `stored`; a new `punctual` or `late` summary replaces the old one."""
    stored = stored.select(*WINDOW_KEY, "punctual", "late")
    renames = {name: f"new_{name}" for name in new.columns if name not in WINDOW_KEY}
    joined_df = stored.join(new.withColumnsRenamed(renames), WINDOW_KEY, "full")
    return _with_price_stats(
        joined_df.withColumns(
            {name: F.coalesce(renames[name], name) for name in renames}
        )
    )


def _with_price_stats(windows_df: DataFrame) -> DataFrame:
    merged_df = windows_df.withColumn(
        "both", moments.merge_structs(F.col("punctual"), F.col("late"))
    )
    stats_cols = moments.price_stats(F.col("both").getField)
    return merged_df.select(*WINDOW_KEY, "both.ticks", *stats_cols, "punctual", "late")
