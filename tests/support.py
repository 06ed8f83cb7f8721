"""Test helpers for building small input tables, injecting job failures and comparing results."""

import itertools
import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

MIDNIGHT = datetime(2025, 3, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

_TOLERANCE = 1e-7
_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_LOG_COLUMNS = {
    "shard_id": _ID,
    "msg_offset": _ID,
    "appended_at": _TIME,
    "payload": pa.binary(),
}
TABLE_SCHEMAS = {
    "price_ticks": {
        "tick_id": _ID,
        "symbol": _TEXT,
        "price": _NUMBER,
        "ts": _TIME,
        "received_at": _TIME,
    },
    "poll_responses": {
        "poll_id": _ID,
        "collector_id": _ID,
        "poll_ms": _INT,
        "fetched_at": _TIME,
        "http_status": _INT,
        "body": _TEXT,
    },
    "tick_messages": _LOG_COLUMNS,
    "stats_messages": _LOG_COLUMNS,
    "zscore_messages": _LOG_COLUMNS,
    "stored_scores": {
        "score_id": _ID,
        "ts": _TIME,
        "symbol": _TEXT,
        "window_label": _TEXT,
        "zscore_price": _NUMBER,
        "loaded_at": _TIME,
    },
    "tick_reviews": {
        "review_id": _ID,
        "tick_id": _ID,
        "is_bad": pa.bool_(),
        "reviewed_at": _TIME,
    },
    "ladder_rungs": {"window_label": _TEXT, "length_s": _INT, "slide_s": _INT},
    "score_routes": {"route_id": _ID, "window_label": _TEXT, "target_name": _TEXT},
    "events": {
        "event_id": _ID,
        "ts": pa.timestamp("us"),
        "event_type": _TEXT,
        "value": _NUMBER,
    },
}


def timestamp_at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_message(seconds: float, symbol: str | None, **fields) -> bytes:
    fields.setdefault(
        "timestamp", timestamp_at(seconds).isoformat().replace("+00:00", "Z")
    )
    return json.dumps({"symbol": symbol, **fields}).encode()


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(table_name, rows))


def make_tick_df(
    spark: SparkSession, prices: list[tuple], symbol: str = "A"
) -> DataFrame:
    """Build a DataFrame of on-time ticks for one symbol from (seconds, price) pairs."""
    return make_df(spark, "price_ticks", make_tick_rows(prices, symbol))


def make_tick_rows(
    prices: list[tuple], symbol: str = "A", first_id: int = 0
) -> list[tuple]:
    indexed_prices = enumerate(prices, first_id)
    return [
        (n, symbol, price, timestamp_at(seconds), timestamp_at(seconds))
        for n, (seconds, price) in indexed_prices
    ]


def make_log_rows(payloads: list[bytes | None], first_offset: int = 0) -> list[tuple]:
    return [
        (0, n, timestamp_at(n), payload)
        for n, payload in enumerate(payloads, first_offset)
    ]


def write_file(path: Path, table_name: str, rows: list[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table_name, rows), path)
    return str(path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet, using an empty table for any not provided."""
    for name in TABLE_SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1, after: bool = False):
    """Inject a failure into `owner.method` and assert that the enclosed block raises it.

    The method fails from invocation number `call` onwards. If `after` is true, the original
    method runs before the error is raised.
    """
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Collect rows as plain tuples with UTC timestamps, in an order robust to floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            c.cast(_TIME) if pa.types.is_timestamp(c.type) else c
            for c in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns))
    return sorted(result, key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = _TOLERANCE) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} != {_schema_signature(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sorted_columns(actual), _sorted_columns(expected)
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} differs in its nulls"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, _TOLERANCE, _TOLERANCE / 10, err_msg=name
            )
        elif pa.types.is_nested(actual_col.type):
            assert _is_close(
                actual_col.to_pylist(), expected_col.to_pylist(), _TOLERANCE
            ), f"{name} differs"
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )
    return len(actual)


def _make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
    """Return the columns after sorting rows by all non-nested fields, floating-point ones last."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields]).columns


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.4e}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 10)
    if isinstance(a, dict) and isinstance(b, dict):
        return _is_close(list(a.items()), list(b.items()), tolerance)
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b
