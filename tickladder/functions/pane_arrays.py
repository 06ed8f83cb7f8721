"""In-memory aggregation of ticks into pane summaries within a single task."""

from collections.abc import Iterable, Iterator, Sequence
from math import gcd

import numpy as np
import pyarrow as pa

from tickladder.functions.times import MICROS

PANE_SCHEMA = (
    "symbol string, rung int, pane bigint, opens boolean, "
    "ticks bigint, weight bigint, mean double, m2 double, low double, high double"
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield tables of `chunk_size` rows regardless of input batch size; the last may be smaller."""
    buffer, remaining = [], chunk_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = chunk_size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < chunk_size:
        yield pa.Table.from_batches(buffer)


def summarize_panes(
    ticks: pa.Table, widths_s: Sequence[int], with_quotes: bool
) -> Iterator[pa.RecordBatch]:
    """Yield pane summaries of (symbol, micros, price) rows for each rung's width in `widths_s`.

    Ticks are aggregated once into base panes whose width is the GCD of all widths, then rolled up.
    If `with_quotes` is set, ticks exactly at a pane's start get a separate summary with `opens`
    set to true. `low` and `high` ignore NaN.
    """
    if not len(ticks) or not widths_s:
        return
    base_summaries = _summarize_base_panes(ticks, gcd(*widths_s), with_quotes)
    symbol_ids = base_summaries["symbol"].dictionary_encode().indices.to_numpy()
    base_panes, base_opens = (
        base_summaries[name].to_numpy(zero_copy_only=False)
        for name in ("pane", "opens")
    )
    for rung, width in enumerate(widths_s):
        rung_panes = base_panes - base_panes % width
        rung_opens = base_opens & (base_panes == rung_panes)
        key_changed = np.diff([symbol_ids, rung_panes, rung_opens]).any(axis=0)
        group_starts = np.flatnonzero(np.append(True, key_changed))
        keys = {
            "symbol": base_summaries["symbol"].take(group_starts),
            "rung": np.full(len(group_starts), rung, np.int32),
            "pane": rung_panes[group_starts],
            "opens": rung_opens[group_starts],
        }
        yield pa.record_batch(keys | _merge_summaries(base_summaries, group_starts))


def _summarize_base_panes(
    ticks: pa.Table, width_s: int, with_quotes: bool
) -> pa.RecordBatch:
    """Aggregate ticks into base panes, sorted so that the rows of any wider pane are contiguous."""
    symbols, micros, prices = ticks.columns
    pane_index, offset = np.divmod(micros.to_numpy(), width_s * MICROS)
    keys = {
        "symbol": symbols,
        "pane": pane_index * width_s,
        "opens": with_quotes & (offset == 0),
    }
    aggregations = [
        ("price", name) for name in ("count", "mean", "variance", "min", "max")
    ]
    return (
        pa.table(keys | {"price": prices})
        .group_by(list(keys), use_threads=False)
        .aggregate([([], "count_all"), *aggregations])
        .sort_by(
            [("symbol", "ascending"), ("pane", "ascending"), ("opens", "descending")]
        )
        .combine_chunks()
        .to_batches()[0]
    )


@np.errstate(invalid="ignore", over="ignore")
def _merge_summaries(parts: pa.RecordBatch, firsts: np.ndarray) -> dict:
    """Merge each contiguous group of summaries in `parts`; `firsts` holds the start indices."""
    weights, means, variances, lows, highs = (
        parts[f"price_{name}"].to_numpy(zero_copy_only=False)
        for name in ("count", "mean", "variance", "min", "max")
    )

    def weighted_sums(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(weights > 0, weights * values, 0.0), firsts)

    weight = np.add.reduceat(weights, firsts)
    mean = weighted_sums(means) / weight
    deltas = means - np.repeat(mean, np.diff(firsts, append=len(parts)))
    stats = {
        "mean": mean,
        "m2": weighted_sums(variances + deltas**2),
        "low": np.fmin.reduceat(lows, firsts),
        "high": np.fmax.reduceat(highs, firsts),
    }
    counts = {
        "ticks": np.add.reduceat(parts["count_all"].to_numpy(), firsts),
        "weight": weight,
    }
    return counts | {
        name: pa.array(values, mask=weight == 0) for name, values in stats.items()
    }
