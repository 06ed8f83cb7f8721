"""Sequential reference implementations of computations that can't be expressed in SQL."""

import math
import statistics
from collections import defaultdict
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np

from tests.support import read_rows


def floor_timestamp(ts: datetime, step_s: int) -> datetime:
    return datetime.fromtimestamp(
        ts.replace(microsecond=0).timestamp() // step_s * step_s, UTC
    )


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def read_keyed_rows(data_dir: str, table: str = "price_ticks") -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, table)
        if None not in (row["symbol"], row["ts"])
    ]


def read_priced_ticks(data_dir: str) -> list[dict]:
    ticks = (tick for tick in read_keyed_rows(data_dir) if _is_finite(tick["price"]))
    return sorted(ticks, key=lambda tick: (tick["ts"], tick["tick_id"]))


def score_series(data_dir: str) -> dict[tuple[str, str], dict[datetime, float]]:
    """Return the maximum finite score per timestamp for each symbol and label, in time order."""
    rows = (
        r
        for r in read_keyed_rows(data_dir, "stored_scores")
        if _is_finite(r["zscore_price"])
    )
    series = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (row["ts"], row["zscore_price"])):
        series[row["symbol"], row["window_label"]][row["ts"]] = row["zscore_price"]
    return series


def minute_closes(data_dir: str) -> dict[str, dict[datetime, float]]:
    closes = defaultdict(dict)
    for tick in read_priced_ticks(data_dir):
        if tick["price"] > 0:
            closes[tick["symbol"]][floor_timestamp(tick["ts"], 60)] = tick["price"]
    return closes


def minute_returns(data_dir: str) -> dict[str, list[float]]:
    return {
        symbol: [
            math.log(closes[minute] / closes[prev_minute])
            for prev_minute, minute in pairwise(closes)
            if (minute - prev_minute).total_seconds() == 60
        ]
        for symbol, closes in minute_closes(data_dir).items()
    }


def ewma_zscores(data_dir: str) -> list[tuple]:
    rows, states = [], {}
    for tick in {
        tick["tick_id"]: tick for tick in read_priced_ticks(data_dir)
    }.values():
        mean, variance = states.get(tick["symbol"], (tick["price"], 0.0))
        delta = tick["price"] - mean
        score = delta / math.sqrt(variance) if math.sqrt(variance) > 0.0001 else 0.0
        states[tick["symbol"]] = mean + 0.05 * delta, 0.95 * (
            variance + 0.05 * delta * delta
        )
        rows.append(
            (tick["tick_id"], tick["symbol"], tick["ts"], score, mean + 0.05 * delta)
        )
    return rows


def drift_alarms(data_dir: str) -> list[tuple]:
    rows = []
    for key, scores in score_series(data_dir).items():
        up, down, n_obs = 0.0, 0.0, 0
        for ts, score in scores.items():
            up = max(0.0, up + score - 0.5)
            down = max(0.0, down - score - 0.5)
            n_obs = n_obs + 1
            if max(up, down) > 5:
                rows.append(
                    (*key, ts, "up" if up > 5 else "down", max(up, down), n_obs)
                )
                up, down, n_obs = 0.0, 0.0, 0
    return rows


def clipped_stats(data_dir: str) -> list[tuple]:
    rows = []
    for key, prices in _group_five_minute_prices(read_priced_ticks(data_dir)).items():
        retained, passes = prices, 0
        while passes < 10 and _sample_stddev(retained) > 0.0001:
            mean, threshold = statistics.mean(retained), 3 * _sample_stddev(retained)
            inliers = [price for price in retained if abs(price - mean) <= threshold]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        stats = statistics.mean(retained), _sample_stddev(retained)
        rows.append((*key, len(retained), len(prices) - len(retained), passes, *stats))
    return rows


def steady_segments(data_dir: str) -> list[tuple]:
    def cost(closes: list) -> float:
        return len(closes) * np.var(np.log([price for _, price in closes]))

    def split(closes: list, depth: int) -> list[list]:
        split_points = range(5, len(closes) - 4) if depth else []
        gains = {
            i: cost(closes) - cost(closes[:i]) - cost(closes[i:]) for i in split_points
        }
        best = max(gains, key=gains.get, default=None)
        if best is None or gains[best] <= 0.0001:
            return [closes]
        return split(closes[:best], depth - 1) + split(closes[best:], depth - 1)

    return [
        (
            symbol,
            seg[0][0],
            seg[-1][0],
            len(seg),
            statistics.geometric_mean(p for _, p in seg),
        )
        for symbol, closes in minute_closes(data_dir).items()
        for seg in split(list(closes.items()), 6)
    ]


def unusual_combinations(data_dir: str) -> list[tuple]:
    series = score_series(data_dir)
    labels = ("30s", "1m", "5m")
    keys = [
        (symbol, ts)
        for symbol in {symbol for symbol, _ in series}
        for ts in set.intersection(*(set(series[symbol, label]) for label in labels))
    ]
    vectors = np.array(
        [[series[symbol, label][ts] for label in labels] for symbol, ts in keys]
    )
    inv_cov = np.linalg.inv(np.cov(vectors.T))
    distances = (
        float(delta @ inv_cov @ delta) for delta in vectors - vectors.mean(axis=0)
    )
    return [
        (*key, distance, distance > 16.27) for key, distance in zip(keys, distances)
    ]


def volatility_windows(data_dir: str) -> list[tuple]:
    ticks = [tick for tick in read_priced_ticks(data_dir) if tick["price"] > 0]
    return [
        (
            *key,
            math.log(_sample_stddev(prices) / statistics.mean(prices)),
            abs(prices[-1] - prices[0]) / (max(prices) - min(prices)),
        )
        for key, prices in _group_five_minute_prices(ticks).items()
        if len(prices) >= 10 and len(set(prices)) > 1
    ]


def garch_likelihood(returns: list[float], alpha: float, beta: float) -> float:
    variance = long_run_variance = statistics.fmean(ret * ret for ret in returns)
    total = 0.0
    for ret in returns:
        total += math.log(variance) + ret * ret / variance
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * ret * ret + beta * variance
        )
    return -0.5 * total


def _group_five_minute_prices(ticks: list[dict]) -> dict[tuple, list[float]]:
    windows = group_rows(
        ticks, lambda tick: (tick["symbol"], floor_timestamp(tick["ts"], 300))
    )
    return {
        key: [tick["price"] for tick in window_ticks]
        for key, window_ticks in windows.items()
    }


def _sample_stddev(prices: list[float]) -> float:
    return statistics.stdev(prices) if len(prices) > 1 else 0.0


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)
