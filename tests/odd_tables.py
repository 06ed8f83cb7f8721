"""Small synthetic input tables with a high proportion of edge-case rows.

Timestamps cluster around midnight and hour boundaries, and IDs around a power of two, so that
runs, gaps and windows cross the boundaries of the blocks the operators partition the data into.
"""

import json
import random

from tests.support import (
    INF,
    NAN,
    timestamp_at,
    make_log_rows,
    make_message,
    make_tick_rows,
)

SYMBOLS = {"AAA": 60_000.0, "aaa": 1.0, "AAA ": 35.0, "": 0.00004, "Ａ/Ｂ": 900.0}
LABELS = ["30s"] * 4 + ["1m"] * 3 + ["5m"] * 3 + ["15m", "30m", "1h", "4h", "5m ", ""]
EDGE_CASE_NUMERALS = ["-.5", "+7.", "1,5", "", None, "NaN", "1e999", True, "1d"]
# Synthetic payloads that are intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"\xff\xfe{",
    b"[]",
    b"null",
    b"7",
    b"{}",
    b'{"symbol": "AAA", "ti',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    draw = random.Random(seed)
    ticks = _generate_ticks(draw)
    return dict(
        price_ticks=ticks,
        poll_responses=_generate_polls(draw),
        tick_messages=_generate_log_rows(draw, 1500, _tick_fields),
        stats_messages=_generate_log_rows(draw, 700, _stats_fields),
        zscore_messages=_generate_log_rows(draw, 900, _score_fields),
        stored_scores=[_random_score_row(draw, score_id) for score_id in range(2500)],
        tick_reviews=[
            (
                n,
                draw.choice(ticks[:300])[0],
                draw.choice([True, False, False, None]),
                timestamp_at(n % 3),
            )
            for n in range(500)
        ],
        ladder_rungs=[
            ("20s", 20, 20),
            ("90s", 90, 20),
            ("2m", 120, None),
            ("7m", 420, 63),
            ("1d", 86_400, 21_600),
            ("short", 5, None),
            ("still", 60, 0),
            ("backwards", -60, -10),
        ],
        score_routes=[
            (9, "30s", "spare"),
            (2, "30s", "fast"),
            (3, "1m", "fast"),
            (4, "5m", "a/b c"),
            (5, "15m", "007"),
            (6, "1h", ""),
        ],
        events=[
            (
                n // 2,
                _maybe_null(draw, timestamp_at(60 * _random_seconds(draw))),
                _random_symbol(draw),
                _random_price(draw, "AAA "),
            )
            for n in range(900)
        ],
    )


def make_epoch_boundary_tables() -> dict[str, list[tuple]]:
    """Build ticks and statistics at the Unix epoch, shortly before and after it, and in 1900."""
    epoch = -timestamp_at(0).timestamp()
    event_times = [
        epoch + s for s in (-2_208_988_800, -300, -35, -30, -7.5, -5, 0, 0, 5, 10, 200)
    ]
    windows = [{"window": "30s", "avg_price": 1.0, "std_price": 2.0}]
    return dict(
        price_ticks=make_tick_rows(
            [(t, float(n * n)) for n, t in enumerate(event_times)]
        ),
        tick_messages=make_log_rows(
            [make_message(t, "A", price=n * n) for n, t in enumerate(event_times)]
        ),
        stats_messages=make_log_rows(
            [make_message(t, "A", windows=windows) for t in event_times[::2]]
        ),
        score_routes=[(1, "30s", "fast"), (2, "1h", "slow")],
    )


def _maybe_null(draw: random.Random, value):
    return None if draw.random() < 0.03 else value


def _random_symbol(draw: random.Random) -> str | None:
    return _maybe_null(draw, draw.choice(["AAA"] * 4 + list(SYMBOLS)))


def _random_seconds(draw: random.Random) -> float:
    """Return a random offset from midnight in seconds, usually a multiple of five."""
    centre, steps = draw.choice([(0, 12), (0, 200), (0, 200), (-3600, 15), (3600, 60)])
    return (
        centre
        + 5 * draw.randint(-steps, steps)
        + draw.choice([0] * 7 + [0.1, 2.000001, -1e-6])
    )


def _random_price(draw: random.Random, symbol: str | None) -> float | None:
    base_price = SYMBOLS.get(symbol, 5.0)
    sample = draw.random()
    if sample < 0.012:
        return draw.choice(
            [None, None, None, NAN, INF, -INF, 0.0, -base_price, 3 * base_price]
        )
    return (
        base_price
        if sample < (0.85 if symbol == "aaa" else 0.3)
        else base_price * draw.gauss(1, 1e-3)
    )


def _random_score(draw: random.Random) -> float | None:
    return draw.choice(
        [None, NAN, INF, 0.0, 1.0, 3.0, -3.0] + [draw.gauss(0.3, 2.5)] * 25
    )


def _random_score_row(draw: random.Random, score_id: int) -> tuple:
    ts = _maybe_null(draw, timestamp_at(_random_seconds(draw)))
    symbol = _random_symbol(draw)
    return (
        score_id,
        ts,
        symbol,
        draw.choice(LABELS),
        _random_score(draw),
        timestamp_at(score_id % 9),
    )


def _generate_ticks(draw: random.Random) -> list[tuple]:
    rows = []
    for tick_id in draw.sample(range(10_000), 2000):
        symbol = _random_symbol(draw)
        event_time = _random_seconds(draw)
        received_at = timestamp_at(
            event_time + draw.choice([-1, 0, 0, 0, 0, 0.3, 10, 10.000001, 15, 95, 1300])
        )
        row = (
            tick_id,
            symbol,
            _random_price(draw, symbol),
            _maybe_null(draw, timestamp_at(event_time)),
            received_at,
        )
        rows += [row] * draw.choice([1] * 12 + [2, 5])
    draw.shuffle(rows)
    return rows


def _generate_polls(draw: random.Random) -> list[tuple]:
    rows, poll_time = [], -150.0
    for poll_id in range(64_500, 67_000):
        poll_time += draw.expovariate(8)
        collector_id = draw.randrange(6)
        symbol = draw.choice([list(SYMBOLS)[collector_id % 4]] * 30 + [None, 17, "17"])
        price = 100 + draw.gauss(0, 1)
        raw_prices = [f"{price:.8f}"] * 40 + [price, f"{price:e}", *EDGE_CASE_NUMERALS]
        body = json.dumps({"symbol": symbol, "price": draw.choice(raw_prices)})
        body = draw.choice(
            [body] * 40 + [None, "", body[:-1], f"[{body}]", body + body, "<p>"]
        )
        status = draw.choice([200] * 20 + [None, 399, 400, 503])
        poll_ms = [100, 300, 1000, 5000, 500, draw.choice([0, -100, 200])][collector_id]
        rows.append(
            (
                poll_id,
                collector_id,
                poll_ms,
                timestamp_at(poll_time - draw.random()),
                status,
                body,
            )
        )
    return rows


def _generate_log_rows(
    draw: random.Random, n_messages: int, make_fields
) -> list[tuple]:
    rows = []
    offsets = {0: 65_400, 1: 0, -3: 2**32 - 50}
    for _ in range(n_messages):
        shard = draw.choice([0, 0, 1, -3])
        symbol = _random_symbol(draw)
        event_time = _random_seconds(draw)
        naive_ts = timestamp_at(event_time).replace(tzinfo=None).isoformat()
        ts_variants = [
            naive_ts,
            int(timestamp_at(event_time).timestamp()),
            "soon",
            None,
        ]
        ts_override = (
            {"timestamp": draw.choice(ts_variants)} if draw.random() < 0.08 else {}
        )
        payload = make_message(
            event_time, symbol, **make_fields(draw, symbol), **ts_override
        )
        if draw.random() < 0.08:
            payload = draw.choice(
                [
                    *MALFORMED_PAYLOADS,
                    payload[:-1],
                    payload + b" x",
                    b"[" + payload + b"]",
                ]
            )
        for _ in range(draw.choice([1] * 15 + [3])):
            offsets[shard] += draw.choice([1] * 12 + [2, 30])
            appended_at = timestamp_at(
                len(rows) * 4 - n_messages * 2 + draw.choice([0, 0, -4, 40])
            )
            rows.append((shard, offsets[shard], appended_at, payload))
    return rows


def _tick_fields(draw: random.Random, symbol: str | None) -> dict:
    return {
        "price": draw.choice(
            [_random_price(draw, symbol)] * 200 + ["1.5", "NaN", True, [1], 7]
        )
    }


def _random_entries(draw: random.Random, make_metrics) -> list | None:
    entries = [
        draw.choice(
            [{"window": _maybe_null(draw, draw.choice(LABELS)), **make_metrics()}] * 30
            + [None, 5]
        )
        for _ in range(draw.choice([0, 1, 2, 2, 3, 3, 6]))
    ]
    return _maybe_null(draw, entries)


def _stats_fields(draw: random.Random, symbol: str | None) -> dict:
    def make_metrics() -> dict:
        stddev = draw.choice(
            [draw.random()] * 15 + [0, 0.0001, -1.0, None, "NaN", INF, "0.5"]
        )
        return {"avg_price": _random_price(draw, symbol), "std_price": stddev}

    return {"windows": _random_entries(draw, make_metrics)}


def _score_fields(draw: random.Random, symbol: str | None) -> dict:
    return {
        "zscores": _random_entries(draw, lambda: {"zscore_price": _random_score(draw)})
    }
