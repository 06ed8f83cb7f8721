"""Tests for JSON message encoding and decoding. All payloads, including malformed ones, are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_log_rows,
    make_message,
    collect_sorted_rows,
)
from tickladder.operators import messages
from tickladder.operators.polls import check_polls, deduplicate_valid_polls
from tickladder.operators.scores import SCORE_SCHEMA

NULL_FIELDS = (None, None, None)


def make_tick_payload(
    symbol='"A"', price="1.5", stamp='"2025-03-01T00:00:05.100Z"'
) -> bytes:
    return f'{{"symbol": {symbol}, "price": {price}, "timestamp": {stamp}}}'.encode()


# Pairs of payload and expected decoded (symbol, price, ts, reason).
TICK_CASES = [
    (make_tick_payload(), ("A", 1.5, timestamp_at(5.1), None)),
    (b" " + make_tick_payload() + b"\n", ("A", 1.5, timestamp_at(5.1), None)),
    (
        make_tick_payload()[:-1] + b', "trace": {"price": 9}}',
        ("A", 1.5, timestamp_at(5.1), None),
    ),
    (
        make_tick_payload(symbol='"Ａ/b: {1}, "'),
        ("Ａ/b: {1}, ", 1.5, timestamp_at(5.1), None),
    ),
    (make_tick_payload(symbol=r'"\"A\\"'), ('"A\\', 1.5, timestamp_at(5.1), None)),
    (make_tick_payload(symbol='""'), ("", 1.5, timestamp_at(5.1), None)),
    (make_tick_payload(symbol='"true"'), ("true", 1.5, timestamp_at(5.1), None)),
    (make_tick_payload(symbol="702"), ("702", 1.5, timestamp_at(5.1), None)),
    (make_tick_payload(symbol="10.0"), ("10.0", 1.5, timestamp_at(5.1), None)),
    (make_tick_payload(symbol="1.50"), ("1.50", 1.5, timestamp_at(5.1), None)),
    (make_tick_payload(symbol="-1e3"), ("-1e3", 1.5, timestamp_at(5.1), None)),
    (make_tick_payload(symbol='"-INF"'), ("-INF", 1.5, timestamp_at(5.1), None)),
    (make_tick_payload(symbol="true"), (None, 1.5, timestamp_at(5.1), "no_symbol")),
    (make_tick_payload(symbol='["A"]'), (None, 1.5, timestamp_at(5.1), "no_symbol")),
    (
        make_tick_payload().replace(b"symbol", b"Symbol"),
        (None, 1.5, timestamp_at(5.1), "no_symbol"),
    ),
    (make_tick_payload(price="4.2e-05"), ("A", 4.2e-05, timestamp_at(5.1), None)),
    (make_tick_payload(price="-3"), ("A", -3.0, timestamp_at(5.1), None)),
    (make_tick_payload(price='"1.5"'), ("A", None, timestamp_at(5.1), "no_price")),
    (make_tick_payload(price="true"), ("A", None, timestamp_at(5.1), "no_price")),
    (make_tick_payload(price="NaN"), ("A", NAN, timestamp_at(5.1), "not_finite")),
    (
        make_tick_payload(price='"-Infinity"'),
        ("A", -INF, timestamp_at(5.1), "not_finite"),
    ),
    (
        make_tick_payload(price="-Infinity"),
        ("A", -INF, timestamp_at(5.1), "not_finite"),
    ),
    (
        make_tick_payload(price='"+Infinity"'),
        ("A", None, timestamp_at(5.1), "no_price"),
    ),
    (make_tick_payload(price='"-INF"'), ("A", None, timestamp_at(5.1), "no_price")),
    (make_tick_payload(price="1e999"), ("A", INF, timestamp_at(5.1), "not_finite")),
    (
        make_tick_payload(stamp='"2025-03-01T05:30:05.000001+05:30"'),
        ("A", 1.5, timestamp_at(5.000001), None),
    ),
    (
        make_tick_payload(stamp='"2025-03-01T00:00:05"'),
        ("A", 1.5, timestamp_at(5), None),
    ),
    (make_tick_payload(stamp="1740787205"), ("A", 1.5, timestamp_at(5), None)),
    (make_tick_payload(stamp='"1740787205"'), ("A", 1.5, None, "no_time")),
    (make_tick_payload(stamp="1740787205000000000"), ("A", 1.5, None, "no_time")),
    (
        make_tick_payload(stamp='"2025-02-30T00:00:05.100Z"'),
        ("A", 1.5, None, "no_time"),
    ),
    (make_tick_payload(stamp='"now"'), ("A", 1.5, None, "no_time")),
    (b"{}", (*NULL_FIELDS, "no_time")),
    (make_tick_payload(price="01.5"), (*NULL_FIELDS, "malformed")),
    (make_tick_payload()[:-1], (*NULL_FIELDS, "malformed")),
    (make_tick_payload(price="-INF"), (*NULL_FIELDS, "malformed")),
    (make_tick_payload(price="+Infinity"), (*NULL_FIELDS, "malformed")),
    (make_tick_payload() + b'],"closed":true} junk', (*NULL_FIELDS, "malformed")),
    (make_tick_payload() + b'],"more":[1', (*NULL_FIELDS, "malformed")),
    (make_tick_payload() + b" x", (*NULL_FIELDS, "malformed")),
    (make_tick_payload() + b"," + make_tick_payload(), (*NULL_FIELDS, "malformed")),
    (b"[" + make_tick_payload() + b"]", (*NULL_FIELDS, "malformed")),
    (make_tick_payload().replace(b'"', b"'"), (*NULL_FIELDS, "malformed")),
    (make_tick_payload().replace(b"A", b"\xff"), (*NULL_FIELDS, "malformed")),
    (b"null", (*NULL_FIELDS, "malformed")),
    (b"", (*NULL_FIELDS, "empty")),
    (None, (*NULL_FIELDS, "empty")),
]


def make_records_df(spark, payloads):
    return make_df(spark, "tick_messages", make_log_rows(payloads))


def decoded(spark, payloads):
    ticks = messages.decode_ticks(make_records_df(spark, payloads))
    return ticks.select("msg_offset", "symbol", "price", "ts", "reason")


def collect_payloads(encoded_df):
    return [
        text
        for (text,) in collect_sorted_rows(
            encoded_df.select(F.col("payload").cast("string"))
        )
    ]


def test_decode_ticks_preserves_parseable_fields(spark):
    payloads, expected = zip(*TICK_CASES)
    assert_same_rows(
        decoded(spark, payloads),
        [(offset, *row) for offset, row in enumerate(expected)],
    )


def test_canonical_and_indented_payloads_decode_identically(spark, odd_rows):
    payloads = [payload for *_, payload in odd_rows["tick_messages"] if payload]
    payloads += [payload for payload, _ in TICK_CASES if payload]
    indented = [b" " + payload for payload in payloads]
    assert_same_rows(decoded(spark, payloads), decoded(spark, indented), tolerance=0)


def test_malformed_detection_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(5)

    def make_fuzzed_payload() -> bytes:
        payload = make_tick_payload()
        position = rng.randrange(len(make_tick_payload()) + 1)
        noise = bytes(rng.choices(b'{}[]",:\\ \t\n0e-.x\xff', k=rng.randrange(3)))
        return payload[:position] + noise + payload[position + rng.randrange(4) :]

    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    payloads = [make_fuzzed_payload() for _ in range(20_000)]
    decoded_rows = collect_sorted_rows(
        decoded(spark, payloads).select("msg_offset", "reason")
    )
    well_formed = {
        payloads[offset] for offset, reason in decoded_rows if reason != "malformed"
    }
    assert well_formed == set(filter(is_json_object, payloads))


def test_invalid_score_entry_does_not_affect_other_entries(spark):
    entries = [
        {"window": "1m", "zscore_price": "NaN"},
        None,
        5,
        {"window": 4, "zscore_price": "1"},
    ]
    payloads = [
        make_message(5, "A", zscores=zscores)
        for zscores in (entries, [], None, {"window": "1m"})
    ]
    unnested = messages.score_entries(make_records_df(spark, payloads))
    assert_same_rows(
        unnested.select("msg_offset", "entry_no", "window_label", "zscore_price"),
        [(0, 1, "1m", NAN), (0, 2, None, None), (0, 3, None, None), (0, 4, "4", None)],
    )


def test_numeric_window_label_preserves_original_text(spark):
    payload = b'{"zscores": [{"window": 1.50, "zscore_price": 2.50}, {"zscore_price": "+INF"}]}'
    entries = messages.score_entries(make_records_df(spark, [payload]))
    assert_same_rows(
        entries.select("window_label", "zscore_price"), [("1.50", 2.5), (None, None)]
    )


def test_wire_formats(spark):
    ticks = spark.createDataFrame(
        [("A", 100.5, timestamp_at(5.1))], ["symbol", "price", "ts"]
    )
    stats = spark.createDataFrame(
        [
            ("A", timestamp_at(30), "30s", 1.0, 0.5),
            ("A", timestamp_at(30), "1m", None, 0.0),
        ],
        "symbol string, ts timestamp, window_label string, avg_price double, std_price double",
    )
    scores = spark.createDataFrame([("A", timestamp_at(30), "30s", NAN)], SCORE_SCHEMA)
    prefix = '{"timestamp":"2025-03-01T00:00:30.000Z","symbol":"A",'
    assert collect_payloads(messages.encode_ticks(ticks)) == [
        '{"symbol":"A","price":100.5,"timestamp":"2025-03-01T00:00:05.100Z"}'
    ]
    assert collect_payloads(messages.encode_stats(messages.nest_stats(stats))) == [
        prefix + '"windows":[{"window":"1m","std_price":0.0},'
        '{"window":"30s","avg_price":1.0,"std_price":0.5}]}'
    ]
    assert collect_payloads(messages.encode_scores(messages.nest_scores(scores))) == [
        prefix + '"zscores":[{"window":"30s","zscore_price":"NaN"}]}'
    ]


def test_score_encoding_round_trips(spark):
    rows = [
        (symbol, timestamp_at(seconds), label, score)
        for symbol in ('a"b\\', "", "12", "null", "Ａ\n")
        for seconds in (-0.000001, 0, 0.5)
        for label, score in [("30s", 0.1 + 0.2), ("7", NAN), ("", None), ("true", -INF)]
    ]
    nested = messages.nest_scores(spark.createDataFrame(rows, SCORE_SCHEMA))
    entries = messages.score_entries(messages.encode_scores(nested).select("payload"))
    assert_same_rows(
        entries.select("symbol", "ts", "window_label", "zscore_price"), rows, 0
    )


def test_polls_are_aligned_to_grid_and_consecutive_duplicates_dropped(spark):
    body = json.dumps({"symbol": "A", "price": "2.50"})
    polls = [
        (1, 0, 300, timestamp_at(0.95), 200, body),
        (2, 0, 300, timestamp_at(1.10), 503, body),
        (3, 0, 300, timestamp_at(0.99), 200, body),
        (4, 0, 300, timestamp_at(1.10), 200, body),
        (5, 0, 300, timestamp_at(0.91), 200, body),
        (6, 1, 5000, timestamp_at(7.70), 200, body),
        (7, 2, 0, timestamp_at(7.70), 200, body),
    ]
    deduplicated = deduplicate_valid_polls(
        check_polls(make_df(spark, "poll_responses", polls))
    )
    assert_same_rows(
        deduplicated.select("poll_id", "ts", "price"),
        [
            (1, timestamp_at(0.9), 2.5),
            (4, timestamp_at(1), 2.5),
            (5, timestamp_at(0.9), 2.5),
            (6, timestamp_at(7), 2.5),
        ],
    )


def test_prefilter_skips_decoding_only_for_records_with_symbol_and_timestamp(spark):
    days = [
        f"2023-{month:02}-{day:02}T00:00:00Z"
        for month in range(14)
        for day in range(33)
    ]
    times = [
        f"2024-02-28T{time}Z" for time in ("23:59:59.999999", "24:00:00", "00:60:00")
    ]
    payloads = [payload for payload, _ in TICK_CASES] + [
        None,
        make_tick_payload().replace(b"A", b"\xff"),
    ]
    payloads += [
        make_tick_payload(stamp=f'"{stamp}"')
        for stamp in (*days, *times, "2024-02-29T00:00:00Z")
    ]
    records = make_df(spark, "tick_messages", make_log_rows(payloads))
    candidates = messages.doubtful_ticks(records)
    has_null_key = "symbol IS NULL OR ts IS NULL"
    assert_same_rows(
        candidates.filter(has_null_key).select("msg_offset", "reason"),
        messages.decode_ticks(records)
        .filter(has_null_key)
        .select("msg_offset", "reason"),
    )
    assert candidates.count() < len(payloads) - 365
