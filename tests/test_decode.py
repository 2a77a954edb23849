"""Payload decoding rules on hand-written payloads."""

from __future__ import annotations

import pytest

from seriesflow.operators.decode import decode_messages, message_outcomes, outcome_counts

SIXTY = ",".join(str(30 + k % 7) for k in range(60))


def frame(spark, payloads):
    rows = [(k, 0, None if p is None else p.encode(), None if p is None else f"key{k % 2}".encode())
            for k, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "offset long, partition int, value binary, key binary")


def outcomes(spark, payloads):
    return [r.outcome for r in message_outcomes(frame(spark, payloads)).orderBy("offset").collect()]


def test_valid_variants(spark):
    padded = ", ".join(f" {v}\t" for v in SIXTY.split(","))
    exponent = ",".join("3.0e1" for _ in range(60))
    trailing = SIXTY + ",,,"
    cr = SIXTY + "\r"
    assert outcomes(spark, [SIXTY, padded, exponent, trailing, cr]) == ["valid"] * 5
    rows = decode_messages(frame(spark, [padded, exponent]), on_invalid="null").orderBy("offset").collect()
    assert rows[0]["values"][:3] == [30.0, 31.0, 32.0]
    assert rows[1]["values"] == [30.0] * 60


@pytest.mark.parametrize("payload,reason", [
    (None, "null"), ("", "empty"), ("  ", "empty"), (",,,", "empty"),
    ("1,,2", "bad_number"), ("1,abc,2", "bad_number"), ("NaN," + SIXTY, "bad_number"),
    ("Infinity," + SIXTY, "bad_number"), ("1e999," + SIXTY, "bad_number"), ("0x1p3," + SIXTY, "bad_number"),
    (SIXTY + ",1", "bad_length"), (",".join(["1"] * 59), "bad_length"),
    (",".join(["1"] * 500), "bad_length"), (SIXTY + ",,\r", "bad_number"),
])
def test_invalid_reasons(spark, payload, reason):
    assert outcomes(spark, [payload]) == [reason]


def test_fail_mode_raises(spark):
    df = frame(spark, [SIXTY, "1,2"])
    with pytest.raises(Exception, match="invalid payload"):
        decode_messages(df, on_invalid="fail").collect()


def test_keys_pass_through(spark):
    rows = decode_messages(frame(spark, [SIXTY, SIXTY, None]), on_invalid="null").orderBy("offset").collect()
    assert [r.key for r in rows] == ["key0", "key1", None]


def test_counts_sum_to_messages(spark):
    payloads = [SIXTY, None, "", "1,x", "1,2"] * 3
    total = sum(r.n for r in outcome_counts(frame(spark, payloads)).collect())
    assert total == len(payloads)
