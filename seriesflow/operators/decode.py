"""Decode broker payloads into validated series.

A payload is UTF-8 text of numbers separated by commas.  A run of commas at
its end is dropped (Java's ``split`` does the same), the rest splits on ``,``
and every field, once spaces, tabs and carriage returns around it are removed,
must be one finite number in plain or exponent notation.  A payload is valid
when it gives exactly ``length`` numbers.

The rules are written once, as SQL expression text, so the DataFrame
operators and the SQL function registered by
:func:`seriesflow.operators.model.register_classifier` decode identically in
batch and in streams.  Invalid payloads are classified by the first reason
that applies:

``null``        the value is null
``empty``       only white space is left after dropping trailing commas
``bad_number``  some field is empty or not a finite number
``bad_length``  every field is a number but there are not ``length`` of them
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.numbers import FIELD_PATTERN, ONLY_WHITESPACE, TRAILING_COMMAS

REASONS = ("null", "empty", "bad_number", "bad_length")
ON_INVALID = ("fail", "null")


def sql_text(value: str) -> str:
    """SQL for the payload as text; binary is decoded as UTF-8."""
    return f"CAST({value} AS STRING)"


def sql_numbers(text: str) -> str:
    """SQL: the fields of a payload as doubles, null where a field is not a number."""
    stripped = f"regexp_replace({text}, r'{TRAILING_COMMAS}', '')"
    return (f"transform(split({stripped}, ','), "
            f"f -> try_cast(regexp_extract(f, r'{FIELD_PATTERN}', 1) AS DOUBLE))")


def sql_all_finite(numbers: str) -> str:
    return f"forall({numbers}, x -> x IS NOT NULL AND abs(x) <= 1.7976931348623157E308D)"


def sql_reason(text: str, numbers: str, length: int) -> str:
    """SQL: the first reason a payload is invalid, null when it is valid."""
    stripped = f"regexp_replace({text}, r'{TRAILING_COMMAS}', '')"
    return (f"CASE WHEN {text} IS NULL THEN 'null' "
            f"WHEN regexp_like({stripped}, r'{ONLY_WHITESPACE}') THEN 'empty' "
            f"WHEN NOT {sql_all_finite(numbers)} THEN 'bad_number' "
            f"WHEN size({numbers}) <> {int(length)} THEN 'bad_length' END")


def sql_decoded(text: str, length: int, on_invalid: str = "null") -> str:
    """SQL: the payload's numbers when valid; null or a job failure otherwise."""
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    numbers = sql_numbers(text)
    reason = sql_reason(text, numbers, length)
    if on_invalid == "null":
        return f"CASE WHEN ({reason}) IS NULL THEN {numbers} END"
    return (f"CASE WHEN ({reason}) IS NULL THEN {numbers} "
            f"ELSE raise_error(concat('invalid payload (', {reason}, '): ', "
            f"coalesce(substr({text}, 1, 80), 'NULL'))) END")


def with_outcome(messages: DataFrame, value_col: str = "value", length: int = 60) -> DataFrame:
    """Add ``_numbers`` (parsed fields) and ``reason`` (null when valid)."""
    text = sql_text(f"`{value_col}`")
    return (messages
            .withColumn("_text", F.expr(text))
            .withColumn("_numbers", F.expr(sql_numbers("_text")))
            .withColumn("reason", F.expr(sql_reason("_text", "_numbers", length))))


def decode_messages(messages: DataFrame, length: int = 60, on_invalid: str = "fail",
                    keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """(key, value) bytes -> (``keep`` columns, key string, values array<double>).

    ``on_invalid='fail'`` stops the job at the first invalid payload, as a
    scorer that trusts its topic would; ``'null'`` keeps the message with null
    values.  Works on streaming DataFrames.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    keep_cols = [c for c in keep if c in messages.columns]
    judged = with_outcome(messages.select(*keep_cols, "key", "value"), length=length)
    valid = F.col("reason").isNull()
    if on_invalid == "null":
        values = F.when(valid, F.col("_numbers"))
    else:
        values = F.when(valid, F.col("_numbers")).otherwise(F.raise_error(F.concat(
            F.lit("invalid payload ("), F.col("reason"), F.lit("): "),
            F.coalesce(F.substring("_text", 1, 80), F.lit("NULL")))))
    return judged.select(*keep_cols, F.expr(sql_text("key")).alias("key"), values.alias("values"))


def message_outcomes(messages: DataFrame, length: int = 60) -> DataFrame:
    """Every message with ``outcome``: a reason from :data:`REASONS` or ``valid``."""
    judged = with_outcome(messages, length=length)
    return (judged
            .withColumn("outcome", F.coalesce(F.col("reason"), F.lit("valid")))
            .withColumn("values", F.when(F.col("reason").isNull(), F.col("_numbers")))
            .drop("_text", "_numbers"))


def quarantine_invalid(messages: DataFrame, length: int = 60) -> DataFrame:
    """One row per invalid message: partition, offset, key text and reason."""
    judged = with_outcome(messages, length=length)
    return (judged.where(F.col("reason").isNotNull())
            .select("partition", "offset", F.expr(sql_text("key")).alias("key"), "reason"))


def outcome_counts(messages: DataFrame, length: int = 60) -> DataFrame:
    """Messages per partition and decoding outcome (only outcomes that occur)."""
    return (message_outcomes(messages.select("partition", "value"), length)
            .groupBy("partition", "outcome")
            .agg(F.count(F.lit(1)).alias("n")))
