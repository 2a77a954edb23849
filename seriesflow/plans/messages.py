"""Jobs over the input topic: decoding, quality, scoring in batch and as streams.

The topic is the ``messages`` table under ``base`` (a Parquet file or folder
with the broker's message schema).  Streaming jobs write to exactly-once folder sinks under fresh
checkpoints in the shared work folder, run once, then run again on the same
checkpoint (a restart) before the sink is read back as the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.numbers import format_utc_seconds, utc_day
from seriesflow.operators import decode as dec
from seriesflow.operators.distribution import by_day_and_month, daily_summaries, distribution_report
from seriesflow.operators.model import predict, register_classifier
from seriesflow.plans.common import LENGTH, frozen_model, log, table, training_pairs
from seriesflow.session import fresh_folder
from seriesflow.sources.corpus import write_wide_text
from seriesflow.sources.messages import as_message, publish_messages, publish_text, read_messages
from seriesflow.streaming import jobs

MESSAGES = "messages"


def topic_path(base: str) -> str:
    return f"{base.rstrip('/')}/{MESSAGES}.parquet"


def topic(spark: SparkSession, base: str) -> DataFrame:
    return read_messages(spark, topic_path(base))


def topic_in_parts(spark: SparkSession, base: str, parts: int = 4) -> str:
    """A copy of the stored topic in several files, which a stream can take in one at a time."""
    folder = fresh_folder(spark, "topic")
    topic(spark, base).repartition(parts).write.parquet(folder)
    return folder


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message with its key text and validated numbers (null when invalid)."""
    return dec.decode_messages(topic(spark, base), LENGTH, on_invalid="null")


def quarantine_invalid_messages(spark: SparkSession, base: str) -> DataFrame:
    """Invalid messages with the reason, written to their own table and read back."""
    out = fresh_folder(spark, "quarantine")
    dec.quarantine_invalid(topic(spark, base), LENGTH).write.parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "key", "reason")


def invalid_message_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per partition and decoding outcome."""
    return dec.outcome_counts(topic(spark, base), LENGTH).select("partition", "outcome", "n")


def input_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Each day's valid series against the model's training statistics, to see when to retrain."""
    model = frozen_model(spark, base)
    valid = dec.message_outcomes(topic(spark, base), LENGTH).where(F.col("reason").isNull())
    values = valid.select(utc_day("timestamp").alias("day"), F.posexplode("values").alias("t", "x"))
    pooled = values.groupBy("day").agg(F.count_if(F.col("t") == 0).alias("series"), F.avg("x").alias("mean"),
                                       F.stddev_pop("x").alias("deviation"))
    return pooled.withColumns({"mean_shift": (F.col("mean") - model.mean) / model.std,
                               "deviation_ratio": F.col("deviation") / model.std})


def distribution_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of the live values by day and month, and how far they are from the training values.

    Each day's summary is stored; months are built from the stored days.
    """
    valid = dec.message_outcomes(topic(spark, base), LENGTH).where(F.col("reason").isNull())
    trained = training_pairs(spark, base).where(F.col("split") == "train").select(F.lit(None).cast("date").alias("day"),
                                                                                  F.explode("values").alias("x"))
    stored = []
    for purpose, values in (("live-days", valid.select(utc_day("timestamp").alias("day"), F.explode("values").alias("x"))),
                            ("trained", trained)):
        folder = fresh_folder(spark, purpose)
        daily_summaries(values).write.parquet(folder)
        stored.append(spark.read.parquet(folder))
    live, reference = stored
    return distribution_report(by_day_and_month(live), reference)


def classify_payload_sql(spark: SparkSession, base: str) -> DataFrame:
    """The frozen classifier registered as a SQL function and called from SQL text."""
    name = register_classifier(spark, "classify_chart", frozen_model(spark, base), on_invalid="null")
    return spark.sql(
        f"SELECT partition, offset, {name}(CAST(value AS STRING)) AS class_name FROM {{messages}}",
        messages=topic(spark, base))


def score_message_batch(spark: SparkSession, base: str) -> DataFrame:
    """The topic's stored history classified in one batch run and written out."""
    model = frozen_model(spark, base)
    decoded = dec.decode_messages(topic(spark, base), model.length, on_invalid="null")
    scored = predict(decoded, model).select(
        "partition", "offset", "key", F.col("class_name").alias("value"))
    out = fresh_folder(spark, "scored-topic")
    scored.write.parquet(out)
    return spark.read.parquet(out)


def run_twice(start) -> None:
    """Run a bounded stream, then restart it on the same checkpoint."""
    for attempt in ("first run", "restart"):
        query = jobs.wait(start())
        log.info("%s: %s", attempt, query.lastProgress and query.lastProgress.get("numInputRows"))


def read_message_source(spark: SparkSession, base: str) -> DataFrame:
    """The topic read as a capped stream into a folder, across a restart."""
    sink, ckpt = fresh_folder(spark, "topic-copy"), fresh_folder(spark, "topic-copy-ckpt")
    run_twice(lambda: jobs.mirror_stream(spark, topic_path(base), sink, ckpt))
    return spark.read.parquet(sink).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def write_message_sink(spark: SparkSession, base: str) -> DataFrame:
    """Key and value text of every message appended to a folder sink, stopped part way and resumed."""
    source, sink, ckpt = topic_in_parts(spark, base), fresh_folder(spark, "sink"), fresh_folder(spark, "sink-ckpt")
    start = lambda: jobs.copy_stream(spark, source, sink, ckpt, max_per_trigger=1)
    jobs.stop_after(start())
    jobs.wait(start())
    return spark.read.parquet(sink).select("key", "value")


def collect_prediction_messages(spark: SparkSession, base: str) -> DataFrame:
    """A topic landed from its earliest offset as text, resuming from a checkpoint."""
    sink, ckpt = fresh_folder(spark, "collected"), fresh_folder(spark, "collected-ckpt")
    run_twice(lambda: jobs.collect_stream(spark, topic_path(base), sink, ckpt))
    return spark.read.parquet(sink).select("topic", "partition", "offset", "key", "value", "timestamp")


def score_message_stream(spark: SparkSession, base: str) -> DataFrame:
    """The streaming scorer over the whole topic, invalid payloads as null classes."""
    model = frozen_model(spark, base)
    sink, ckpt = fresh_folder(spark, "scored"), fresh_folder(spark, "scored-ckpt")
    run_twice(lambda: jobs.score_stream(spark, topic_path(base), sink, model, ckpt,
                                        on_invalid="null"))
    return spark.read.parquet(sink).select("key", "value")


def ingest_message_stream(spark: SparkSession, base: str) -> DataFrame:
    """The topic decoded into a series table and a quarantine table, across a restart."""
    sink, ckpt = fresh_folder(spark, "ingested"), fresh_folder(spark, "ingested-ckpt")
    run_twice(lambda: jobs.ingest_stream(spark, topic_path(base), sink, ckpt, LENGTH))
    series, _ = jobs.ingested(spark, sink)
    return series


def replay_split_to_stream(spark: SparkSession, base: str) -> DataFrame:
    """The numbered test split published to a topic, scored by the stream, collected.

    Each pair becomes a message keyed by its feature file's modification time;
    labels are never sent.
    """
    model = frozen_model(spark, base)
    test = training_pairs(spark, base).where(F.col("split") == "test")
    topic_in = fresh_folder(spark, "replay-in")
    publish_messages(test.select(*as_message(format_utc_seconds("modified_at"), F.col("values"))),
                     topic_in, mode="overwrite")
    out, ckpt = fresh_folder(spark, "replay-out"), fresh_folder(spark, "replay-ckpt")
    run_twice(lambda: jobs.score_stream(
        spark, topic_in, out, model, ckpt, on_invalid="fail"))
    return spark.read.parquet(out).select("key", "value")


def publish_wide_text(spark: SparkSession, base: str) -> DataFrame:
    """The raw corpus written as a plain wide text file, which is then published line by line."""
    text, out = fresh_folder(spark, "wide-text"), fresh_folder(spark, "text-topic")
    write_wide_text(table(spark, base, "corpus_lines"), text)
    publish_text(spark, text, out)
    return spark.read.parquet(out)
