"""Broker messages: read a topic, write a topic, publish tables as messages.

The message schema is the one Spark's Kafka source produces.  A topic is
either a Kafka topic (``fmt='kafka'``, needs the Kafka connector on the
classpath) or a folder of Parquet files with the same columns, which is how a
topic is archived and how these jobs are tested without a broker.  Schemas
are declared, never inferred, so a stream can start on an empty folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seriesflow.functions.numbers import format_numbers, format_utc_seconds, strip_edges

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def split_file_path(path: str) -> tuple[str, str | None]:
    """(parent folder, file name) when ``path`` is a single file, else (path, None)."""
    from pyarrow import fs

    try:
        filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path)
        info = filesystem.get_file_info(inner)
    except (OSError, ValueError):
        return path, None
    if info.type != fs.FileType.File:
        return path, None
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name


def read_messages(spark: SparkSession, source: str, streaming: bool = False,
                  fmt: str = "parquet", max_per_trigger: int | None = None,
                  starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Read a topic in batch or as a stream, with the broker's message schema.

    ``source`` is a folder (or file) for ``fmt='parquet'`` and a topic name for
    ``fmt='kafka'`` (brokers in ``options['kafka.bootstrap.servers']``).
    ``max_per_trigger`` caps files (folder) or offsets (Kafka) per micro-batch.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", starting_offsets)
        if max_per_trigger and streaming:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load()
    if streaming:
        folder, name = split_file_path(source)
        if name:
            # A file stream source watches a folder; one file is the folder
            # filtered down to that file's name.
            source = folder
            opts.setdefault("pathGlobFilter", name)
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**opts)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.format(fmt).load(source)
    return spark.read.schema(MESSAGE_SCHEMA).options(**opts).format(fmt).load(source)


def write_messages(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                   trigger: dict | None = None, options: dict | None = None,
                   query_name: str | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream of (key, value) rows to a topic or folder under a checkpoint.

    A folder sink is exactly-once across restarts (its commit log records
    every finished batch); Spark's Kafka sink is at-least-once.
    """
    opts = dict(options or {})
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if fmt == "kafka":
        opts.setdefault("topic", sink)
        return writer.format("kafka").options(**opts).start()
    return writer.partitionBy(*partition_by).format(fmt).options(**opts).start(sink)


def as_message(key: Column, values: Column) -> list[Column]:
    """(key text, values) -> key and value as UTF-8 bytes, numbers comma-joined."""
    return [key.cast("binary").alias("key"), format_numbers(values).cast("binary").alias("value")]


def series_messages(df: DataFrame, time: str = "ts", values: str = "values") -> DataFrame:
    """Series rows -> messages keyed by ``dd-MM-yyyy HH:mm:ss`` (UTC) of ``time``."""
    return df.select(*as_message(format_utc_seconds(time), F.col(values)))


def publish_messages(messages: DataFrame, sink: str, fmt: str = "parquet",
                     mode: str = "append", options: dict | None = None) -> None:
    """Batch-write (key, value) rows to a topic (Kafka) or a folder."""
    opts = dict(options or {})
    rows = messages.select("key", "value")
    if fmt == "kafka":
        opts.setdefault("topic", sink)
        rows.write.format("kafka").options(**opts).save()
        return
    rows.write.mode(mode).format(fmt).options(**opts).save(sink)


def publish_text(spark: SparkSession, path: str, sink: str, fmt: str = "parquet",
                 options: dict | None = None) -> None:
    """Publish every line of a text file as it stands, keyed by the local time of sending."""
    now = F.date_format(F.current_timestamp(), "dd-MM-yyyy HH:mm:ss")
    lines = spark.read.text(path).select(now.cast("binary").alias("key"), strip_edges("value").cast("binary").alias("value"))
    publish_messages(lines, sink, fmt=fmt, options=options)


def message_text(messages: DataFrame) -> DataFrame:
    """Topic rows with key and value decoded as UTF-8 text, unchanged otherwise."""
    return messages.select("topic", "partition", "offset",
                           F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"), "timestamp")
