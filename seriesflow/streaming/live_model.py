"""A scorer whose model can be replaced while it runs.

Models are kept by version, each whole in a folder of its own.  Before every micro-batch the scorer
looks for a newer one, and each message's row names the version that classified it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow.operators.model import ChartModel, read_model, save_model
from seriesflow.sources.messages import read_messages
from seriesflow.sources.storage import complete_parts
from seriesflow.streaming.jobs import BOUNDED, scored_messages

SCORED = "partition int, offset long, key string, value string, version int"


def add_version(spark: SparkSession, model: ChartModel, models: str) -> int:
    """Save ``model`` as the newest version below the folder ``models``; returns its number, from 1."""
    version = max(complete_parts(spark, models, "version")[0], default=0) + 1
    save_model(spark, model, f"{models}/version={version}/run=1")
    return version


def score_with_newest(spark: SparkSession, source: str, sink: str, models: str, checkpoint: str,
                      trigger: dict | None = BOUNDED, max_per_trigger: int | None = None, in_fmt: str = "parquet",
                      in_options: dict | None = None) -> StreamingQuery:
    """Classify every message of ``source`` with the newest model below ``models`` at that time.

    Invalid payloads have a null class.  Each micro-batch is a table of its own below ``sink``, and one
    that is run again after a failure replaces its first attempt, so :func:`scored_with_versions` reads
    every message once.
    """
    stream = read_messages(spark, source, streaming=True, fmt=in_fmt, max_per_trigger=max_per_trigger, options=in_options)
    known: dict[int, ChartModel] = {}

    def score(batch: DataFrame, number: int) -> None:
        versions = complete_parts(spark, models, "version")[0]
        newest = max(versions)
        if newest not in known:
            known.clear()
            known[newest] = read_model(spark, versions[newest][1])
        run = complete_parts(spark, sink, "batch")[1]
        scored = scored_messages(batch, known[newest], on_invalid="null", keep=("partition", "offset"))
        scored.withColumn("version", F.lit(newest)).write.parquet(f"{sink}/batch={number}/run={run}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score)
    return (writer.trigger(**trigger) if trigger else writer).start()


def scored_with_versions(spark: SparkSession, sink: str) -> DataFrame:
    """``(partition, offset, key, value, version)``: every message that :func:`score_with_newest` has classified."""
    paths = [path for _, path in complete_parts(spark, sink, "batch")[0].values()]
    return spark.read.schema(SCORED).parquet(*paths) if paths else spark.createDataFrame([], SCORED)
