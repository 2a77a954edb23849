"""seriesflow: classify control-chart time series with Spark, in batch and in streams.

The package turns raw series (text corpora, numbered exchange files, long-form
readings, broker messages) into labelled, reproducibly split and standardized
datasets; trains a small recurrent classifier data-parallel on Spark; evaluates
it with DataFrame aggregations; and applies it to tables, SQL queries and
checkpointed Structured Streaming pipelines.

Layout:

* ``functions``  Column expressions (number parsing, formatting) and the NumPy
  arithmetic of the recurrent network that runs inside Arrow batches.
* ``sources``    Readers and writers: corpus text, numbered files, split
  datasets, wide text, broker messages, model tables.
* ``operators``  DataFrame -> DataFrame transforms: reshaping, splitting,
  decoding, standardizing, scoring, evaluating, training.
* ``streaming``  Structured Streaming jobs built from the same operators.
* ``plans``      End-to-end jobs that take ``(spark, base_dir)`` and read the
  named tables under ``base_dir``.
"""

__version__ = "0.1.0"


def ship_code_by_value() -> None:
    """Send this package's code to Python workers inside the pickled functions.

    UDFs and grouped-map functions refer to code in this package; pickling it
    by value means executors need neither the package installed nor a
    particular working directory.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


ship_code_by_value()
