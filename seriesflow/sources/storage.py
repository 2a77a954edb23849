"""Open files in shared storage from inside tasks.

Spark names files by Hadoop paths.  ``qualified`` completes such a path on the driver,
where the default file system is known; ``open_storage`` opens the result with PyArrow.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Hadoop's scheme names and PyArrow's for the same storage.
SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3",
           "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and authority, as Spark would resolve it."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(hadoop).toString()


def arrow_uri(path: str) -> str:
    """A qualified path as PyArrow spells it; an error for schemes that tasks can't open."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme not in SCHEMES:
        raise ValueError(f"tasks can't write to {path!r}: use one of the schemes {', '.join(SCHEMES)}")
    return f"{SCHEMES[scheme]}://{rest.removeprefix('//')}"


def open_storage(path: str):
    """The PyArrow file system of a qualified path, and the path inside it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_uri(path))


def complete_parts(spark: SparkSession, folder: str, name: str) -> tuple[dict[int, tuple[int, str]], int]:
    """``{number: (run, path)}`` of the tables ``{folder}/{name}={number}/run={run}`` that were written whole.

    If several runs wrote a part, the last one counts.  Also returns the number for the next run.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}=*/run=*")
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, last = {}, 0
    for status in system.globStatus(pattern) or ():
        path = status.getPath()
        run, number = (int(p.getName().split("=")[1]) for p in (path, path.getParent()))
        last = max(last, run)
        if run > found.get(number, (0,))[0] and system.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            found[number] = (run, path.toString())
    return found, last + 1
