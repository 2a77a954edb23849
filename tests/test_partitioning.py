"""Results that must not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from seriesflow.operators.dataset import assign_minibatches, shuffle_split, split_counts
from seriesflow.operators.numbering import exact_ordinal, range_bucket
from seriesflow.operators.series import assemble_readings, to_long
from seriesflow.sources.corpus import read_series_text


def collect_sorted(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def test_exact_ordinal_matches_global_rank(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5003).alias("o"))
    got = exact_ordinal(df.repartition(7), ["o"], range_bucket(F.col("o"), 6), ["g"], "ord")
    rows = got.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.g, []).append((r.o, r.ord))
    for pairs in by_group.values():
        pairs.sort()
        assert [o for _, o in pairs] == list(range(len(pairs)))


def test_shuffle_split_is_partition_independent(spark, sf001):
    charts = spark.read.parquet(f"{sf001}/control_charts.parquet").dropDuplicates(["series_id"])
    a = collect_sorted(shuffle_split(charts, "series_id"), "series_id")
    b = collect_sorted(shuffle_split(charts.repartition(13, "label").orderBy(F.rand(3)), "series_id"),
                       "series_id")
    assert a == b
    other_seed = collect_sorted(shuffle_split(charts, "series_id", seed=7), "series_id")
    assert other_seed != a


def test_shuffle_split_sizes(spark):
    df = spark.range(0, 101).withColumnRenamed("id", "series_id")
    counts = {r.split: r.n for r in split_counts(shuffle_split(df, "series_id")).collect()}
    assert counts == {"train": 75, "validate": 15, "test": 11}
    few = {r.split: r.n for r in split_counts(shuffle_split(spark.range(0, 5).withColumnRenamed(
        "id", "series_id"), "series_id", sizes=(450, 90))).collect()}
    assert few == {"train": 5, "validate": 0, "test": 0}
    rows = shuffle_split(df, "series_id").collect()
    for split in ("train", "validate", "test"):
        nums = sorted(r.seq_no for r in rows if r.split == split)
        assert nums == list(range(len(nums)))


def test_minibatches_of_25(spark):
    df = spark.createDataFrame([(k * 3,) for k in range(25)], "seq_no long")
    sizes = {}
    for r in assign_minibatches(df, 10).collect():
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert sizes == {0: 10, 1: 10, 2: 5}


def test_corpus_ordinals_ignore_partitioning(spark):
    # Made-up corpus lines for the test: leading spaces, CRLF, blank lines, two files.
    lines = [("a", 0, "  1 2 3\r"), ("a", 1, "   "), ("a", 2, "4  5\t6"), ("a", 3, ""),
             ("a", 4, "7 8 9 \r"), ("b", 0, "1e1 2.5E-1 3"), ("b", 1, "\r"), ("b", 2, "5 6")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, raw string")
    want = [("a", 0, [1.0, 2.0, 3.0]), ("a", 1, [4.0, 5.0, 6.0]), ("a", 2, [7.0, 8.0, 9.0]),
            ("b", 0, [10.0, 0.25, 3.0]), ("b", 1, [5.0, 6.0])]
    for parts in (1, 3, 8):
        got = collect_sorted(read_series_text(df.repartition(parts)), "file_name", "line_ordinal")
        assert [tuple(r) for r in got] == want


def test_long_and_wide_are_inverses(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, None]), (2, []), (3, [5.5])], "series_id long, values array<double>")
    long = to_long(df)
    points = long.select(F.col("series_id"), F.col("t").cast("long").alias("point_id"),
                         F.timestamp_seconds("t").alias("ts"), "value")
    assert long.count() == 4
    back = {r.series_id: r["values"] for r in assemble_readings(points, length=1).collect()}
    assert back == {1: [1.0], 3: [5.5]}


def test_assembly_ignores_copies_and_arrival_order(spark):
    # Made-up readings: one long series, copies of some readings, ties on ts.
    rows = []
    for k in range(200):
        rows.append((k, 9, k // 2, float(k)))
    rows += [rows[3], rows[10], rows[10]]
    df = spark.createDataFrame(rows, "point_id long, series_id long, t long, value double") \
        .select("point_id", "series_id", F.timestamp_seconds("t").alias("ts"), "value")
    got = assemble_readings(df.repartition(5).orderBy(F.rand(1)), length=60).collect()
    assert len(got) == 1 and got[0]["values"] == [float(k) for k in range(60)]


def test_text_files_read_in_line_order(spark, scratch):
    from seriesflow.sources.corpus import read_text_lines

    # Made-up corpus files for the test: CRLF line ends, blank and space-only lines.
    Path(f"{scratch}/a.data").write_text("  1 2 3\r\n\r\n4 5 6\r\n   \r\n7 8 9\r\n", newline="")
    Path(f"{scratch}/b.data").write_text("10 20\n\n30 40\n", newline="")
    lines = read_text_lines(spark, f"{scratch}/*.data")
    got = collect_sorted(read_series_text(lines), "file_name", "line_ordinal")
    names = sorted({r[0] for r in got})
    assert [(names.index(f), k, v) for f, k, v in got] == [
        (0, 0, [1.0, 2.0, 3.0]), (0, 1, [4.0, 5.0, 6.0]), (0, 2, [7.0, 8.0, 9.0]),
        (1, 0, [10.0, 20.0]), (1, 1, [30.0, 40.0])]
