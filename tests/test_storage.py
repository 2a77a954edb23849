"""Paths of shared storage, and numbered files written through them."""

import pytest

from seriesflow.sources.numbered import read_numbered_tree, write_numbered_files
from seriesflow.sources.storage import arrow_uri, qualified


def test_paths_follow_the_default_file_system(spark, scratch):
    assert qualified(spark, scratch) == f"file:{scratch}"
    assert arrow_uri(f"file:{scratch}") == f"file://{scratch}"
    assert arrow_uri("file:///data/x") == "file:///data/x"
    assert arrow_uri("hdfs://name:8020/a") == "hdfs://name:8020/a"
    assert arrow_uri("s3a://bucket/key") == "s3://bucket/key"
    with pytest.raises(ValueError, match="ftp"):
        arrow_uri("ftp://host/a")
    with pytest.raises(ValueError):
        arrow_uri("/no/scheme")


def test_numbered_files_go_to_a_qualified_fresh_folder(spark, scratch):
    row = spark.createDataFrame([("train", 0, 1, [1.5])], "split string, seq_no long, label int, values array<double>")
    root = f"file:{scratch}/charts"
    assert write_numbered_files(row, root) == 2
    with pytest.raises(FileExistsError):
        write_numbered_files(row, root)
    features, labels = read_numbered_tree(spark, root)
    assert [(r.seq_no, list(r["values"])) for r in features.collect()] == [(0, [1.5])]
    assert [r.seq_no for r in labels.collect()] == [0]
