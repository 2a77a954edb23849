"""Bounded samples of tables larger than the bound."""

from seriesflow.llm.common import bounded_sample, unused_name


def test_samples_have_about_the_size_asked_for(spark):
    table = spark.range(3_000_000).selectExpr("CAST(id AS STRING) AS text", "id % 2 AS label")
    few = bounded_sample(table, 40, "text").collect()
    assert 15 <= len(few) <= 80
    assert sorted(few) == sorted(bounded_sample(table.repartition(3), 40, "text").collect())


def test_a_common_text_counts_once(spark):
    table = spark.range(1_000_000).selectExpr("CASE WHEN id < 900000 THEN 'common' ELSE CAST(id % 3 AS STRING) END AS text")
    assert sorted(r.text for r in bounded_sample(table, 100, "text").collect()) == ["0", "1", "2", "common"]
    assert bounded_sample(table.limit(0), 100, "text").count() == 0


def test_hashes_may_be_counted_instead_of_texts(spark):
    table = spark.range(2_000).selectExpr("CAST(id % 1000 AS STRING) AS text", "xxhash64(CAST(id % 1000 AS STRING)) AS hash")
    found = [r.text for r in bounded_sample(table.select("text"), 100, "text", table.select("hash")).collect()]
    assert 60 <= len(found) == len(set(found)) <= 150


def test_unused_names(spark):
    assert unused_name(spark.createDataFrame([(1, 2)], "_Score int, _score_ int"), "_score") == "_score__"
