"""Find benchmark passages in documents by winnowing, with DataFrame functions only.

Words are hashed in groups of ``gram``.  Of the groups inside each run of ``window``
words the smallest hash is kept as a fingerprint.  A run of words keeps the same
smallest hash wherever it stands, so texts that share a run share a fingerprint.
Documents and benchmark items are joined on fingerprints, and every hit is extended
to the whole windows around it, which are compared word by word.

An item shorter than a window is one window of its own length.  Such lengths are
searched in the same way with the whole window as the group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Whatever isn't a digit, an ASCII letter or a character beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KEY = ["doc_id", "text_hash"]
TO_THE_END = 2**30


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), lambda w: w != "")


def _lowered(text: Column) -> Column:
    """Lower case for hashing, which is faster than ``words_of``.

    Words that are equal there are equal here too: a final sigma, whose form depends on
    what follows the word, counts as any other.
    """
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def count_words(text: Column) -> Column:
    """How many words ``words_of`` gives."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")).cast("long")


def _over_runs(table: DataFrame, column: str, width: int,
               combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each value of an array column by ``combine`` over the ``width`` values from it on.

    Doubles the covered width with every step.  Places near the end cover what there is.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        table = table.withColumn(column, F.zip_with(column, F.slice(column, step + 1, TO_THE_END), combine))
        covered += step
    return table


def group_hashes(table: DataFrame, gram: int) -> DataFrame:
    """Replace ``words`` by ``hashes``: a hash of the ``gram`` words from each place on."""
    single = table.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    return _over_runs(single, "hashes", gram, lambda a, b: F.xxhash64(a, b))


def winnow(table: DataFrame, window: int, gram: int) -> DataFrame:
    """``table`` with a row for each distinct fingerprint ``print`` in place of ``words``."""
    least = _over_runs(group_hashes(table, gram), "hashes", window - gram + 1, lambda a, b: F.least(a, b))
    whole = F.slice("hashes", 1, F.greatest(F.size("hashes") - (window - 1), F.lit(0)))
    return least.withColumn("print", F.explode(F.array_distinct(whole))).drop("hashes")


def _windows(table: DataFrame, window: int, starts: Column) -> DataFrame:
    """``table`` with a row for each window of ``words`` that begins at one of ``starts`` (from 0)."""
    whole = F.filter(starts, lambda s: (s >= 0) & (s + window <= F.size("words")))
    return (table.withColumn("start", F.explode(whole))
            .withColumn("window", F.array_join(F.slice("words", F.col("start") + 1, window), " ")).drop("words"))


def _find_windows(docs: DataFrame, items: DataFrame, window: int, gram: int) -> DataFrame:
    """``(doc_id, text_hash, start, width, items)`` for each place where a window of ``items`` stands."""
    lowered = F.split(_lowered(F.col("text")), SEPARATORS)
    prints = winnow(docs.select(*KEY, F.filter(lowered, lambda w: w != "").alias("words")), window, gram)
    sought = winnow(items.select(F.transform("words", _lowered).alias("words")), window, gram).distinct()
    hits = stored(prints.join(sought, "print").groupBy(*KEY).agg(F.collect_set("print").alias("prints")), "hits")
    known = (_windows(items, window, F.sequence(F.lit(0), F.size("words") - window))
             .groupBy("window").agg(F.collect_set("item_id").alias("items")))
    texts = docs.alias("d").join(hits.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
                                 & (F.col("d.text_hash") == F.col("h.text_hash"))).select(
        "d.doc_id", "d.text_hash", "prints", words_of(F.col("text")).alias("words")).distinct()
    places = group_hashes(texts.withColumn("kept", F.col("words")).withColumn(
        "words", F.transform("words", _lowered)), gram)
    around = F.array_distinct(F.flatten(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("hashes") - 1), lambda i: F.array_contains("prints", F.get("hashes", i))),
        lambda i: F.sequence(i - (window - gram), i))))
    near = places.select(*KEY, F.col("kept").alias("words"), around.alias("starts"))
    return (_windows(near, window, F.col("starts")).join(known, "window")
            .select(*KEY, "start", F.lit(window).alias("width"), "items"))


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))


def _hits(docs: DataFrame, benchmark: DataFrame, window: int, gram: int, item_col: str, item_text_col: str) -> DataFrame:
    """``(doc_id, text_hash, n_hit, items)`` for each document that repeats a benchmark window."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                             words_of(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    short = [r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect()]
    found = _find_windows(docs, items.where(F.size("words") >= window), window, gram)
    for width in sorted(short):
        found = found.unionByName(_find_windows(docs, items.where(F.size("words") == width), width, width))
    found = stored(found, "passages")
    hit = (found.select(*KEY, F.explode(F.sequence("start", F.col("start") + F.col("width") - 1)).alias("place"))
           .distinct().groupBy(*KEY).agg(F.count("*").alias("n_hit")))
    named = (found.groupBy(*KEY).agg(F.collect_set("items").alias("items"))
             .select(*KEY, F.sort_array(F.array_distinct(F.flatten("items"))).alias("items")))
    return hit.alias("a").join(named.alias("b"), _same("a", "b")).select("a.doc_id", "a.text_hash", "n_hit", "items")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4,
                  id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` per document: words inside benchmark windows, and whose they are.

    ``items`` is a sorted array of item ids as text.  Null and empty texts have no
    words and hit nothing; items without words are left out.  A null item id marks
    words as hit but isn't listed.  Repeated rows come back as often as they came in.
    An empty benchmark hits nothing.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    hits = _hits(docs, benchmark, window, gram, item_col, item_text_col)
    counted = docs.select(*KEY, count_words(F.col("text")).alias("n_words"))
    return counted.alias("d").join(hits.alias("r"), _same("d", "r"), "left").select(
        "d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4,
                      id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without those that repeat a window of a benchmark item."""
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    hits = stored(_hits(keyed, benchmark, window, gram, item_col, item_text_col).select(*KEY), "contaminated")
    return docs.join(hits, docs[id_col].eqNullSafe(hits.doc_id) & (F.xxhash64(docs[text_col]) == hits.text_hash),
                     "left_anti")
