"""Turn labelled series into a train / validate / test dataset.

The split is a seeded shuffle with exact sizes: rows are ordered by
``md5(seed:key)`` and cut after ``floor(0.75 n)`` and ``floor(0.15 n)`` rows
(or after absolute counts).  The order depends only on the seed and the key,
so the assignment is the same under any partitioning, and it is numbered with
:func:`exact_ordinal` over 65,536 hash-prefix buckets instead of one global
window.  Counts by split or class use one conditional aggregation (partial
aggregates on every task, one small final merge) and always list every split
and class, zeros included.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.numbers import all_present
from seriesflow.operators.numbering import exact_ordinal, hash_prefix_bucket, range_bucket
from seriesflow.sources.numbered import LEFTOVER_FROM, SPLITS


def valid_charts(charts: DataFrame, length: int = 60, classes: int = 6,
                 key: str = "series_id") -> DataFrame:
    """Labelled charts with a class in 0..classes-1 and exactly ``length`` non-null values.

    Rows repeated with the same key are copies and count once.
    """
    return (charts.where(F.col("label").between(0, classes - 1)
                         & (F.size("values") == length) & all_present(F.col("values")))
            .dropDuplicates([key]))


def shuffle_key(seed: int, key_cols: list[str]):
    """Hex md5 of ``seed:key1:key2...``: a pseudo-random order that depends on nothing else."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in key_cols]
    return F.md5(F.concat_ws(":", *parts))


def split_bounds(n: str, sizes: tuple):
    """Column expressions for the train and validate sizes of ``n`` rows.

    Fractions are applied as exact integer arithmetic (``n * 3 div 4`` for
    0.75), so a size never shifts by one through floating-point rounding.
    """
    first, second = sizes
    if all(isinstance(s, int) and not isinstance(s, bool) for s in sizes):
        train = F.least(F.col(n), F.lit(first).cast("bigint"))
        return train, F.least(F.col(n) - train, F.lit(second).cast("bigint"))
    a, b = Fraction(str(first)), Fraction(str(second))
    if a < 0 or b < 0 or a + b > 1:
        raise ValueError("fractions must be non-negative and sum to at most 1")
    return (F.expr(f"({n} * {a.numerator}) div {a.denominator}"),
            F.expr(f"({n} * {b.numerator}) div {b.denominator}"))


def shuffle_split(df: DataFrame, key_cols: list[str] | str = "series_id", seed: int = 12345,
                  sizes: tuple = (0.75, 0.15)) -> DataFrame:
    """Add ``split`` and ``seq_no`` (0.. within each split) by a seeded exact shuffle.

    ``sizes`` are fractions of all rows (train, validate; test takes the rest)
    or absolute counts, of which train fills first.
    """
    key_cols = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    keyed = df.withColumn("_h", shuffle_key(seed, key_cols))
    ranked = exact_ordinal(keyed, order=["_h", *key_cols], bucket=hash_prefix_bucket(F.col("_h")),
                           name="_ord", total="_n")
    train, validate = split_bounds("_n", sizes)
    ord_ = F.col("_ord")
    split = (F.when(ord_ < train, "train").when(ord_ < train + validate, "validate")
             .otherwise("test"))
    seq_no = (F.when(ord_ < train, ord_).when(ord_ < train + validate, ord_ - train)
              .otherwise(ord_ - train - validate))
    return (ranked.withColumn("split", split).withColumn("seq_no", seq_no.cast("bigint"))
            .drop("_h", "_ord", "_n"))


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair feature and label files on (split, seq_no); both must be readable.

    Other feature columns (such as ``modified_at``) are kept after the four
    pair columns.
    """
    extra = [c for c in features.columns if c not in ("split", "seq_no", "values", "label")]
    return (features.where(F.col("values").isNotNull())
            .join(labels.where(F.col("label").isNotNull()).select("split", "seq_no", "label"),
                  ["split", "seq_no"])
            .select("split", "seq_no", "values", "label", *extra))


def select_split(pairs: DataFrame, split: str, lo: int, hi: int) -> DataFrame:
    """One split and an inclusive range of file numbers, as a training reader takes it."""
    return pairs.where((F.col("split") == split) & F.col("seq_no").between(lo, hi))


def usable_pairs(features: DataFrame, labels: DataFrame, length: int = 60,
                 max_seq_no: int = LEFTOVER_FROM - 1) -> DataFrame:
    """Pairs fit for training: current file numbers and exactly ``length`` values."""
    return (attach_labels(features, labels)
            .where((F.col("seq_no") <= max_seq_no) & (F.size("values") == length)))


def assign_minibatches(df: DataFrame, size: int = 10, order: str = "seq_no",
                       group: list[str] | None = None) -> DataFrame:
    """Add ``batch_no = r div size`` and ``pos = r mod size``, r the rank by ``order``."""
    ranked = exact_ordinal(df, order=[order], bucket=range_bucket(F.col(order), 20),
                           group=group, name="_r")
    return (ranked.withColumn("batch_no", F.floor(F.col("_r") / size).cast("bigint"))
            .withColumn("pos", F.pmod(F.col("_r"), F.lit(size)).cast("int"))
            .drop("_r"))


def stacked_counts(df: DataFrame, cells: list[tuple], conditions: list, names: tuple[str, ...],
                   types: tuple[str, ...]) -> DataFrame:
    """One conditional count per cell, returned as one row per cell."""
    aggs = [F.count_if(c).alias(f"_c{i}") for i, c in enumerate(conditions)]
    row = df.agg(*aggs)
    args = []
    for i, cell in enumerate(cells):
        for value, kind in zip(cell, types):
            args.append(f"CAST({value!r} AS {kind})" if kind != "string" else f"'{value}'")
        args.append(f"_c{i}")
    cols = ", ".join([*names, "n"])
    return row.select(F.expr(f"stack({len(cells)}, {', '.join(args)}) AS ({cols})"))


def split_counts(df: DataFrame, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Series per split, every split listed (0 when empty)."""
    cells = [(s,) for s in splits]
    return stacked_counts(df, cells, [F.col("split") == s for s in splits], ("split",), ("string",))


def split_label_counts(df: DataFrame, classes: int = 6, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Series per split and class, all splits x classes listed."""
    cells = [(s, k) for s in splits for k in range(classes)]
    conds = [(F.col("split") == s) & (F.col("label") == k) for s, k in cells]
    return stacked_counts(df, cells, conds, ("split", "label"), ("string", "int"))


def align_end_targets(df: DataFrame, classes: int = 6, key: str = "series_id") -> DataFrame:
    """One row per step: value, mask = 1 at the last step, one-hot target where masked."""
    steps = df.select(key, "label", F.size("values").alias("_len"),
                      F.posexplode("values").alias("t", "value"))
    mask = (F.col("t") == F.col("_len") - 1).cast("int")
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(classes - 1)),
                          lambda k: (k == F.col("label")).cast("int"))
    zeros = F.array_repeat(F.lit(0), classes)
    return steps.select(key, "t", "value",
                        F.when(mask == 1, one_hot).otherwise(zeros).alias("target"),
                        mask.alias("mask"))


def stale_duplicates(features: DataFrame) -> DataFrame:
    """Files whose numbers equal another file's in the same split.

    Groups are found with one aggregation keyed by (split, values); the
    partial aggregates keep a group shared by many files cheap.
    """
    readable = features.where(F.col("values").isNotNull())
    groups = (readable.groupBy("split", "values")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("seq_no").alias("first_seq_no"))
              .where(F.col("copies") > 1))
    return (readable.join(groups, ["split", "values"])
            .select("split", "seq_no", "first_seq_no", "copies", "modified_at"))


def unpaired_files(features: DataFrame, labels: DataFrame, length: int = 60,
                   leftover_from: int = LEFTOVER_FROM) -> DataFrame:
    """(split, seq_no, reason) for every numbered series that cannot be trained on."""
    f = features.select("split", "seq_no", "values", F.lit(True).alias("_has_features"))
    lab = labels.select("split", "seq_no", "label", F.lit(True).alias("_has_label"))
    both = f.join(lab, ["split", "seq_no"], "full")
    reason = (F.when(F.col("_has_features").isNull(), "no_features")
              .when(F.col("_has_label").isNull(), "no_label")
              .when(F.col("values").isNull() | (F.size("values") != length), "bad_features")
              .when(F.col("label").isNull(), "bad_label")
              .when(F.col("seq_no") >= leftover_from, "leftover"))
    return both.select("split", "seq_no", reason.alias("reason")).where(F.col("reason").isNotNull())
