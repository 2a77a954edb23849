"""The chart classifier as data: load, save, score and register as SQL.

A model is a small table ``(name, shape, weights)`` with the rows ``W``, ``U``,
``b``, ``V``, ``d`` (network weights, row-major), ``mean`` and ``std`` (the
standardizer), ``length`` (the series length it reads) and, when saved by this
package, ``classes`` with the class names in the ``names`` column.  Weights,
statistics, length and names travel together so they cannot drift apart.

Scoring standardizes with native expressions and runs the network in an
iterator pandas UDF: the weights are broadcast once, unpacked once per task,
and each Arrow batch is a handful of matrix products per time step.  Scoring
is a narrow transformation: no shuffle, so it works unchanged on streams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.functions import lstm
from seriesflow.functions.numbers import col_of

MODEL_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("shape", T.ArrayType(T.IntegerType()), False),
    T.StructField("weights", T.ArrayType(T.DoubleType()), False),
    T.StructField("names", T.ArrayType(T.StringType()), True),
])
# The rows that a model table may have; others are not read.
MODEL_ROWS = ("W", "U", "b", "V", "d", "mean", "std", "length", "classes")
# Class names in label order, as the original scorer spells them.
DEFAULT_CLASS_NAMES = ("Normal", "Cyclic", "Increasing Trend", "Decreasing Trend",
                       "Upward Shift", "Downward Shift")


@dataclass
class ChartModel:
    params: dict[str, np.ndarray]
    mean: float
    std: float
    length: int = 60
    class_names: tuple[str, ...] = DEFAULT_CLASS_NAMES
    extra: dict = field(default_factory=dict)

    @property
    def hidden(self) -> int:
        return int(self.params["U"].shape[0])

    @property
    def classes(self) -> int:
        return int(self.params["V"].shape[1])


def read_names(class_names: DataFrame) -> tuple[str, ...]:
    """Class names in label order from a ``(label, class_name)`` table."""
    rows = class_names.select("label", "class_name").collect()
    named = sorted((int(r.label), r.class_name) for r in rows)
    if [k for k, _ in named] != list(range(len(named))):
        raise ValueError("class labels must run 0..k-1 without gaps")
    return tuple(n for _, n in named)


def load_model(params: DataFrame, class_names: DataFrame | None = None) -> ChartModel:
    """Build a :class:`ChartModel` from a model table (collected: it is tiny)."""
    rows = params.where(F.col("name").isin(*MODEL_ROWS)).collect()
    by_name = {r["name"]: r for r in rows}
    missing = {"W", "U", "b", "V", "d", "mean", "std"} - set(by_name)
    if missing:
        raise ValueError(f"model table lacks {sorted(missing)}")
    arrays = {n: np.asarray(by_name[n]["weights"], dtype=np.float64).reshape(list(by_name[n]["shape"]))
              for n in lstm.PARAM_NAMES}
    arrays["b"] = arrays["b"].reshape(-1)
    arrays["d"] = arrays["d"].reshape(-1)
    names: tuple[str, ...] | None = None
    if class_names is not None:
        names = read_names(class_names)
    elif "classes" in by_name and "names" in params.columns and by_name["classes"]["names"]:
        names = tuple(by_name["classes"]["names"])
    length = int(by_name["length"]["weights"][0]) if "length" in by_name else 60
    model = ChartModel(params=arrays, mean=float(by_name["mean"]["weights"][0]),
                       std=float(by_name["std"]["weights"][0]), length=length,
                       class_names=names or DEFAULT_CLASS_NAMES[:arrays["V"].shape[1]])
    if len(model.class_names) != model.classes:
        raise ValueError("class names do not match the model's outputs")
    return model


def model_rows(model: ChartModel) -> list[tuple]:
    rows = []
    for name in lstm.PARAM_NAMES:
        a = np.asarray(model.params[name], dtype=np.float64)
        rows.append((name, [int(s) for s in a.shape], [float(x) for x in a.ravel()], None))
    rows.append(("mean", [1], [float(model.mean)], None))
    rows.append(("std", [1], [float(model.std)], None))
    rows.append(("length", [1], [float(model.length)], None))
    rows.append(("classes", [len(model.class_names)], [float(k) for k in range(len(model.class_names))],
                 list(model.class_names)))
    return rows


def model_frame(spark: SparkSession, model: ChartModel) -> DataFrame:
    return spark.createDataFrame(model_rows(model), MODEL_SCHEMA)


def save_model(spark: SparkSession, model: ChartModel, path: str, mode: str = "errorifexists") -> None:
    """Write the model as one small Parquet table."""
    model_frame(spark, model).coalesce(1).write.mode(mode).parquet(path)


def read_model(spark: SparkSession, path: str) -> ChartModel:
    return load_model(spark.read.parquet(path))


def probabilities_udf(spark: SparkSession, model: ChartModel):
    """A pandas UDF: standardized ``array<double>`` -> class probabilities.

    Rows whose array is null, of the wrong length or holds a null give null.
    """
    shipped = spark.sparkContext.broadcast(
        {"params": {k: np.asarray(v) for k, v in model.params.items()}, "length": model.length})

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def chart_probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        state = shipped.value
        params, length = state["params"], state["length"]
        for series in batches:
            out = np.empty(len(series), dtype=object)
            out[:] = None
            ok = np.fromiter(((v is not None and len(v) == length) for v in series.values),
                             dtype=bool, count=len(series))
            if ok.any():
                x = np.stack([np.asarray(v, dtype=np.float64) for v in series.values[ok]])
                good = ~np.isnan(x).any(axis=1)
                probs = lstm.forward(params, np.where(np.isnan(x), 0.0, x))
                idx = np.flatnonzero(ok)
                for j, row in enumerate(probs):
                    if good[j]:
                        out[idx[j]] = row
            yield pd.Series(out)

    # Otherwise a filter on the result would run the network a second time.
    return chart_probabilities.asNondeterministic()


def classes_by_step(df: DataFrame, model: ChartModel, name: str = "classes") -> DataFrame:
    """Add the class predicted after every step of ``values``, as an array; series must have ``model.length`` numbers."""
    shipped = df.sparkSession.sparkContext.broadcast({k: np.asarray(v) for k, v in model.params.items()})

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def step_classes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            found = lstm.class_after_each_step(shipped.value, np.stack(series.to_numpy())) if len(series) else []
            yield pd.Series([row.astype(np.int32) for row in found], dtype=object)

    return df.withColumn(name, step_classes(standardized("values", model.mean, model.std)))


def standardized(values: Column | str, mean: float, std: float) -> Column:
    """``(x - mean) / std`` for every element; nulls stay null."""
    return F.transform(col_of(values), lambda x: (x - F.lit(float(mean))) / F.lit(float(std)))


def arg_max(probs: Column | str) -> Column:
    """0-based index of the largest element, the lowest index on ties."""
    p = col_of(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def class_name_of(prediction: Column | str, names: tuple[str, ...]) -> Column:
    lookup = F.array(*[F.lit(n) for n in names])
    # The explicit null branch keeps the result nullable: element_at over a
    # literal array is otherwise taken as never null.
    return F.when(col_of(prediction).isNotNull(), F.element_at(lookup, col_of(prediction) + 1))


def predict(df: DataFrame, model: ChartModel, values: str = "values",
            already_standardized: bool = False) -> DataFrame:
    """Add ``probs``, ``prediction`` and ``class_name`` to every row.

    Rows whose series cannot be scored (null, wrong length, null elements)
    get nulls.  Narrow: no shuffle; safe on streaming DataFrames.
    """
    spark = df.sparkSession
    udf = probabilities_udf(spark, model)
    x = F.col(values) if already_standardized else standardized(values, model.mean, model.std)
    scored = df.withColumn("probs", udf(x))
    return (scored
            .withColumn("prediction", arg_max("probs"))
            .withColumn("class_name", class_name_of("prediction", model.class_names)))


def sql_double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def register_classifier(spark: SparkSession, name: str, model: ChartModel,
                        on_invalid: str = "fail") -> str:
    """Register SQL ``name(payload STRING) -> STRING``: payload text to class name.

    Decoding and standardizing stay native SQL expressions; only the network
    runs in Python, through a pandas UDF registered as ``{name}_probs``.  With
    ``on_invalid='null'`` invalid payloads give null; with ``'fail'`` the query
    stops.  Returns the function name.
    """
    from seriesflow.operators.decode import sql_decoded

    if not name.isidentifier():
        raise ValueError("function name must be a plain identifier")
    spark.udf.register(f"{name}_probs", probabilities_udf(spark, model))
    names = ", ".join("'" + n.replace("'", "\\'") + "'" for n in model.class_names)
    decoded = sql_decoded("payload", model.length, on_invalid)
    mean, std = sql_double(model.mean), sql_double(model.std)
    probs = f"{name}_probs(transform({decoded}, x -> (x - {mean}) / {std}))"
    # transform over a one-element array binds the probabilities to p, so the
    # network runs once per row while p is read twice.
    body = (f"element_at(transform(array({probs}), "
            f"p -> CASE WHEN p IS NOT NULL THEN element_at(array({names}), "
            f"CAST(array_position(p, array_max(p)) AS INT)) END), 1)")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(payload STRING) RETURNS STRING "
              f"RETURN {body}")
    return name
