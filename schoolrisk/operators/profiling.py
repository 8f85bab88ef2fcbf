"""Profiling of the prepared table and of the raw exports.

Statistics for several columns are computed in one aggregate and unpivoted
with ``inline``, so each report is a single pass over its input.  Exact
quantiles use Spark's ``percentile``, which keeps one counter per distinct
value (small for these columns: an index with one decimal, a socioeconomic
level with two, a rate per region); the ``approx_`` variants use
``percentile_approx`` sketches whose size does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolrisk.schemas import FEATURES, LABEL

QUARTILES = [0.25, 0.5, 0.75]
APPROX_ACCURACY = 10_000


def _describe_struct(c: str, approx: bool) -> F.Column:
    col = F.col(c).cast("double")
    if approx:
        q = F.percentile_approx(col, QUARTILES, APPROX_ACCURACY)
    else:
        q = F.percentile(col, F.array(*[F.lit(p) for p in QUARTILES]))
    return F.struct(F.lit(c).alias("column_name"),
                    F.count(col).alias("count"),
                    F.avg(col).alias("mean"),
                    F.stddev_samp(col).alias("std"),
                    F.min(col).alias("min"),
                    q[0].cast("double").alias("p25"),
                    q[1].cast("double").alias("p50"),
                    q[2].cast("double").alias("p75"),
                    F.max(col).alias("max"))


def describe_numeric(df: DataFrame, columns: list[str] | None = None,
                     approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column."""
    cols = columns or FEATURES
    return df.agg(F.array(*[_describe_struct(c, approx) for c in cols]).alias("s")) \
             .select(F.inline("s"))


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value, most frequent first, with percent of labelled rows."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    order = Window.orderBy(F.desc("n"), F.asc(label))
    return counts.select(F.row_number().over(order).cast("int").alias("posicao"),
                         F.col(label).cast("int").alias(label), "n",
                         (F.col("n") / total * F.lit(100.0)).alias("percent"))


def label_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value and the number of distinct label values."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return (counts.select(F.col(label).cast("int").alias(label), "n",
                          F.count(F.lit(1)).over(Window.partitionBy()).alias("n_distinct"))
                  .orderBy(F.desc("n"), F.asc(label)))


def distinct_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    cols = columns or df.columns
    cells = [F.struct(F.lit(c).alias("column_name"), F.count_distinct(F.col(c)).alias("n_distinct"))
             for c in cols]
    return df.agg(F.array(*cells).alias("s")).select(F.inline("s"))


def _missing(df: DataFrame, c: str) -> F.Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.count_if(F.col(c).isNull() | F.isnan(F.col(c)))
    return F.count_if(F.col(c).isNull())


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, missing, percent) for columns with a missing value.

    Null counts as missing everywhere, NaN too in floating columns.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), _missing(df, c).alias("missing"))
             for c in df.columns]
    return (df.agg(F.count(F.lit(1)).alias("n"), F.array(*cells).alias("s"))
              .select("n", F.inline("s"))
              .where(F.col("missing") > 0)
              .select(F.lit(table_name).alias("table_name"), "column_name", "missing",
                      (F.col("missing") / F.col("n") * F.lit(100.0)).alias("percent")))


def missing_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``missing_counts`` over several tables, stacked."""
    parts = [missing_counts(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: type name and non-null count, plus the table's shape."""
    cells = [F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"),
                      F.count(F.col(name)).alias("non_null"))
             for name, dtype in df.dtypes]
    return (df.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*cells).alias("s"))
              .select(F.inline("s"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by all columns ascending (nulls first).

    ``orderBy(...).limit(n)`` runs as a top-k: each task keeps ``n`` rows.
    """
    cols = order_by or df.columns
    ordering = [F.col(c).asc_nulls_first() for c in cols]
    top = df.orderBy(*ordering).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("posicao"),
                      *df.columns)


def data_quality_report(df: DataFrame, features: list[str] | None = None,
                        label: str = LABEL, label_values: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Long-form profile: shape, missing values, label balance, descriptive stats.

    Everything comes from one aggregate; cells that do not apply (a column
    without nulls, an absent label value) are dropped from the result array
    before it is unpivoted.
    """
    feats = features or FEATURES

    def cell(section: str, item: str, statistic: str, value) -> F.Column:
        return F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"),
                        F.lit(statistic).alias("statistic"), value.cast("double").alias("value"))

    n = F.count(F.lit(1))
    cells = [cell("shape", "table", "n_rows", n),
             cell("shape", "table", "n_cols", F.lit(len(df.columns)))]
    for c in df.columns:
        missing = F.count_if(F.col(c).isNull())
        cells += [F.when(missing > 0, cell("missing", c, "missing", missing)),
                  F.when(missing > 0, cell("missing", c, "percent", missing / n * 100.0))]
    for v in label_values:
        count_v = F.count_if(F.col(label) == v)
        cells.append(F.when(count_v > 0, cell("label", str(v), "n", count_v)))
    cells.append(cell("label", "all", "percent_at_risk",
                      F.count_if(F.col(label) == 1) / F.when(n > 0, n) * 100.0))
    for f in feats:
        col = F.col(f).cast("double")
        q = F.percentile(col, F.array(*[F.lit(p) for p in QUARTILES]))
        cells += [cell("describe", f, "count", F.count(col)),
                  cell("describe", f, "mean", F.avg(col)),
                  cell("describe", f, "std", F.stddev_samp(col)),
                  cell("describe", f, "min", F.min(col)),
                  cell("describe", f, "p25", q[0]),
                  cell("describe", f, "p50", q[1]),
                  cell("describe", f, "p75", q[2]),
                  cell("describe", f, "max", F.max(col))]
    present = F.filter(F.array(*cells), lambda x: x.isNotNull())
    return df.agg(present.alias("s")).select(F.inline("s"))
