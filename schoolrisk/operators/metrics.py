"""Classification metrics over any table with label and prediction columns.

All counts come from one aggregate (the four confusion cells), so every
report is a single pass however large the scored table is.  A zero
denominator gives 0 for precision, recall and F1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolrisk.functions.columns import with_risk_labels


def stand_in_scores(prepared: DataFrame) -> DataFrame:
    """Rule-based scores used to exercise the metrics without a model:
    probability ideb / 10 and class 1 when ideb exceeds 5."""
    return (prepared.withColumn("probability", F.col("ideb") / F.lit(10.0))
                    .withColumn("prediction",
                                F.when(F.col("ideb") > 5, F.lit(1)).otherwise(F.lit(0)).cast("int")))


def _cells(label: str, pred: str) -> list[Column]:
    a, p = F.col(label), F.col(pred)
    return [F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 0) & (p == 1)).alias("fp"),
            F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 1) & (p == 1)).alias("tp"),
            F.count(F.lit(1)).alias("n")]


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2 * p * r, p + r)


def confusion_counts(df: DataFrame, label: str = "alta_evasao", pred: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp and n."""
    return df.agg(*_cells(label, pred))


def confusion_matrix(df: DataFrame, label: str = "alta_evasao", pred: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted, n), empty cells included."""
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n"))
             for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]]
    return confusion_counts(df, label, pred).select(F.inline(F.array(*cells)))


def binary_metrics(df: DataFrame, label: str = "alta_evasao", pred: str = "prediction") -> DataFrame:
    """Precision, recall and F1 of class 1."""
    c = confusion_counts(df, label, pred)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (c.select(precision.alias("precision"), recall.alias("recall"))
             .withColumn("f1", _f1(F.col("precision"), F.col("recall"))))


def accuracy(df: DataFrame, label: str = "alta_evasao", pred: str = "prediction") -> DataFrame:
    """Rows, correct rows and their share (null on an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col(label) == F.col(pred)).alias("correct")) \
             .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                                  F.when(F.col("n") > 0, F.col("n")).cast("double")))


def classification_report(df: DataFrame, label: str = "alta_evasao",
                          pred: str = "prediction") -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    c = confusion_counts(df, label, pred)
    tn, fp, fn, tp, n = (F.col(x) for x in ("tn", "fp", "fn", "tp", "n"))
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    f0, f1 = _f1(p0, r0), _f1(p1, r1)

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(F.lit(name).alias("name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    def weighted(a, b):
        return F.try_divide(a * s0 + b * s1, n.cast("double"))

    rows = [row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
            row("accuracy", F.lit(None), F.lit(None), F.try_divide((tn + tp).cast("double"),
                                                                   n.cast("double")), n),
            row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
            row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n)]
    return c.select(F.inline(F.array(*rows)))


def probability_summary(df: DataFrame, prob: str = "probability") -> DataFrame:
    """Minimum, maximum, mean and exact median of a probability column."""
    return df.agg(F.min(prob).alias("prob_min"), F.max(prob).alias("prob_max"),
                  F.avg(prob).alias("prob_mean"), F.median(prob).alias("prob_median"))


def risk_bands(scored: DataFrame) -> DataFrame:
    """Status, gauge band and alert for each scored row."""
    return with_risk_labels(scored).select("id_escola", "probability", "prediction", "percent",
                                           "status", "band", "alert")
