"""How far the model's inputs of other years lie from those of the year it learned from.

Numbers are compared by the greatest difference between the two years'
cumulative shares (Kolmogorov-Smirnov), categories by half the sum of the
differences between their shares. Both run from 0, the same distribution, to 1,
nothing in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolrisk.functions.columns import nan_to_null
from schoolrisk.schemas import CATEGORICALS, FEATURES

#: Numbers are compared to this many decimals.
DECIMALS = 6


def value_counts(by_year: DataFrame) -> DataFrame:
    """Rows per year, input and value; ``number`` or ``text`` holds the value, neither a missing one."""
    entries = [F.struct(F.lit(c).alias("input_name"), (F.round(nan_to_null(c), DECIMALS) + 0.0).alias("number"),
                        F.lit(None).cast("string").alias("text")) for c in FEATURES]
    entries += [F.struct(F.lit(c).alias("input_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text"))
                for c in CATEGORICALS]
    folded = by_year.groupBy("ano", *FEATURES, *CATEGORICALS).agg(F.count(F.lit(1)).alias("rows"))
    return (folded.select("ano", "rows", F.explode(F.array(*entries)).alias("entry")).select("ano", "rows", "entry.*")
            .groupBy("ano", "input_name", "number", "text").agg(F.sum("rows").alias("rows")))


def input_drift(by_year: DataFrame, training_year: int) -> DataFrame:
    """Per other year and model input: the year's rows and the distance, null if a year has no value.

    All rows are reduced to counts per distinct value first. The training
    year's counts are then copied to every other year and both are compared
    value by value.
    """
    others = [r["ano"] for r in by_year.where(F.col("ano") != training_year).select("ano").distinct().collect()]
    learned = F.col("ano") == training_year
    years = F.when(learned, F.array(*map(F.lit, others)).cast("array<int>")).otherwise(F.array("ano"))
    paired = (value_counts(by_year).select(F.explode(years).alias("ano"), "input_name", "number", "text",
                                           F.when(learned, 0).otherwise(F.col("rows")).alias("here"),
                                           F.when(learned, F.col("rows")).otherwise(0).alias("there"))
              .groupBy("ano", "input_name", "number", "text").agg(F.sum("here").alias("here"), F.sum("there").alias("there")))
    numeric = F.col("input_name").isin(FEATURES)
    compared = ~numeric | F.col("number").isNotNull()
    whole = Window.partitionBy("ano", "input_name")
    so_far = whole.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(rows: str, window) -> F.Column:
        counted = F.when(compared, F.col(rows)).otherwise(0)
        return F.try_divide(F.sum(counted).over(window).cast("double"), F.sum(counted).over(whole).cast("double"))

    def own_share(rows: str) -> F.Column:
        return F.try_divide(F.col(rows).cast("double"), F.sum(rows).over(whole).cast("double"))

    gaps = paired.select("ano", "input_name", "here", F.abs(share("here", so_far) - share("there", so_far)).alias("step"),
                         F.abs(own_share("here") - own_share("there")).alias("gap"))
    return gaps.groupBy("ano", "input_name").agg(
        F.sum("here").alias("n_rows"), F.when(numeric, F.max("step")).otherwise(F.sum("gap") / 2).alias("distance"))
