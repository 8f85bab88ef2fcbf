"""How well the risk model predicts a year that it has not seen.

The model learns from all earlier years, indicator levels included, and scores
the test year. Next to it stands the plainest rival: the label most frequent
among training rows of the same state and network. Both sides of the label rest
on the regional rate, so a good result says more about the task than about
schools; the comparison shows what the trees add to a lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.operators.joins import broadcast_if_small
from schoolrisk.plans.model import MODEL_VERSION, distinct_inputs, fit, score
from schoolrisk.plans.preparation import by_year_entry, by_year_table
from schoolrisk.plans.store import commit, new_run_path, read_marker
from schoolrisk.schemas import LABEL
from schoolrisk.session import workspace

TEST_YEAR = 2021
RESULT = ("sigla_uf string, n_rows bigint, at_risk bigint, predicted bigint, hits bigint, correct bigint, "
          "baseline_correct bigint, precision double, recall double")


def training_rows(by_year: DataFrame, test_year: int) -> DataFrame:
    """Rows of earlier years; years without any rate have no labels to learn from and are left out."""
    earlier = by_year.where(F.col("ano") < test_year)
    rated = [r["ano"] for r in earlier.groupBy("ano").agg(F.count("taxa_evasao_historica").alias("n")).where("n > 0").collect()]
    return earlier.where(F.col("ano").isin(rated))


def usual_labels(train: DataFrame) -> DataFrame:
    """Most frequent label per state and network, null on a tie."""
    ones, rows = F.count_if(F.col(LABEL) == 1), F.count(F.lit(1))
    return train.groupBy(F.col("sigla_uf").alias("_uf"), F.col("rede").alias("_rede")).agg(
        F.when(2 * ones > rows, 1).when(2 * ones < rows, 0).alias("usual"))


def backtest(by_year: DataFrame, test_year: int = TEST_YEAR, **overrides) -> DataFrame:
    """Per state of the test year: rows, risks, predictions and hits of the model and of the lookup."""
    train = training_rows(by_year, test_year)
    model = fit(train, **overrides)
    scored = score(model, distinct_inputs(by_year.where(F.col("ano") == test_year), LABEL))
    same = F.col("sigla_uf").eqNullSafe(F.col("_uf")) & F.col("rede").eqNullSafe(F.col("_rede"))
    compared = scored.join(broadcast_if_small(usual_labels(train)), same, "left")
    label, predicted = F.col(LABEL), F.col("prediction")

    def rows(condition: Column | bool) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("weight"))), F.lit(0.0)).cast("bigint")

    counts = compared.groupBy("sigla_uf").agg(
        F.sum("weight").cast("bigint").alias("n_rows"), rows(label == 1).alias("at_risk"), rows(predicted == 1).alias("predicted"),
        rows((label == 1) & (predicted == 1)).alias("hits"), rows(label == predicted).alias("correct"),
        rows(label == F.col("usual")).alias("baseline_correct"))

    def share(whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col(whole).cast("double")), F.lit(0.0))

    return counts.withColumn("precision", share("predicted")).withColumn("recall", share("at_risk"))


def backtest_risk_model(spark: SparkSession, base_dir: str, test_year: int = TEST_YEAR) -> DataFrame:
    """The backtest of the exports under ``base_dir``, run once for each version of them."""
    key = f"{by_year_entry(spark, base_dir)['path']}|{test_year}|{MODEL_VERSION}"
    folder = f"{workspace(spark)}/backtests/{hashlib.sha256(key.encode()).hexdigest()[:16]}"
    marker = read_marker(spark, folder)
    if marker is None:
        run = new_run_path(folder)
        backtest(by_year_table(spark, base_dir), test_year).coalesce(1).write.parquet(run)
        marker = commit(spark, folder, run)
    return spark.read.schema(RESULT).parquet(marker["path"])
