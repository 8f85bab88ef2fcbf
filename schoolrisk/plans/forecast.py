"""Which schools will be at high dropout risk in the next edition, two years ahead.

A row's outcome is taken from the rows that its school has two years later. For
each base year a model learns from all earlier rows whose outcome was known by
then, indicator levels included, and scores the base year's rows. Models are
saved once for each version of the exports, with precision, recall and F1 where
the outcomes are known by now.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.operators.joins import null_safe_left_join
from schoolrisk.operators.metrics import binary_metrics
from schoolrisk.plans.model import MODEL_VERSION, fit, score
from schoolrisk.plans.preparation import by_year_entry, by_year_table, stage
from schoolrisk.plans.store import commit, new_run_path, read_marker
from schoolrisk.schemas import FEATURES, LABEL, PREPARED_COLUMNS
from schoolrisk.session import workspace

BASE_YEARS = (2019, 2021)
#: Editions are two years apart.
AHEAD = 2


def complete_years(by_year: DataFrame) -> DataFrame:
    """Rows of the years in which every numeric feature has a value somewhere."""
    counts = by_year.groupBy("ano").agg(F.least(*[F.count(c) for c in FEATURES]).alias("n"))
    return by_year.where(F.col("ano").isin([r["ano"] for r in counts.where("n > 0").collect()]))


def with_outcomes(by_year: DataFrame, **join_options) -> DataFrame:
    """Every row with ``outcome``: 1 if most rows of its school are at risk ``AHEAD`` years later, null if unknown."""
    def school_and_year(year: F.Column) -> F.Column:
        return F.concat("id_escola", F.lit("|"), year).alias("_school_year")

    later = (by_year.where(F.col("id_escola").isNotNull()).groupBy(school_and_year(F.col("ano") - AHEAD))
             .agg((2 * F.count_if(F.col(LABEL) == 1) > F.count(F.lit(1))).cast("int").alias("outcome")))
    rows = by_year.select("ano", *PREPARED_COLUMNS, school_and_year(F.col("ano")))
    return null_safe_left_join(rows, later, "_school_year", ["outcome"], **join_options).drop("_school_year")


def learn(known: DataFrame, base_year: int, **overrides) -> PipelineModel:
    """A model of the outcomes that were known in ``base_year``; a single class of outcomes is refused."""
    past = known.where((F.col("ano") <= base_year - AHEAD) & F.col("outcome").isNotNull())
    return fit(past.withColumn(LABEL, F.col("outcome")), **overrides)


def forecast(known: DataFrame, base_year: int, model: PipelineModel) -> DataFrame:
    """The base year's rows with outcome, prediction and probability."""
    scored = score(model, known.where(F.col("ano") == base_year))
    return scored.select("ano", *PREPARED_COLUMNS, "outcome", "prediction", "probability")


def saved_model(known: DataFrame, base_year: int, folder: str, measured: bool) -> str:
    """Path of the base year's model in ``folder``, fitted if there is none; ``measured`` if its outcomes are known by now."""
    spark = known.sparkSession
    marker = read_marker(spark, folder)
    if marker is None:
        model, run = learn(known, base_year), new_run_path(folder)
        model.write().save(run)
        metrics = binary_metrics(forecast(known, base_year, model).where(F.col("outcome").isNotNull()), "outcome")
        marker = commit(spark, folder, run, metrics.first().asDict() if measured else None)
    return marker["path"]


def saved_models(known: DataFrame, folders: dict[int, str], present: set[int]) -> dict[int, str]:
    """Path of each base year's model.

    Boosting runs hundreds of short jobs one after another, each of which leaves
    cores idle at its end; models fitted at the same time fill them.
    """
    if not folders:
        return {}

    def path(year: int) -> str:
        return saved_model(known, year, folders[year], year + AHEAD in present)

    with ThreadPool(len(folders)) as pool:
        return dict(zip(folders, pool.map(inheritable_thread_target(known.sparkSession)(path), folders, chunksize=1)))


def forecast_school_risk(spark: SparkSession, base_dir: str, base_years: tuple[int, ...] = BASE_YEARS) -> DataFrame:
    """Forecasts for all rows of the base years that the exports under ``base_dir`` hold."""
    version = by_year_entry(spark, base_dir)["path"]
    by_year = by_year_table(spark, base_dir)
    known = stage(with_outcomes(complete_years(by_year), left_rows_bound=by_year.count()), f"{workspace(spark)}/staging/outcomes")
    present = {r["ano"] for r in known.select("ano").distinct().collect()}

    def folder(year: int) -> str:
        key = hashlib.sha256(f"{version}|{year}|{AHEAD}|{MODEL_VERSION}".encode()).hexdigest()[:16]
        return f"{workspace(spark)}/forecasts/{key}"

    paths = saved_models(known, {year: folder(year) for year in sorted(present.intersection(base_years))}, present)
    parts = [known.limit(0).withColumns({"prediction": F.lit(0), "probability": F.lit(0.0)})]
    parts += [forecast(known, year, PipelineModel.load(path)) for year, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)
