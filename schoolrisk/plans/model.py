"""Training, saving and applying the high-dropout classifier.

The model is an MLlib ``PipelineModel``: the indicator encoder (with the
levels learned from the prepared table) followed by binary gradient-boosted
trees.  Saving the pipeline saves the levels, so scoring new rows never
re-derives the layout from whatever rows happen to be scored.

Training is keyed by the prepared table it was fitted on: the first job that
needs the model fits and saves it, and later jobs (in any process) load the
committed copy.  The label is a threshold on one of the features, so the
hold-out scores are expected to be near perfect; that is a property of the
task definition, not a sign of a good model.
"""

from __future__ import annotations

import hashlib
import json
import math
import time

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.operators.features import IndicatorEncoder, split_column
from schoolrisk.plans.preparation import prepared_entry
from schoolrisk.plans.store import commit, new_run_path, read_marker
from schoolrisk.schemas import CATEGORICALS, FEATURES, LABEL, PREPARED
from schoolrisk.session import ensure_checkpoint_dir, workspace

# Part of the model cache key: bump when training would produce a different model.
MODEL_VERSION = 4
GBT_PARAMS = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "lossType": "logistic",
              "seed": 42, "maxBins": 128, "subsamplingRate": 1.0}
#: Larger training tables are folded with the socioeconomic level rounded to LEVEL_STEPS steps of its range.
EXACT_ROWS = 1_000_000
#: Two steps to each of the bins in which the trees seek their splits.
LEVEL_STEPS = 2 * GBT_PARAMS["maxBins"]
#: Distinct inputs at most in one partition of a large training table.
INPUTS_PER_PARTITION = 250_000


def build_classifier(**overrides) -> GBTClassifier:
    """Boosted trees: 100 trees, depth 3, rate 0.1, log loss, seed 42, row weights."""
    return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                         **{**GBT_PARAMS, **overrides})


def distinct_inputs(df: DataFrame, *extra: str) -> DataFrame:
    """One row per distinct model input (plus ``extra`` columns) with its row count.

    The inputs live in small domains (an index with one decimal, a level
    with two, one rate per state and network, a few dozen categories), so a
    very large table folds into far fewer rows; each keeps its multiplicity
    as ``weight``, so nothing is lost.  Partial aggregation runs before the
    shuffle.
    """
    keys = [*FEATURES, *CATEGORICALS, *extra]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def rounded_levels(train: DataFrame, steps: int = LEVEL_STEPS) -> DataFrame:
    """``train`` with the socioeconomic level moved to the nearest of evenly spaced values.

    The trees seek splits among at most ``maxBins`` bins of a feature and put
    them halfway between training values. Halfway between two of these values
    is just where rounding parts the rows, so each row stays on its side of
    every split. Index and rate have few values and are kept.
    """
    level = "nivel_socioeconomico"
    low, high = train.agg(F.min(level), F.max(level)).first()
    if low is None or low == high:
        return train
    step = (high - low) / steps
    return train.withColumn(level, F.round((F.col(level) - low) / step) * step + low)


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def fit(train: DataFrame, levels_from: DataFrame | None = None, exact_rows: int = EXACT_ROWS, **overrides) -> PipelineModel:
    """Fit encoder and trees; a training table with a single label class is refused.

    The indicator levels are learned from ``levels_from`` (the whole
    prepared table, so a level seen only in held-out rows still gets its
    column) and the trees from ``train``, folded to distinct inputs with
    their counts as weights; beyond ``exact_rows`` rows see ``rounded_levels``,
    which bounds their number.  The training rows are checkpointed first,
    cutting their lineage, so the many passes of boosting read materialised
    rows and a lost executor recomputes from the checkpoint, not from the
    raw exports.
    """
    classes = [r[0] for r in train.select(LABEL).distinct().limit(3).collect()]
    present = sorted(c for c in classes if c is not None)
    if len(present) < 2:
        raise ValueError(f"training needs both label classes, found {present}")
    encoder = IndicatorEncoder(outputCol="features").fit(levels_from if levels_from is not None else train)
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = spark.sparkContext.defaultParallelism
    if train.count() > exact_rows:
        inputs = distinct_inputs(rounded_levels(train), LABEL).checkpoint()
        # whole rounds of tasks: a few partitions more than cores would take twice as long
        partitions *= max(1, math.ceil(inputs.count() / (INPUTS_PER_PARTITION * partitions)))
    else:
        inputs = distinct_inputs(train, LABEL)
    rows = encoder.transform(with_label(inputs)).select("features", "label", "weight")
    # Boosting parallelises over partitions: deal the distinct inputs to all cores.
    rows = rows.repartition(partitions).checkpoint(eager=True)
    trees = build_classifier(**overrides).fit(rows)
    return PipelineModel(stages=[encoder, trees])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus integer ``prediction`` and ``probability`` of class 1."""
    out = model.transform(df)
    return (out.withColumn("probability", vector_to_array("probability")[1])
               .withColumn("prediction", F.col("prediction").cast("int"))
               .drop("features", "rawPrediction"))


def evaluate_split(prepared: DataFrame, model: PipelineModel) -> DataFrame:
    """Row counts of both sets and the test set's precision, recall and F1.

    Distinct inputs are scored once each and weighted by their row counts:
    one scoring pass over folded rows and one aggregate.
    """
    scored = score(model, distinct_inputs(prepared.withColumn("split", split_column()),
                                          LABEL, "split"))
    is_test = F.col("split") == "test"
    a, p, w = F.col(LABEL), F.col("prediction"), F.col("weight")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0.0)).cast("bigint")

    cells = scored.agg(rows_where(~is_test).alias("n_train"), rows_where(is_test).alias("n_test"),
                       rows_where(is_test & (a == 1) & (p == 1)).alias("tp"),
                       rows_where(is_test & (a == 0) & (p == 1)).alias("fp"),
                       rows_where(is_test & (a == 1) & (p == 0)).alias("fn"))

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (cells.select("n_train", "n_test", ratio(tp, tp + fp).alias("precision"),
                         ratio(tp, tp + fn).alias("recall"))
                 .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall"))))


def model_folder(spark: SparkSession, prepared_path: str, params: dict) -> str:
    key = [prepared_path, sorted(params.items()), MODEL_VERSION]
    digest = hashlib.sha256(json.dumps(key).encode()).hexdigest()[:16]
    return f"{workspace(spark)}/models/{digest}"


def train_and_save(spark: SparkSession, prepared: DataFrame, folder: str, **overrides) -> dict:
    """Split, fit on the training rows, evaluate on the test rows, save, commit."""
    train = prepared.where(split_column() == "train")
    started = time.time()
    model = fit(train, levels_from=prepared, **overrides)
    fit_seconds = time.time() - started
    metrics = evaluate_split(prepared, model).first().asDict()
    run = new_run_path(folder)
    model.write().save(run)
    return commit(spark, folder, run, {**metrics, "fit_seconds": fit_seconds})


def trained_model(spark: SparkSession, base_dir: str, **overrides) -> tuple[PipelineModel, dict, DataFrame]:
    """The committed model for the exports under ``base_dir`` (fitting it once).

    Returns the model, its recorded hold-out metrics and the prepared table.
    """
    entry = prepared_entry(spark, base_dir)
    prepared = spark.read.schema(PREPARED).parquet(entry["path"])
    folder = model_folder(spark, entry["path"], {**GBT_PARAMS, **overrides})
    marker = read_marker(spark, folder)
    if marker is None:
        marker = train_and_save(spark, prepared, folder, **overrides)
    meta = {**marker["meta"], "model_path": marker["path"]}
    return PipelineModel.load(marker["path"]), meta, prepared
