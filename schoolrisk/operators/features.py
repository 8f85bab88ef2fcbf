"""Feature layout, indicator encoding and the train/test split.

The model sees the three numeric features followed by one 0/1 indicator per
state level and per network level, each column's alphabetically first level
dropped.  Levels are learned once from the prepared table and stored inside
the saved pipeline (``IndicatorEncoderModel``), so new rows, what-if
requests included, are encoded with the training layout: an unseen, dropped
or null value gives zeros.  Encoding is one array expression per column,
whatever its number of levels, evaluated on the executors; no Python runs
per row.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolrisk.schemas import CATEGORICALS, FEATURES

TEST_SHARE = 0.3
SPLIT_SEED = 42
_SPLIT_BUCKETS = 1_000_000


def learn_levels(df: DataFrame, columns: list[str] | None = None) -> dict[str, list[str]]:
    """Distinct non-null values per column, sorted by code point.

    One pass over the table finds the levels of all columns.  Only they reach
    the driver: every level is a feature of the model, which is held there too.
    """
    columns = columns or CATEGORICALS
    found = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    return {c: list(found[c]) for c in columns}


def kept_levels(levels: dict[str, list[str]]) -> dict[str, list[str]]:
    """Each column's levels without its first (the dropped reference level)."""
    return {c: values[1:] for c, values in levels.items()}


def feature_names(levels: dict[str, list[str]], numeric: list[str] | None = None) -> list[str]:
    """Names of the feature entries in layout order."""
    names = list(FEATURES if numeric is None else numeric)
    for c, values in kept_levels(levels).items():
        names += [f"{c}_{v}" for v in values]
    return names


def feature_array(levels: dict[str, list[str]], numeric: list[str] | None = None) -> Column:
    """array<double>: numeric features, then one indicator per kept level."""
    numbers = F.array(*[F.col(c).cast("double") for c in (FEATURES if numeric is None else numeric)])
    return F.concat(numbers, *[indicators(c, values) for c, values in kept_levels(levels).items() if values])


def indicators(column: str, values: list[str]) -> Column:
    """array<double>: 1 at the place of the column's value in ``values``, 0 elsewhere."""
    def zeros(n: Column) -> Column:
        return F.array_repeat(F.lit(0.0), n.cast("int"))

    n = F.lit(len(values))
    place = F.array_position(F.lit(values), F.col(column))
    return F.when(place > 0, F.concat(zeros(place - 1), F.array(F.lit(1.0)), zeros(n - place))).otherwise(zeros(n))


class _EncoderParams(Params):
    categoricals = Param(Params._dummy(), "categoricals", "categorical columns",
                         typeConverter=TypeConverters.toListString)
    numeric = Param(Params._dummy(), "numeric", "numeric feature columns",
                    typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column",
                      typeConverter=TypeConverters.toString)


class IndicatorEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the feature vector using levels stored at fit time."""

    levelsJson = Param(Params._dummy(), "levelsJson", "levels per categorical column (JSON)",
                       typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, categoricals=None, numeric=None, outputCol="features", levelsJson="{}"):
        super().__init__()
        self._setDefault(categoricals=list(CATEGORICALS), numeric=list(FEATURES),
                         outputCol="features", levelsJson="{}")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def levels(self) -> dict[str, list[str]]:
        import json
        raw = json.loads(self.getOrDefault(self.levelsJson))
        return {c: raw.get(c, []) for c in self.getOrDefault(self.categoricals)}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arr = feature_array(self.levels(), self.getOrDefault(self.numeric))
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(arr))


class IndicatorEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the sorted levels of each categorical column."""

    @keyword_only
    def __init__(self, categoricals=None, numeric=None, outputCol="features"):
        super().__init__()
        self._setDefault(categoricals=list(CATEGORICALS), numeric=list(FEATURES),
                         outputCol="features")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> IndicatorEncoderModel:
        import json
        levels = learn_levels(dataset, self.getOrDefault(self.categoricals))
        return IndicatorEncoderModel(categoricals=self.getOrDefault(self.categoricals),
                                     numeric=self.getOrDefault(self.numeric),
                                     outputCol=self.getOrDefault(self.outputCol),
                                     levelsJson=json.dumps(levels))


def one_hot_encode(prepared: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """id, label and the feature array of every prepared row."""
    levels = levels or learn_levels(prepared)
    return prepared.select("id_escola", "alta_evasao", feature_array(levels).alias("features"))


def split_column(key: str = "id_escola", test_share: float = TEST_SHARE,
                 seed: int = SPLIT_SEED) -> Column:
    """'test' or 'train' from a seeded hash of the key alone.

    Rows of one school (the null code being one school) share a set, and
    the assignment does not depend on partitioning or row order.
    """
    key_text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    bucket = F.pmod(F.xxhash64(F.lit(f"split:{seed}"), key_text), F.lit(_SPLIT_BUCKETS))
    return F.when(bucket < F.lit(int(test_share * _SPLIT_BUCKETS)), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str = "id_escola", test_share: float = TEST_SHARE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Every row with its set, 'train' or 'test'."""
    return df.withColumn("split", split_column(key, test_share, seed))
