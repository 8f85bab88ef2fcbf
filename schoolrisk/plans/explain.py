"""How much each model input raises or lowers a school's predicted risk.

The simulator's standard scenario is turned into the school's row one input at
a time. An input's effect is the change in probability when it is replaced,
averaged over all orders of replacement (its Shapley value), so the effects of a
row add up to its probability minus the standard scenario's.
"""

from __future__ import annotations

from math import factorial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolrisk.operators.joins import null_safe_left_join
from schoolrisk.plans.model import distinct_inputs, score
from schoolrisk.plans.scoring import sample_scenario

#: Model input -> the column that holds its effect.
EFFECTS = {"ideb": "ideb_effect", "nivel_socioeconomico": "level_effect", "taxa_evasao_historica": "rate_effect",
           "sigla_uf": "state_effect", "rede": "network_effect"}
INPUTS = list(EFFECTS)
#: Bit i of a mix tells whether input i is the row's own; the last mix is the row itself.
MIXES = 1 << len(INPUTS)


def effect(position: int) -> Column:
    """Shapley value of one input from the probabilities ``p`` of all mixes."""
    total, n = F.lit(0.0), len(INPUTS)
    for mix in range(MIXES):
        if not mix >> position & 1:
            size = mix.bit_count()
            orders = factorial(size) * factorial(n - 1 - size) / factorial(n)
            total = total + F.lit(orders) * (F.col("p")[mix | 1 << position] - F.col("p")[mix])
    return total


def input_effects(model: PipelineModel, inputs: DataFrame, standard: dict) -> DataFrame:
    """Probability, baseline and effects of every row of ``inputs``, which holds each ``key`` once."""
    mixes = inputs.select("key", F.struct(*INPUTS).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(MIXES - 1))).alias("mix"))
    mixed = mixes.select("key", "mix", *[
        F.when(F.col("mix").bitwiseAND(1 << i) != 0, F.col("own")[c]).otherwise(F.lit(standard[c])).alias(c) for i, c in enumerate(INPUTS)])
    scored = score(model, mixed).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("mix", "probability")))["probability"].alias("p"))
    return scored.select("key", F.col("p")[MIXES - 1].alias("probability"), F.col("p")[0].alias("baseline"),
                         *[effect(i).alias(name) for i, name in enumerate(EFFECTS.values())])


def explain_school_risk(model: PipelineModel, prepared: DataFrame, **join_options) -> DataFrame:
    """Every prepared row with its probability, the baseline and the effects of its five inputs.

    The 32 mixes are scored once for each distinct input, however many rows
    have it; inputs that very many rows share are spread over tasks when the
    effects are joined back.
    """
    standard = sample_scenario(prepared).first().asDict()
    key = F.to_json(F.struct(*INPUTS)).alias("key")
    effects = input_effects(model, distinct_inputs(prepared).select(key, *INPUTS), standard)
    added = ["probability", "baseline", *EFFECTS.values()]
    rows = prepared.select("id_escola", *INPUTS, key)
    return null_safe_left_join(rows, effects, "key", added, **join_options).select("id_escola", *INPUTS, *added)
