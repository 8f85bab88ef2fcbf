"""Outcomes two years ahead, and models that know nothing of later years, on made-up schools."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from schoolrisk.plans import forecast as plan
from schoolrisk.plans.forecast import complete_years, forecast, learn, saved_models, with_outcomes
from tests.conftest import assert_same_rows

SCHEMA = ("ano int, id_escola bigint, ideb double, sigla_uf string, rede string, nivel_socioeconomico double, "
          "taxa_evasao_historica double, alta_evasao int")


def row(year, school, risk, state="SP", index=5.0):
    return (year, school, index, state, "pública", 50.0, 10.0, risk)


@pytest.mark.parametrize("hot_key_rows", [1_000_000, 2])
def test_most_rows_two_years_later_decide(spark, hot_key_rows):
    rows = [row(2017, 1, 0), row(2017, 1, 0), row(2019, 1, 1), row(2019, 1, 1), row(2019, 1, 0), row(2017, 2, 1), row(2019, 2, 1), row(2019, 2, 0),
            row(2017, 3, 1), row(2021, 3, 1), row(2017, None, 1), row(2019, None, 1)]
    found = with_outcomes(spark.createDataFrame(rows, SCHEMA), hot_key_rows=hot_key_rows)
    assert_same_rows(found.where("ano = 2017").select("id_escola", "outcome").collect(), [(1, 1), (1, 1), (2, 0), (3, None), (None, None)])
    assert {r.outcome for r in found.where("ano > 2017").collect()} == {None}


def test_years_without_a_feature_are_absent(spark):
    rows = [row(2017, 1, 0), (2019, 1, 5.0, "SP", "pública", 50.0, None, 0), (2019, 2, 5.0, "SP", "pública", 50.0, None, 0)]
    assert [r.ano for r in complete_years(spark.createDataFrame(rows, SCHEMA)).collect()] == [2017]


def test_later_years_do_not_change_a_forecast(spark):
    rows = [row(year, i, int(i % 10 < 5), ("SP", "RJ")[i % 2], float(i % 10)) for year in (2015, 2017, 2019) for i in range(80)]
    late = [row(2021, i, int(i % 10 >= 5), "AC", float(i % 10)) for i in range(80)]
    results = []
    for table in (rows, rows + late):
        known = with_outcomes(spark.createDataFrame(table, SCHEMA))
        found = forecast(known, 2019, learn(known, 2019, maxIter=5))
        results.append(found.drop("outcome").collect())
        assert found.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).isEmpty()
        assert found.where(F.col("prediction") != F.col("alta_evasao")).isEmpty()
    assert_same_rows(*results)
    with pytest.raises(ValueError, match="both label classes"):
        learn(known.where("outcome = 1 or ano > 2017"), 2019)


def test_models_of_all_base_years_are_fitted_at_the_same_time(spark, tmp_path, monkeypatch):
    rows = [row(year, i, int(i % 10 < 5), "SP", float(i % 10)) for year in (2015, 2017, 2019, 2021) for i in range(40)]
    known = with_outcomes(spark.createDataFrame(rows, SCHEMA))
    both = Barrier(2, timeout=60)  # passed only when both models are being fitted

    def learn_together(*args):
        both.wait()
        return learn(*args, maxIter=2)

    monkeypatch.setattr(plan, "learn", learn_together)
    folders = {year: str(tmp_path / str(year)) for year in (2019, 2021)}
    paths = saved_models(known, folders, {2015, 2017, 2019, 2021})
    assert paths == saved_models(known, folders, {2015, 2017, 2019, 2021})
    for year, path in paths.items():
        found = forecast(known, year, PipelineModel.load(path))
        assert found.count() == 40 and found.where(F.col("prediction") != F.col("alta_evasao")).isEmpty()
