"""Everything that the dashboard's analysis pages show, refreshed together.

All tables come from one version of the prepared table and are written under
one run folder. Readers follow a single pointer to it, so they see either all
old or all new tables, also when a run stops half way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.operators import analytics
from schoolrisk.plans.preparation import prepared_table
from schoolrisk.plans.publish import outputs_dir
from schoolrisk.plans.store import publish, published

#: Table -> how to compute it from the prepared rows, and its key columns.
TABLES = {
    "overview_kpis": (analytics.overview_kpis, []),
    "risk_by_state": (analytics.risk_by_state, ["sigla_uf"]),
    "risk_share_by_network": (analytics.risk_share_by_network, ["rede"]),
    "state_risk_summary": (analytics.state_risk_summary, ["Estado"]),
    "factor_ranking": (analytics.factor_ranking, ["factor"]),
    "box_stats": (analytics.box_stats, ["variable", "alta_evasao"]),
    "network_comparison": (analytics.network_comparison, ["rede"]),
}


def write_tables(prepared: DataFrame, folder: str) -> None:
    """Write every table, and the outliers that the factor page draws."""
    for name, (compute, _) in TABLES.items():
        compute(prepared).coalesce(1).write.parquet(f"{folder}/{name}")
    analytics.box_outliers(prepared).write.parquet(f"{folder}/box_outliers")


def cells(table: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """A table in long form: one row for each row and non-key column. A table without keys has one row, ``all``."""
    def item() -> Column:
        return F.concat_ws("=", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("all")

    values = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                       for c in table.columns if c not in keys])
    return (table.select(item().alias("item"), F.explode(values).alias("cell"))
            .select(F.lit(name).alias("table_name"), "item", "cell.metric", "cell.value"))


def published_cells(spark: SparkSession, target: str) -> DataFrame:
    """All cells of the newest complete set of tables."""
    run = published(spark, target)[""]
    return reduce(DataFrame.unionByName, [cells(spark.read.parquet(f"{run}/{name}"), name, keys) for name, (_, keys) in TABLES.items()])


def publish_dashboard(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Replace the dashboard's tables by those of the current prepared table and return their cells."""
    target = target or f"{outputs_dir(spark)}/dashboard"
    prepared = prepared_table(spark, base_dir)
    publish(spark, target, lambda run: write_tables(prepared, run))
    return published_cells(spark, target)
