"""What a received export release would change in the stored tables, before anyone applies it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.functions.columns import nan_to_null, normalize_network
from schoolrisk.operators.joins import BROADCAST_MAX_ROWS
from schoolrisk.plans.preparation import stage
from schoolrisk.plans.releases import UPDATES, full_key
from schoolrisk.session import workspace
from schoolrisk.sources.csv_exports import classify_lines, parsed_rows
from schoolrisk.sources.tables import read_table

#: Kind of release rows -> its index, and the text columns that count as part of a row.
COMPARED = {"ideb": ("ideb", ["sigla_uf", "rede"]), "inse": ("valor_inse", [])}
KEYS = UPDATES["ideb"][1]


def compare_by_key(stored: DataFrame, release: DataFrame, kind: str, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per key of ``release``: status, rows and mean index on both sides.

    Equal rows of a side are counted before the shuffle, so a key with very
    many rows moves as its few different ones. Stored rows of other keys
    are left out before that, so no task holds counts for them: where they are
    read if the release's keys are few enough to broadcast, else in a merge.
    """
    keys, (index, texts) = UPDATES[kind][1], COMPARED[kind]
    release = release.where(full_key(keys))
    released = release.select(keys).distinct()
    few = released.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    stored = stored.select(*keys, *texts, index).join(F.broadcast(released) if few else released.hint("merge"), keys, "left_semi")

    def rows(side: DataFrame, n_stored: int) -> DataFrame:
        shown = [(normalize_network(c) if c == "rede" else F.col(c)).alias(f"_{c}") for c in texts]
        return side.select(*keys, *shown, nan_to_null(index).alias("_index"),
                           F.lit(n_stored).alias("_stored"), F.lit(1 - n_stored).alias("_release"))

    different = (rows(stored, 1).unionByName(rows(release, 0)).groupBy(*keys, *[f"_{c}" for c in texts], "_index")
                 .agg(F.sum("_stored").alias("_stored"), F.sum("_release").alias("_release")))

    def mean(side: str) -> F.Column:
        return F.try_divide(F.sum(F.col("_index") * F.col(side)), F.sum(F.when(F.col("_index").isNotNull(), F.col(side))).cast("double"))

    per_key = different.groupBy(*keys).agg(
        F.sum("_stored").alias("stored_rows"), F.sum("_release").alias("release_rows"), mean("_stored").alias("stored_mean"),
        mean("_release").alias("release_mean"), F.bool_and(F.col("_stored") == F.col("_release")).alias("equal"))
    status = F.when(F.col("stored_rows") == 0, "new").when(F.col("equal"), "same").otherwise("changed")
    return per_key.where("release_rows > 0").select(
        F.lit(kind).alias("tipo"), *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in KEYS],
        status.alias("status"), "stored_rows", "release_rows", "stored_mean", "release_mean")


def review_export_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key of the received lines, compared with the stored tables; nothing stored is changed."""
    lines = read_table(spark, base_dir, "exportacao_linhas")
    release = stage(parsed_rows(classify_lines(lines, lines_bound=lines.count())), f"{workspace(spark)}/staging/release")
    return reduce(DataFrame.unionByName, [
        compare_by_key(read_table(spark, base_dir, table), release.where(F.col("tipo") == kind), kind)
        for kind, (table, _) in UPDATES.items()])
