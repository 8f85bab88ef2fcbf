"""For schools at risk, the most similar schools of their network that are not at risk.

Similarity is the distance in quality index and socioeconomic level, each
divided by the range of the simulator's control. The search is exact but does
not compare all pairs: the plane is cut into square cells of several sizes. If
a school's own cell holds enough peers, the nearest ones lie less than a cell's
diagonal away, so only cells up to two steps off are searched, at the finest
size for which this is so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolrisk.functions.columns import nan_to_null
from schoolrisk.schemas import LABEL

INDEX_RANGE, LEVEL_RANGE = 10.0, 50.0
#: Cells have sides of 2 ** -size for these sizes; size -99 puts a whole network into one cell.
SIZES, WHOLE = range(-3, 11), -99
POINT = ["rede", "ideb", "level"]
CELL = ["rede", "size", "across", "up"]


def measured_schools(prepared: DataFrame, quality: DataFrame, socioeconomic: DataFrame) -> DataFrame:
    """Every school (code and network) with both means from reported values, and whether any of its rows is at risk."""
    schools = (prepared.where(F.col("id_escola").isNotNull() & F.col("rede").isNotNull())
               .groupBy("id_escola", "rede").agg((F.max(LABEL) == 1).alias("at_risk")))
    index = quality.groupBy("id_escola").agg(F.avg(nan_to_null("ideb")).alias("ideb"))
    level = socioeconomic.groupBy("id_escola").agg(F.avg(nan_to_null("nivel_socioeconomico")).alias("level"))
    return (schools.join(index, "id_escola").join(level, "id_escola").where(F.col("ideb").isNotNull() & F.col("level").isNotNull())
            .select("id_escola", "rede", F.coalesce("at_risk", F.lit(False)).alias("at_risk"), "ideb", "level"))


def in_cells(points: DataFrame, sizes: Column, steps: int = 0) -> DataFrame:
    """``points`` once for each of the ``sizes`` and each cell up to ``steps`` away from their own."""
    def cell(value: Column) -> Column:
        return F.when(F.col("size") == WHOLE, F.lit(0)).otherwise(F.floor(value * F.pow(F.lit(2.0), F.col("size")))).cast("bigint")

    around = F.when(F.col("size") == WHOLE, F.array(F.lit(0))).otherwise(F.sequence(F.lit(-steps), F.lit(steps)))
    return (points.withColumn("size", F.explode(sizes))
            .withColumn("_x", F.explode(around)).withColumn("_y", F.explode(around))
            .withColumn("across", cell(F.col("ideb") / INDEX_RANGE) + F.col("_x"))
            .withColumn("up", cell(F.col("level") / LEVEL_RANGE) + F.col("_y")).drop("_x", "_y"))


def nearest_peers(schools: DataFrame, n_peers: int = 5) -> DataFrame:
    """One row per school at risk and each of its ``n_peers`` nearest peers, ties by smaller code.

    Schools with equal values share one search, and of peers with equal values
    only the ``n_peers`` smallest codes can be chosen, so many equal schools
    cost no more than a few.
    """
    sizes = F.array(*[F.lit(s) for s in (*SIZES, WHOLE)])
    first = Window.partitionBy(*POINT).orderBy("id_escola")
    peers = (schools.where(~F.col("at_risk")).withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= n_peers)
             .select("rede", "ideb", "level", F.col("id_escola").alias("peer_id")))
    placed = in_cells(peers, sizes)
    full = placed.groupBy(*CELL).count().where(F.col("count") >= n_peers).select(*CELL)
    asking = schools.where("at_risk").select(*POINT).distinct()
    finest = (in_cells(asking, sizes).join(full, CELL, "left_semi").groupBy(*POINT).agg(F.max("size").alias("finest")))
    searched = in_cells(asking.join(finest, POINT, "left"), F.array(F.coalesce("finest", F.lit(WHOLE))), steps=2)
    pairs = searched.join(placed.withColumnsRenamed({"ideb": "peer_ideb", "level": "peer_level"}), CELL)
    distance = F.sqrt(F.pow((F.col("ideb") - F.col("peer_ideb")) / INDEX_RANGE, F.lit(2.0))
                      + F.pow((F.col("level") - F.col("peer_level")) / LEVEL_RANGE, F.lit(2.0)))
    nearest = Window.partitionBy(*POINT).orderBy("distance", "peer_id")
    chosen = (pairs.withColumn("distance", F.round(distance, 9)).withColumn("posicao", F.row_number().over(nearest))
              .where(F.col("posicao") <= n_peers).select(*POINT, "posicao", "peer_id", "distance", "peer_ideb", "peer_level"))
    return schools.where("at_risk").join(chosen, POINT).select(
        "id_escola", "rede", "posicao", "peer_id", "distance", "ideb", "level", "peer_ideb", "peer_level")
