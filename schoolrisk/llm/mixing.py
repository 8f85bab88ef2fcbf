"""Mixing sources to target weights by a tree of token budgets.

The tree has one level for each given column, for example domain, language and
source. Going down, each node's budget is divided among its children by their
weights. A child that cannot use its share (its documents, repeated for at most
``max_epochs`` epochs, have fewer tokens) leaves the rest to its siblings; only
what the whole family cannot use goes to relatives further up.

Each leaf then takes whole epochs of its documents and, from one more epoch in
its own seeded order, the longest prefix that fits its budget. The prefix ends
at a position in that order, found from sums over slices of the order, so no
task ever holds a whole leaf.

Nulls in a level's column form a node of their own. Null or empty texts have
no tokens; they go wherever their position puts them. Repeated rows share a
position and are chosen together. The column ``copies`` is replaced if there is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolrisk.llm.common import stored

SLICE_DOCUMENTS = 5_000
SPAN = 1 << 62


def count_tokens(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def position(seed: int, epoch: Column) -> Column:
    """Place of a document in the order of an epoch, from 0 to ``SPAN``."""
    return F.pmod(F.xxhash64(F.lit(seed), epoch, F.col("doc_id")), F.lit(SPAN))


def node(levels: list[str]) -> Column:
    """Identity of the node that a row belongs to; unlike the plain columns, never null."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in levels]), {"ignoreNullFields": "false"})


def budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: int, max_epochs: int) -> DataFrame:
    """Leaves with their ``budget`` in tokens.

    ``weights`` maps the path of a node, such as ``("web", "de")``, to its
    weight among its siblings; other nodes weigh 1.
    """
    tree = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs).withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        parent, child = node(levels[:depth - 1]) if depth > 1 else F.lit("root"), node(levels[:depth])
        weight = F.lit(1.0)
        for path, value in weights.items():
            if len(path) == depth:
                same = F.lit(True)
                for column, name in zip(levels, path):
                    same = same & F.col(column).eqNullSafe(F.lit(name))
                weight = F.when(same, F.lit(float(value))).otherwise(weight)
        tree = tree.withColumn("parent", parent).withColumn("child", child).withColumn("weight", weight)
        children = (tree.groupBy("parent", "child").agg(F.sum("capacity").alias("room"), F.first("weight").alias("weight"),
                                                        F.first("budget").alias("given"))
                    .withColumn("fill", F.col("room") / F.greatest("weight", F.lit(1e-300))))
        # Children fill up in the order of room for their weight; the rest share what is left.
        order = Window.partitionBy("parent").orderBy("fill", "child")
        earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        level = (F.col("given") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) / F.greatest(F.sum("weight").over(later), F.lit(1e-300))
        children = children.withColumn("level", level)
        full = F.col("fill") <= F.col("level")
        rest = F.min(F.when(~full, F.struct("fill", "child", "level"))).over(Window.partitionBy("parent"))["level"]
        share = F.when(full, F.col("room")).otherwise(F.least("room", F.col("weight") * F.greatest(rest, F.lit(0.0))))
        tree = (tree.drop("budget", "parent", "weight")
                .join(children.select("child", share.alias("budget")), "child").drop("child"))
    return tree


def plan(docs: DataFrame, levels: list[str], weights: dict[tuple, float], budget: int, max_epochs: int, seed: int) -> DataFrame:
    """Per leaf: its key, whole ``epochs`` and the position ``cut`` up to which one more epoch goes (-1: none)."""
    light = stored(docs.select("doc_id", *levels, count_tokens(F.col("text")).alias("tokens")).withColumn("leaf", node(levels)), "mixing-tokens")
    leaves = light.groupBy("leaf", *levels).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents"))
    given = (budgets(leaves, levels, weights, budget, max_epochs)
             .withColumn("epochs", F.when(F.col("tokens") > 0, F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(max_epochs))).otherwise(1).cast("int"))
             .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens")))
             .withColumn("slices", F.ceil(F.col("documents") / SLICE_DOCUMENTS))
             .withColumn("rest", F.when(F.col("epochs") >= max_epochs, 0.0).otherwise(F.col("rest"))))
    given = stored(given.select("leaf", "epochs", "rest", "slices", "budget", F.col("tokens").alias("supply")), "mixing-budgets")
    placed = (light.select("doc_id", "leaf", "tokens").join(given.where("rest >= 1"), "leaf")
              .withColumn("position", position(seed, F.col("epochs")))
              .withColumn("slice", F.floor(F.col("position") / SPAN * F.col("slices"))))
    slices = placed.groupBy("leaf", "slice", "rest").agg(F.sum("tokens").alias("tokens"), F.max("position").alias("last"))
    until = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slice"))
    slices = slices.withColumn("before", until - F.col("tokens")).withColumn("fits", until <= F.col("rest"))
    whole = slices.where("fits").select("leaf", F.col("last").alias("position"))
    partial = slices.where("not fits and before <= rest").select("leaf", "slice", "before")
    within = F.sum("tokens").over(Window.partitionBy("leaf", "slice").orderBy("position"))
    part = (placed.join(partial, ["leaf", "slice"]).withColumn("until", F.col("before") + within)
            .where("until <= rest").select("leaf", "position"))
    cuts = whole.unionByName(part).groupBy("leaf").agg(F.max("position").alias("cut"))
    return given.join(cuts, "leaf", "left").select("leaf", "epochs", "budget", "supply", F.coalesce("cut", F.lit(-1)).alias("cut"))


def mix(docs: DataFrame, levels: list[str], weights: dict[tuple, float], budget: int, max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """The chosen documents with all their columns and ``copies``, the number of epochs that each is in."""
    leaves = stored(plan(docs, levels, weights, budget, max_epochs, seed).select(
        F.col("leaf").alias("_leaf"), F.col("epochs").alias("_epochs"), F.col("cut").alias("_cut")), "mixing-plan")
    kept = [c for c in docs.columns if c != "copies"]
    row = F.struct(*kept).alias("_row")  # apart from the columns of the plan, whatever their names
    joined = docs.select("doc_id", node(levels).alias("_leaf"), row).join(leaves, "_leaf")
    copies = F.col("_epochs") + (position(seed, F.col("_epochs")) <= F.col("_cut")).cast("int")
    return joined.withColumn("copies", copies).where("copies > 0").select("_row.*", "copies")
