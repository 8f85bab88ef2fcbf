"""The tree of conversation beginnings, with what caching each beginning would save.

Every turn becomes a 16-byte id of its role and text, and a conversation the
big-endian string of its turns' ids. Conversations of the same turns are
combined, and the different strings are dealt to tasks by ranges of about
``TASK_TURNS`` turns. Each task puts its strings into an adaptive radix tree
(:mod:`schoolrisk.llm.radix_tree`). Only depths that are whole turns are nodes
of the result.

Ranges follow byte order, so a node whose members lie in several tasks is the
beginning of the first or the last string of each. These open nodes, a few per
task, are put together by ordinary joins: every node adds to the sums of all
beginnings of one string that holds it, by a running sum along that string. No
task needs a whole tree, however many conversations begin alike.

Turns are ordered by turn (null first), role, then id. Null roles and texts
count as empty ones. Turns without a conv_id are left out, and repeated rows
are turns of their own. No conversations, no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolrisk.llm.common import ship_package, stored
from schoolrisk.llm.radix_tree import Node, insert

ID_BYTES = 16
TASK_TURNS = 100_000
#: Ids of conversations are joined to text by ranges of this many.
ID_RANGE_BITS = 12


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Per conv_id its ``turns`` in order: an array of id (binary) and n_words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.struct("turn", role.alias("role"), name.alias("id"), n_words.alias("n_words")).alias("turn"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["n_words"].alias("n_words"))).alias("turns")))


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each group, from rows (name, ids) sorted by name and place."""
    current, digest = None, None
    for batch in batches:
        names, digests = [], []
        for name, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()):
            if name == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                names.append(current)
                digests.append(digest.hexdigest())
            current, digest = name, sha256(ids.encode())
        yield pa.record_batch({"name": pa.array(names, pa.string()), "ends": pa.array(digests, pa.string())})
    if current is not None:
        yield pa.record_batch({"name": [current], "ends": [digest.hexdigest()]})


def different(sequences: DataFrame) -> DataFrame:
    """Different strings of turn ids: key, n_words of each turn, members, least conv_id, and the digest of all conv_ids."""
    keyed = stored(sequences.select("conv_id", F.expr("array_join(transform(turns, t -> hex(t.id)), '')").alias("key"), "turns.n_words")
                   .withColumn("name", F.md5(F.col("key").cast("binary"))), "conversation-keys")
    ranges = (keyed.groupBy("name", F.shiftright("conv_id", ID_RANGE_BITS).alias("range"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .select("name", "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    ends = ranges.repartition("name").sortWithinPartitions("name", "range").select("name", "ids").mapInArrow(joined_ids, "name string, ends string")
    groups = keyed.groupBy("name", "key", "n_words").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("least"))
    return groups.join(ends, "name").select(F.unhex("key").alias("key"), "n_words", "members", "least", "ends")


#: What a task says about a node. ``name`` stands for the node in all tasks if it is open, ``parent`` for its
#: parent if that is open. ``first`` and ``last`` tell whether the task's first and last string begin with it.
NODE = ("part int, depth int, name binary, parent binary, first boolean, last boolean, conv_id bigint, parent_conv_id bigint, "
        "n_convs bigint, n_words bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string")


class Subtree:
    """A node of the radix tree between the bytes ``start`` (exclusive) and ``end``, and sums over what is below it."""

    __slots__ = ("node", "up", "start", "end", "first", "last", "members", "least", "n_words", "tops", "leaves", "saved", "key")

    def __init__(self, node: Node, up: Subtree | None, start: int, first: bool, last: bool):
        self.node, self.up, self.start, self.end = node, up, start, start + len(node.path)
        self.first, self.last = first, last
        self.members = self.tops = self.leaves = self.saved = 0
        self.least: int | None = None
        self.n_words: list[int] = []

    def depths(self) -> range:
        """Depths in turns that lie on this node's path."""
        return range(self.start // ID_BYTES + 1, self.end // ID_BYTES + 1) if self.up else range(1)

    def add(self, members: int, least: int, n_words: list[int]) -> None:
        self.members += members
        self.least = least if self.least is None else min(self.least, least)
        if len(n_words) > len(self.n_words):
            self.n_words = n_words


def subtrees(root: Node) -> list[Subtree]:
    """All nodes, parents before children."""
    out, waiting = [], [Subtree(root, None, 0, True, True)]
    while waiting:
        tree = waiting.pop()
        out.append(tree)
        children = list(tree.node)
        for i, child in enumerate(children):
            waiting.append(Subtree(child, tree, tree.end, tree.first and i == 0 and tree.node.value is None,
                                   tree.last and i == len(children) - 1))
    return out


def node_rows(root: Node, part: int) -> Iterator[tuple]:
    """The nodes of one task as rows of ``NODE``.

    Sums of open nodes leave out what lies below other open nodes.
    """
    trees = subtrees(root)
    for tree in reversed(trees):
        if tree.node.value:
            tree.add(*tree.node.value[:3])
        depths, is_open = tree.depths(), tree.first or tree.last
        below = tree.tops, tree.leaves, tree.saved
        if depths and not is_open:
            saved = tree.saved + (tree.members - 1) * sum(tree.n_words[d - 1] for d in depths)
            below = 1, max(1, tree.leaves), saved
        elif depths:
            below = 0, 0, 0
        if tree.up:
            tree.up.add(tree.members, tree.least, tree.n_words)
            tree.up.tops, tree.up.leaves, tree.up.saved = (a + b for a, b in zip((tree.up.tops, tree.up.leaves, tree.up.saved), below))

    names: dict[int, Any] = {}  # hash of an open node's key so far, by the place of its subtree
    for tree in trees:
        depths, is_open = tree.depths(), tree.first or tree.last
        digest = None
        if is_open:
            digest = names[id(tree.up)].copy() if tree.up else blake2b(digest_size=16)
        above = tree.up
        while above and not above.depths():
            above = above.up
        parent_name = above.key if above else None
        parent_id = above.least if above else None
        tree.key = None
        path, read = tree.node.path, 0
        saved = tree.saved
        rest = [0] * len(depths)
        if not is_open:
            for i, depth in reversed(list(enumerate(depths))):
                saved += (tree.members - 1) * (tree.n_words[depth - 1] if depth else 0)
                rest[i] = saved
        for i, depth in enumerate(depths):
            lowest = i == len(depths) - 1
            ends = tree.node.value[3] if lowest and tree.node.value else None
            n_words = tree.n_words[depth - 1] if depth else 0
            name = None
            if is_open:
                upto = depth * ID_BYTES - tree.start
                digest.update(path[read:upto])
                read, name = upto, digest.digest()
                sums = (tree.tops, tree.leaves, tree.saved) if lowest else (0, 0, 0)
            else:
                sums = (tree.tops if lowest else 1), max(1, tree.leaves), rest[i]
            yield (part, depth, name, parent_name, tree.first, tree.last, tree.least, parent_id, tree.members, n_words, *sums, ends)
            parent_name, parent_id = name, tree.least
        if depths:
            tree.key = parent_name
        if is_open:
            digest.update(path[read:])
            names[id(tree)] = digest


def build_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the strings of one task into a radix tree and return its nodes."""
    root, part, filled = Node(), 0, False
    for batch in batches:
        for row in batch.to_pylist():
            insert(root, row["key"], (row["members"], row["least"], row["n_words"], row["ends"]))
            part, filled = row["part"], True
    if filled:
        schema = pa.schema([("part", pa.int32()), ("depth", pa.int32()), ("name", pa.binary()), ("parent", pa.binary()),
                            ("first", pa.bool_()), ("last", pa.bool_()), *[(c, pa.int64()) for c in
                            ("conv_id", "parent_conv_id", "n_convs", "n_words", "n_children", "n_leaves", "saved_tokens")], ("ends", pa.string())])
        rows: list[tuple] = []
        for row in node_rows(root, part):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)
                rows.clear()
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)


def merged(parts: DataFrame) -> DataFrame:
    """Open nodes of all tasks put together, one row for each ``name``."""
    side = F.explode(F.expr("filter(array(if(first, part * 2L, null), if(last, part * 2L + 1, null)), s -> s is not null)"))
    nodes = stored(parts.groupBy("name").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("n_words").alias("n_words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends").alias("ends"),
        F.min(F.col("part") * 2 + F.when(F.col("first"), 0).otherwise(1)).alias("owner")), "open-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("more"))
    own = (nodes.join(children, "name", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
           .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")))
           .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("n_words")))
    own = stored(own, "open-nodes")
    # Each node counts on one string that it begins; running sums from the end of each string reach all nodes above.
    downward = Window.partitionBy("side").orderBy(F.desc("depth"))
    mine = F.col("side") == F.col("owner")
    sums = (parts.select("name", side.alias("side")).join(own.select("name", "depth", "owner", "n_leaves", "saved_tokens"), "name")
            .select("name", *[F.sum(F.when(mine, F.col(c)).otherwise(0)).over(downward).alias(c) for c in ("n_leaves", "saved_tokens")])
            .groupBy("name").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    parents = own.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return stored(own.drop("n_leaves", "saved_tokens").join(sums, "name").join(parents, "parent", "left"), "open-nodes")


def prefix_trie(sequences: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per node from the root (depth 0) for conversations given as :func:`turn_sequences` gives them.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes of the subtree), saved_tokens (words
    that members repeat, over the subtree) and ends_sha256, the SHA-256 of the
    comma-joined conv_ids of the members that end here.
    """
    ship_package(sequences.sparkSession)
    strings = stored(different(sequences), "turn-strings")
    turns = strings.agg(F.sum(F.size("n_words") + 1)).first()[0] or 0
    dealt = strings.repartitionByRange(turns // task_turns + 1, "key").withColumn("part", F.spark_partition_id())
    nodes = stored(dealt.mapInArrow(build_tree, NODE), "trie-nodes")
    is_open = F.col("name").isNotNull()
    top = merged(nodes.where(is_open))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    inner = nodes.where(~is_open & F.col("parent").isNull()).select(result)
    # Nodes just below open ones learn their parent's final conv_id, task by task.
    known = nodes.where(is_open).select("part", "name").join(top.select("name", F.col("conv_id").alias("found")), "name")
    edge = (nodes.where(~is_open & F.col("parent").isNotNull()).drop("name", "parent_conv_id")
            .join(known.select("part", F.col("name").alias("parent"), F.col("found").alias("parent_conv_id")), ["part", "parent"]).select(result))
    return (inner.union(edge).union(top.select(result))
            .withColumn("depth", F.col("depth").cast("bigint"))
            .withColumn("ends", F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256))).withColumnRenamed("ends", "ends_sha256"))
