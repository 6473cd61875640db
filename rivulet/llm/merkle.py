"""A Merkle tree over a dataset, and a proof for every document in it.

Each source's documents, in order of their ids, are the leaves of a tree in
which every ``FANOUT`` consecutive nodes become the hash of the next level. The
sources' roots are the leaves of one more tree, whose root stands for all.

Trees are built by aligned subtrees of ``BLOCK`` leaves. A builder appends its
nodes to a log in the order in which they are complete: sixteen leaves, their
parent, the next sixteen. The place of any node in such a log follows from the
sizes of the subtrees before it, so the siblings that prove a leaf are read off
without storing links. The subtrees' roots are the leaves of the next round of
builders. Proofs are put together from the top down: a subtree gets the path of
its root, once, and adds its own levels.

A source that holds most documents just has more subtrees; no task ever sees
more than one subtree at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rivulet.runtime import materialize

FANOUT = 16
LEVELS = 2  # of a subtree, above its leaves
BLOCK = FANOUT**LEVELS
ALL = "all"


def leaf_hash(*values: Column) -> Column:
    """Hex digest of a row: every value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joint_hash(nodes: Iterable[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def build_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a subtree in the order in which they are complete; the last one is its root."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels)]

    def append(node: str, level: int) -> None:
        log.append(node)
        if level < levels:
            waiting[level].append(node)
            if len(waiting[level]) == FANOUT:
                close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        append(joint_hash(run), level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int) -> int:
    """Where the log of a subtree with so many leaves holds the node ``index`` of a level.

    Before it come the leaves up to its own last one, with every parent that
    these complete: below its level all, above it only what was full before.
    """
    end = min((index + 1) * FANOUT**level, leaves)
    below = sum(-(-end // FANOUT**i) for i in range(level + 1))
    above = sum((end - 1) // FANOUT**i for i in range(level + 1, LEVELS + 1))
    return below + above - 1


def levels_for(leaves: int) -> int:
    """Levels above the leaves until one node remains, at most those of a subtree."""
    levels = 0
    while levels < LEVELS and leaves > FANOUT**levels:
        levels += 1
    return levels


def siblings(log: list[str], place: int, leaves: int, levels: int) -> list[str]:
    """For each level up to the subtree's root, the joined digests before and after the node on the way."""
    out = []
    for level in range(levels):
        own = place // FANOUT**level
        first = own // FANOUT * FANOUT
        last = min(first + FANOUT, -(-leaves // FANOUT**level))
        out.append("".join([log[position(level, i, leaves)] for i in range(first, own)]))
        out.append("".join([log[position(level, i, leaves)] for i in range(own + 1, last)]))
    return out


def fold(node: str, path: list[str]) -> str:
    """The root that follows from a node and the digests before and after it on each level."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        node = joint_hash((before, node, after))
    return node


_SUBTREE = [T.StructField("tree", T.StringType()), T.StructField("block", T.LongType()), T.StructField("count", T.LongType())]


def _builder(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """One subtree from its leaves: its log and, in the leaves' order, what belongs to them."""
    table = table.sort_by("place").combine_chunks()
    count = table.column("count")[0].as_py()
    log = build_log(table.column("node").to_pylist(), levels_for(count))
    member = table.column("member").combine_chunks()
    members = pa.ListArray.from_arrays(pa.array([0, len(member)], pa.int32()), member)
    columns = [pa.array([key[0].as_py()], pa.string()), pa.array([key[1].as_py()], pa.int64()), pa.array([count], pa.int64())]
    return pa.Table.from_arrays([*columns, pa.array([log], pa.list_(pa.string())), members], ["tree", "block", "count", "log", "members"])


def _subtrees(leaves: DataFrame, spark: SparkSession) -> list[DataFrame]:
    """Rounds of builders over leaves (``tree``, ``index``, ``count`` of the tree, ``node``, ``member``).

    Each round has one row per subtree; a tree is complete in the round in
    which it has at most ``BLOCK`` leaves.
    """
    rounds = []
    while True:
        placed = leaves.select("tree", F.floor(F.col("index") / BLOCK).alias("block"), (F.col("index") % BLOCK).alias("place"), "count", "node", "member")
        schema = T.StructType([*_SUBTREE, T.StructField("log", T.ArrayType(T.StringType())), T.StructField("members", T.ArrayType(placed.schema["member"].dataType))])
        built = materialize(placed.groupBy("tree", "block").applyInArrow(_builder, schema), spark, "merkle-log")
        rounds.append(built)
        open_trees = built.where(F.col("count") > BLOCK)
        if not open_trees.take(1):
            return rounds
        leaves = open_trees.select(
            "tree",
            F.col("block").alias("index"),
            F.ceil(F.col("count") / BLOCK).alias("count"),
            F.element_at("log", -1).alias("node"),
            F.col("block").alias("member"),
        )


def _with_members(find: Callable[[dict, list[str]], tuple], found: dict[str, pa.DataType]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: for every leaf of a subtree its member and what ``find`` makes of it and its path."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, subroot, count, log, upper = (batch.column(c)[i].as_py() for c in ("tree", "subroot", "count", "log", "path"))
                members = batch.column("members")[i].values
                levels, leaves = levels_for(count), len(members)
                rows = [find(m, siblings(log, p, leaves, levels) + upper) for p, m in enumerate(members.to_pylist())]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), found.values(), strict=True)]
                same = [pa.array([value] * leaves, pa.string()) for value in (tree, subroot)]
                yield pa.RecordBatch.from_arrays([*same, members, *columns], ["tree", "subroot", "member", *found])

    return explode


def _located(subtrees: DataFrame) -> DataFrame:
    """Every leaf's member with its ``path``."""
    member = subtrees.schema["members"].dataType.elementType.simpleString()
    each = _with_members(lambda _, path: (path,), {"path": pa.list_(pa.string())})
    return subtrees.mapInArrow(each, f"tree string, subroot string, member {member}, path array<string>")


def _placed(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first round's subtrees with the ``path`` of their roots; ``tops`` has that of each whole tree."""
    below = None
    for built in reversed(rounds):
        placed = built.where(F.col("count") <= BLOCK).join(tops, "tree")
        if below is not None:
            upper = _located(below).withColumnRenamed("member", "block")
            placed = placed.unionByName(built.where(F.col("count") > BLOCK).join(upper, ["tree", "block"]))
        below = placed
    return below


def _numbered(leaves: DataFrame, spark: SparkSession) -> DataFrame:
    """Each leaf's ``index`` in its tree by ``order``, and the tree's ``count``, without a task per tree."""
    # Equal leaves are interchangeable; a running number keeps many of them from meeting in one range.
    leaves = materialize(leaves.withColumn("spread", F.monotonically_increasing_id()), spark, "merkle-leaves")
    order = ["order", "node", "spread"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = leaves.repartitionByRange(ranges, "tree", *order).withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, spark, "merkle-ranges")
    here = F.row_number().over(Window.partitionBy("range", "tree").orderBy(*order))
    by_range = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("range", "tree").agg(F.count("*").alias("here")).select(
        "range",
        "tree",
        F.coalesce(F.sum("here").over(by_range), F.lit(0)).alias("before"),
        F.sum("here").over(Window.partitionBy("tree")).alias("count"),
    )
    numbered = ranged.withColumn("place", here).join(counts, ["range", "tree"])
    return numbered.select("tree", (F.col("before") + F.col("place") - 1).alias("index"), "count", "node", "member")


def prove_documents(
    docs: DataFrame,
    leaf: Column,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    copy: Column | None = None,
    whole_paths: bool = True,
) -> DataFrame:
    """A Merkle proof for every row of ``docs``.

    ``leaf`` is a row's digest (see ``leaf_hash``) and ``copy``, if given, that
    of the row as received from elsewhere. Returns one row per input row:
    ``id``, ``leaf``, ``subroot`` (of its source), ``root``, ``path`` (per level
    the joined digests before and after the node on the way up; without
    ``whole_paths`` their joint digest), ``folded_root`` (what follows from the
    copy, or else the leaf, and that path) and ``verified`` (it is the root).

    Leaves of a source are ordered by id, nulls first, then by digest; sources
    bytewise, null first. Rows with the same id are leaves each. An empty table
    gives an empty result; columns that ``leaf`` and ``copy`` do not use are
    ignored.
    """
    spark = docs.sparkSession
    source, ident = F.col(f"`{source_column}`").cast("string"), F.col(f"`{id_column}`")
    member = F.struct(ident.alias("id"), leaf.alias("leaf"), (leaf if copy is None else copy).alias("copy"))
    # Null sorts before every named source, the one with an empty name included.
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"), ident.alias("order"), leaf.alias("node"), member.alias("member"))
    rounds = _subtrees(_numbered(leaves, spark), spark)

    complete = [r.where(F.col("count") <= BLOCK).select("tree", F.element_at("log", -1).alias("node")) for r in rounds]
    subroots = reduce(DataFrame.unionByName, complete)
    sources = subroots.select(F.lit(ALL).alias("tree"), F.col("tree").alias("order"), "node", F.struct("tree", "node").alias("member"))
    over_sources = _subtrees(_numbered(sources, spark), spark)
    top = over_sources[-1].select(F.element_at("log", -1)).first()
    root = F.lit(top[0] if top else None).cast("string")
    above_all = spark.createDataFrame([(ALL, None, [])], "tree string, subroot string, path array<string>")
    tops = _located(_placed(over_sources, above_all)).select("member.tree", F.col("member.node").alias("subroot"), "path")
    tops = materialize(tops, spark, "merkle-sources")

    def prove(row: dict, path: list[str]) -> tuple:
        return path if whole_paths else joint_hash(path), fold(row["copy"], path)

    types = {"path": pa.list_(pa.string()) if whole_paths else pa.string(), "folded_root": pa.string()}
    kind = "array<string>" if whole_paths else "string"
    schema = f"tree string, subroot string, member {leaves.schema['member'].dataType.simpleString()}, path {kind}, folded_root string"
    proved = _placed(rounds, tops).mapInArrow(_with_members(prove, types), schema)
    return proved.select("member.id", "member.leaf", "subroot", root.alias("root"), "path", "folded_root", (F.col("folded_root") == root).alias("verified"))
