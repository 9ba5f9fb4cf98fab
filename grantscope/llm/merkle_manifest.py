"""A Merkle manifest of a dataset: one root digest that vouches for every row, and proofs.

Every row is a leaf, the SHA-256 of its fields. The leaves of a group, in key order, are
hashed in runs of ``FAN`` until one node is left, the group's subroot; subroots are hashed
the same way into the root. A changed, missing or added row changes the root, and the
siblings along one path are enough to check a single row against it.

Only one level in ``STRIDE`` is stored. A proof needs the levels between too: for each
aligned subtree they are computed again from its stored nodes, at most ``FAN ** STRIDE``,
give their siblings and are dropped. So no task holds more than one subtree at a time,
however many rows a group has.

Nulls are fields of their own, distinct from empty texts; a null group comes first. Rows with
equal keys are ordered by digest. Fields are hashed whole, of any length. Only the named
columns count: others may have any name and are ignored. An empty dataset has no rows, no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.tables import broadcast_if_small, stored
from grantscope.operators.ranking import with_rank

FAN = 8
STRIDE = 3
PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its byte count, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _levels(nodes: Column, height: Column) -> Column:
    """``nodes`` and the ``height`` levels above them."""

    def add(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.size(below) - 1, F.lit(FAN))
        return F.concat(levels, F.array(F.transform(runs, lambda i: digest(F.array_join(F.slice(below, i + 1, FAN), "")))))

    return F.aggregate(F.array_repeat(F.lit(0), height), F.array(nodes), add)


def _subtrees(level: DataFrame, carry: list[str] = ()) -> DataFrame:
    """The aligned subtrees over a stored level, with the levels up to the next stored one.

    A tree stops at one node, so a small one has fewer levels.
    """
    height = F.lit(0)
    for h in range(STRIDE):
        height = F.when(F.col("size") > FAN**h, h + 1).otherwise(height)
    rows = level.withColumn("place", F.col("place").cast("long")).groupBy(
        "tree", "size", F.floor(F.col("place") / FAN**STRIDE).alias("place")
    )
    members = rows.agg(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "node", *carry))).alias("members"))
    return members.withColumn("height", height).withColumn("levels", _levels(F.col("members.node"), F.col("height")))


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels over ``leaves`` (``tree, size, place, node``), lowest first.

    ``size`` is the number of nodes that the tree has on the level, ``place`` counts from 0.
    """
    levels = [leaves]
    while not levels[-1].where("size > 1").isEmpty():
        top = F.element_at(F.element_at("levels", -1), 1)
        above = F.ceil(F.col("size") / FAN**STRIDE)
        level = _subtrees(levels[-1].where("size > 1")).select("tree", above.alias("size"), "place", top.alias("node"))
        levels.append(stored(level, "merkle-level"))
    return levels


def tree_tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, node``: the top of every tree."""
    tops = levels[0].where("size = 1").select("tree", "node")
    for level in levels[1:]:
        tops = tops.union(level.where("size = 1").select("tree", "node"))
    return tops


def _siblings(levels: Column, height: Column, at: Column) -> Column:
    """What stands before and after a node and its ancestors in their runs, level by level."""

    def around(nodes: Column, level: Column) -> Column:
        own = F.floor(at / F.pow(F.lit(FAN), level)).cast("int")
        own, first = own + 1, own - own % FAN + 1
        before, after = F.slice(nodes, first, own - first), F.slice(nodes, own + 1, first + FAN - 1 - own)
        return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))

    return F.transform(F.slice(levels, 1, height), around)


def prove(levels: list[DataFrame], above: DataFrame, carry: list[str] = ()) -> DataFrame:
    """``tree, place, node, path`` and ``carry`` of every leaf; ``above`` holds each tree's path from its top."""
    above = broadcast_if_small(above.select("tree", F.col("path").alias("rest")), rows=10_000)
    paths = None
    for depth in range(len(levels) - 1, -1, -1):
        kept = list(carry) if depth == 0 else []
        tops = levels[depth].where("size = 1").join(above, "tree").select("tree", "place", "node", F.col("rest").alias("path"), *kept)
        if paths is not None:
            upper = paths.select("tree", "place", F.col("path").alias("rest"))
            trees = _subtrees(levels[depth].where("size > 1"), kept).join(upper, ["tree", "place"])
            path = F.transform(
                "members",
                lambda m, i: F.struct(m.alias("m"), F.concat(_siblings(F.col("levels"), F.col("height"), i), F.col("rest")).alias("path")),
            )
            leaves = trees.select("tree", F.explode(path).alias("leaf")).select("tree", "leaf.m.*", "leaf.path")
            tops = tops.union(leaves.select("tree", F.col("at").alias("place"), "node", "path", *kept))
        paths = stored(tops, "merkle-paths") if depth else tops
    return paths


def _planted(rows: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their places, from ``rows`` of ``tree`` and ``node`` that sort by ``order``."""
    ranked = stored(with_rank(rows, [F.col("tree"), *map(F.col, order), F.col("node")], "_rank"), "merkle-leaves")
    trees = ranked.groupBy("tree").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("size"))
    placed = ranked.join(broadcast_if_small(stored(trees, "merkle-trees")), "tree")
    return placed.withColumn("place", F.col("_rank") - F.col("_first")).drop("_rank", "_first")


def dataset_manifest(docs: DataFrame, key: str, group: str, fields: list[str], carry: list[str] = ()) -> DataFrame:
    """Every row's leaf, subroot, root and proof: ``key, leaf, subroot, root, path`` and ``carry``.

    ``path`` lists, from the leaf to the root, the joined digests before and after the node.
    """
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.struct(F.col(key).alias("key"), *[F.col(c) for c in carry]).alias("row"),
        row_digest(*[F.col(f) for f in fields]).alias("node"),
    )
    rows = stored(rows.withColumn("key", F.col("row.key")), "merkle-rows")
    groups = grow(_planted(rows, ["key"]).drop("key"))
    subroots = stored(tree_tops(groups), "merkle-subroots")
    crown = grow(_planted(subroots.select(F.lit("").alias("tree"), "node", F.col("tree").alias("name")), ["name"]))
    top = tree_tops(crown).select(F.lit("").alias("tree"), F.col("node").alias("root"))
    ends = prove(crown, top.select("tree", F.array().cast(PATH).alias("path")), ["name"])
    ends = stored(ends.select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "path"), "merkle-subroot-paths")
    proofs = prove(groups, ends, ["row"])
    tops = broadcast_if_small(ends.select("tree", "subroot"), rows=10_000)
    return proofs.join(tops, "tree").crossJoin(F.broadcast(top.select("root"))).select(
        F.col("row.key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "path", *[F.col(f"row.{c}") for c in carry]
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, run: digest(F.concat(run["before"], node, run["after"])))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a proof in order."""
    return digest(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""))
