"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves, grouped into subtrees. Runs of ``FANOUT`` digests in order are hashed into
one, level by level, until one per subtree remains; the subtrees' digests are then hashed
into the root the same way.

Nodes are stored by content, as digest and children. A proof is found from the root down:
the digits of a leaf's rank say which child to follow, the others are kept, and the parts of
the path are put in reverse. Requests for leaves under one node travel as one, so the top
nodes meet no more requests than the lowest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodmart.llm.common import written

FANOUT = 8


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (hex) of values with their lengths in bytes, so that no two rows read alike; ``-`` is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Manifest:
    """``leaves``: the given rows with ``tree`` and ``rank``; ``records``: ``height, digest,
    children`` of every distinct node; ``trees``: ``tree, height, subroot``, one per group."""

    leaves: DataFrame
    records: DataFrame
    trees: DataFrame
    height: int
    root: str


def _ranked(rows: DataFrame, tree: str, order: Sequence[str], purpose: str) -> DataFrame:
    """``rows`` with ``rank`` from 0 within ``tree`` and its size ``nodes``. Sorted in
    ranges, so that a large tree is spread over tasks."""
    sort = [tree, *order]
    placed = rows.repartitionByRange(*sort).sortWithinPartitions(*sort).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")
    )
    placed = written(placed, purpose)
    parts = placed.groupBy(tree, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    by_tree = Window.partitionBy(tree)
    before = F.sum("_rows").over(by_tree.orderBy("_part")) - F.col("_rows")
    starts = parts.select(
        F.col(tree).alias("_tree"), F.col("_part").alias("_own"), (F.col("_first") - before).alias("_start"),
        F.sum("_rows").over(by_tree).alias("nodes"),
    )
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_own"))
    return placed.join(starts, same).withColumn("rank", F.col("_place") - F.col("_start")).drop(
        "_part", "_place", "_tree", "_own", "_start"
    )


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """From leaves (``tree, rank, nodes, digest``), the records of each height above them
    and the trees' own digests (``tree, height, subroot``)."""
    levels, tops, height = [], [], 0
    while True:
        tops.append(nodes.where("nodes = 1").select("tree", F.lit(height).alias("height"), F.col("digest").alias("subroot")))
        if nodes.where("nodes > 1").isEmpty():
            break
        height += 1
        run = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        up = nodes.where("nodes > 1").groupBy("tree", F.expr(f"rank div {FANOUT}").alias("rank")).agg(
            F.ceil(F.max("nodes") / FANOUT).alias("nodes"), F.transform(run, lambda n: n["digest"]).alias("children")
        )
        nodes = written(up.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-nodes")
        levels.append(nodes.select(F.lit(height).alias("height"), "digest", "children").dropDuplicates(["digest"]))
    trees = tops[0]
    for more in tops[1:]:
        trees = trees.unionByName(more)
    return levels, written(trees, "manifest-trees")


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, whose digests are in column ``leaf``.

    Leaves of a ``group`` ascend by ``order``, nulls first; rows equal in it go by digest,
    so that the root does not depend on how rows are stored. The groups' subtrees ascend by
    ``group``, null first. Without rows the root is empty.
    """
    leaves = _ranked(rows, group, [order, leaf], "manifest-leaves")
    groups = leaves.select(F.col(group).alias("_group"), F.lit(0).alias("_all")).distinct()
    groups = written(_ranked(groups, "_all", ["_group"], "manifest-groups").select("_group", F.col("rank").alias("tree")), "manifest-groups")
    leaves = leaves.join(groups, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    leaves = written(leaves, "manifest-leaves")
    lower, trees = _grown(leaves.select("tree", "rank", "nodes", F.col(leaf).alias("digest")))
    count = trees.count()
    upper, top = _grown(trees.select(
        F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.lit(count).cast("long").alias("nodes"), F.col("subroot").alias("digest")
    ))
    records = rows.sparkSession.createDataFrame([], "height int, digest string, children array<string>")
    for level in lower + [u.withColumn("height", F.col("height") + len(lower)) for u in upper]:
        records = records.unionByName(level)
    root = top.first()
    return Manifest(leaves, written(records, "manifest-records"), trees, len(lower), root["subroot"] if root else "")


def _without(children: Column, at: Column) -> Column:
    """The children left and right of one, as text."""
    left, right = F.slice(children, F.lit(1), at), F.slice(children, at + 2, F.greatest(F.size(children) - at - 1, F.lit(0)))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _descended(front: DataFrame, records: DataFrame) -> DataFrame:
    """Each node's children in its place; the path gains what was not selected at its front."""
    rows = front.join(records.select("digest", "children"), "digest")
    rows = rows.select("*", F.posexplode("children").alias("_at", "_child"))
    return rows.select(
        "tree", (F.col("rank") * FANOUT + F.col("_at")).alias("rank"), F.col("_child").alias("digest"),
        F.concat(F.array(_without(F.col("children"), F.col("_at"))), F.col("path")).alias("path"),
    )


def prove(manifest: Manifest) -> DataFrame:
    """The leaves' rows with ``subroot`` and ``path``: from the leaf up, the digests ``left``
    and ``right`` of it in each run (both empty for a run of one)."""
    spark = manifest.leaves.sparkSession
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    records, trees = manifest.records, manifest.trees
    front = spark.range(1 if manifest.root else 0).select(
        F.lit(0).alias("tree"), F.lit(0).cast("long").alias("rank"), F.lit(manifest.root).alias("digest"), nothing.alias("path")
    )
    for height in range(records.agg(F.max("height")).first()[0] or 0, manifest.height, -1):
        front = _descended(front, records.where(F.col("height") == height))
    starts = front.select(F.col("rank").alias("tree"), "path").join(trees, "tree")
    starts = written(starts, "manifest-paths")
    waiting = starts.select("tree", "height", F.lit(0).cast("long").alias("rank"), F.col("subroot").alias("digest"), "path")
    front = waiting.where(F.col("height") == manifest.height).drop("height")
    for height in range(manifest.height, 1, -1):
        front = _descended(front, records.where(F.col("height") == height))
        front = front.unionByName(waiting.where(F.col("height") == height - 1).drop("height"))
        front = written(front, "manifest-paths")

    # The lowest nodes meet the requests for their leaves, one row for up to FANOUT of them.
    leaves = manifest.leaves.select(
        F.col("tree").alias("_tree"), F.expr(f"rank div {FANOUT}").alias("_run"), (F.col("rank") % FANOUT).cast("int").alias("_at"),
        (F.col("nodes") == 1).alias("_alone"), F.struct(*[c for c in manifest.leaves.columns if c not in ("tree", "rank", "nodes")]).alias("_row"),
    )
    runs = leaves.groupBy("_tree", "_run", "_alone").agg(F.collect_list(F.struct("_at", "_row")).alias("_leaves"))
    lowest = front.join(records.where("height = 1").select("digest", "children"), "digest")
    found = lowest.join(runs.where("not _alone"), (F.col("tree") == F.col("_tree")) & (F.col("rank") == F.col("_run")))
    found = found.select("tree", "path", "children", F.explode("_leaves").alias("_leaf")).select(
        "tree", F.col("_leaf._row").alias("_row"), F.concat(F.array(_without(F.col("children"), F.col("_leaf._at"))), F.col("path")).alias("path")
    )
    alone = waiting.where("height = 0").select("tree", "path").join(leaves.where("_alone").select(F.col("_tree").alias("tree"), "_row"), "tree")
    subroots = trees.select("tree", "subroot")
    return found.unionByName(alone.select("tree", "_row", "path")).join(subroots, "tree").select("_row.*", "subroot", "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; a changed row leads elsewhere."""
    return F.aggregate(path, leaf, lambda digest, p: F.sha2(F.concat(p["left"], digest, p["right"]), 256))
