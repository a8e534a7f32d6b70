"""A manifest of hash trees over a dataset, with proofs for single rows.

A row's leaf is the SHA-256 of its fields. The leaves of each group, in key
order, form a binary tree; the groups' roots form one more tree. A last node
without a partner is hashed alone, so all leaves of a tree are equally deep.

Trees are built in aligned pieces of a power of two leaves at most, each by one
builder. A builder appends its nodes to its segment in the order in which they
are completed (postorder): a node follows its whole subtree. The positions of a
leaf's siblings then follow from subtree sizes alone, so proofs are read from a
segment without storing links. The roots of the pieces are the leaves of the
next tier, until one node is left.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.llm.workers import share_code

TIER_HEIGHT = 12
_DIGEST = 64  # characters of a digest in lower-case hex

# A proof step is the sibling's digest behind the side that it stands on, or empty where a node has no sibling.
LEFT, RIGHT = "<", ">"

# A tier's table: each builder's segment, with the keys of its leaves and its nodes' digests in the order of completion.
SEGMENTS_SCHEMA = "tree string, piece long, leaves long, height int, keys array<string>, nodes string, root string"
_SEGMENTS_ARROW = pa.schema(
    [("tree", pa.string()), ("piece", pa.int64()), ("leaves", pa.int64()), ("height", pa.int32()), ("keys", pa.list_(pa.string())),
     ("nodes", pa.string()), ("root", pa.string())]
)
_PATHS_SCHEMA = "tree string, key string, leaf string, steps array<string>, root string"


def completed_before(leaf: np.ndarray) -> np.ndarray:
    """How many nodes are complete before a leaf is added: 2 leaf - (ones in leaf)."""
    ones = sum((leaf >> bit) & 1 for bit in range(int(leaf.max(initial=0)).bit_length()))
    return 2 * leaf - ones


def positions(height: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Postorder positions of the nodes at ``height`` of a tree over ``leaves`` leaves."""
    first = index << height
    held = np.minimum(first + (1 << height), leaves) - first
    size = sum(-(-held >> level) for level in range(height + 1))
    return completed_before(first) + size - 1


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def append_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of a tree of the given height in the order in which they are completed."""
    log: list[str] = []
    open_: list[list[str]] = [[] for _ in range(height + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        open_[level].append(node)
        if level < height and len(open_[level]) == 2:
            close(level)

    def close(level: int) -> None:
        run, open_[level] = open_[level], []
        add(level + 1, _hash("".join(run)))

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if open_[level]:
            close(level)
    return log


def sibling_steps(log: str, leaves: int, height: int) -> list[list[str]]:
    """The proof steps of every leaf, read from a segment's log."""
    steps = []
    for level in range(height):
        node = np.arange(leaves) >> level
        sibling = node ^ 1
        alone = sibling > (leaves - 1) >> level
        at = positions(level, np.where(alone, node, sibling), leaves)
        side = np.where(sibling < node, LEFT, RIGHT)
        steps.append(["" if a else s + log[_DIGEST * p : _DIGEST * (p + 1)] for a, s, p in zip(alone.tolist(), side.tolist(), at.tolist())])
    return list(map(list, zip(*steps))) if steps else [[] for _ in range(leaves)]


def leaf_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 over the fields, each as its UTF-8 byte count, ``:`` and value, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves (``tree, key, digest``) with their ``place`` in their tree and its number of ``leaves``.

    A sorted write spreads a large tree over many tasks; places follow from the
    counts per task. The table in the shared folder also fixes the order.
    """
    spark, order, path = leaves.sparkSession, ["tree", "key", "digest"], new_output_dir(leaves.sparkSession, "leaves")
    leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("in_tree")
    shifts = (
        stored.groupBy(F.col("tree").alias("in_tree"), F.col("part").alias("in_part"))
        .agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .withColumn("leaves", F.sum("n").over(tree))
        .withColumn("shift", F.sum("n").over(tree.orderBy("in_part")) - F.col("n") - F.col("first"))
    )
    same = F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("part") == F.col("in_part"))
    placed = stored.join(shifts, same)
    return placed.select("tree", F.col("key").cast("string"), "digest", (F.col("row") + F.col("shift")).alias("place"), "leaves")


def _builder(tier_height: int) -> Callable[[pa.Table], pa.Table]:
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        leaves = table["leaves"][0].as_py()
        # A whole tree ends at its root; a piece of a larger one at its full height.
        height = min(tier_height, (leaves - 1).bit_length())
        log = append_log(table["digest"].to_pylist(), height)
        segment = {"tree": table["tree"][0].as_py(), "piece": table["piece"][0].as_py(), "leaves": leaves, "height": height,
                   "keys": table["key"].to_pylist(), "nodes": "".join(log), "root": log[-1]}
        return pa.Table.from_pylist([segment], schema=_SEGMENTS_ARROW)

    return build


def _tiers(spark: SparkSession, path: str) -> list[DataFrame]:
    """The tables of a set of trees, leaves first."""
    count = spark.read.schema("tiers int").json(f"{path}/tiers").first()["tiers"]
    return [spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/{tier}") for tier in range(count)]


def _build_trees(leaves: DataFrame, path: str, tier_height: int) -> DataFrame:
    """Write every tier of the trees over ``leaves``; return ``tree`` and ``root``."""
    spark, nodes, tier, roots = leaves.sparkSession, _placed(leaves), 0, []
    while True:
        pieces = nodes.withColumn("piece", F.shiftright("place", tier_height))
        pieces.groupBy("tree", "piece").applyInArrow(_builder(tier_height), SEGMENTS_SCHEMA).write.parquet(f"{path}/{tier}")
        built = spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/{tier}")
        roots.append(built.where(F.col("leaves") <= 1 << tier_height).select("tree", "root"))
        unfinished = built.where(F.col("leaves") > 1 << tier_height)
        tier += 1
        if unfinished.isEmpty():
            break
        nodes = unfinished.select(
            "tree", F.col("piece").cast("string").alias("key"), F.col("root").alias("digest"), F.col("piece").alias("place"),
            F.shiftright(F.col("leaves") + ((1 << tier_height) - 1), tier_height).alias("leaves"),
        )
    spark.createDataFrame([(tier,)], "tiers int").coalesce(1).write.json(f"{path}/tiers")
    return functools.reduce(DataFrame.unionByName, roots)


def _read_paths(spark: SparkSession, path: str) -> DataFrame:
    """Every leaf of a set of trees with the steps to its tree's root and that root."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                n = len(s["keys"])
                leaf_at = positions(0, np.arange(n), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s["tree"]] * n, pa.string()), pa.array(s["keys"], pa.string()),
                     pa.array([s["nodes"][_DIGEST * p : _DIGEST * (p + 1)] for p in leaf_at.tolist()], pa.string()),
                     pa.array([steps + s["above"] for steps in sibling_steps(s["nodes"], n, s["height"])], pa.list_(pa.string())),
                     pa.array([s["top"]] * n, pa.string())],
                    names=["tree", "key", "leaf", "steps", "root"],
                )

    paths = None
    for segments in reversed(_tiers(spark, path)):
        if paths is None:
            located = segments.select("*", F.array().cast("array<string>").alias("above"), F.col("root").alias("top"))
        else:
            above = paths.select(F.col("tree").alias("in_tree"), F.col("key").cast("long").alias("in_piece"), F.col("steps").alias("above_it"), F.col("root").alias("its_top"))
            same = F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("piece") == F.col("in_piece"))
            located = segments.join(above, same, "left").select(
                *segments.columns, F.coalesce("above_it", F.array().cast("array<string>")).alias("above"), F.coalesce("its_top", "root").alias("top")
            )
        paths = located.mapInArrow(read, _PATHS_SCHEMA)
    return paths


def write_manifest(rows: DataFrame, path: str, tier_height: int = TIER_HEIGHT) -> None:
    """Build the trees over ``tree`` (the group's name), ``key`` and ``digest``, and write their segments to ``path``.

    Leaves ascend by key, equal keys by digest; the groups' roots ascend by
    name. Null keys and names come first. Repeated rows are leaves of their own,
    other columns are ignored, and an empty table gives an empty manifest.
    ``path`` must not exist.
    """
    share_code(rows.sparkSession)
    roots = _build_trees(rows.select("tree", "key", "digest"), f"{path}/groups", tier_height)
    _build_trees(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest")), f"{path}/top", tier_height)


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """For every leaf: ``tree, key`` (as text), ``leaf, subroot, root`` and the proof's ``steps`` from leaf to root."""
    share_code(spark)
    rows = _read_paths(spark, f"{path}/groups").withColumnRenamed("root", "subroot")
    top = _read_paths(spark, f"{path}/top").select(F.col("key").alias("name"), F.col("steps").alias("more"), "root")
    return rows.join(top, F.col("tree").eqNullSafe(F.col("name"))).select("tree", "key", "leaf", "subroot", "root", F.concat("steps", "more").alias("steps"))


def proof_hash(steps: Column | str) -> Column:
    """SHA-256 over the siblings' digests of a proof, leaf to root."""
    steps = F.col(steps) if isinstance(steps, str) else steps
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.substring(s, 2, _DIGEST)), ""), 256)


def folded_root(leaf: Column | str, steps: Column | str) -> Column:
    """The root that a leaf leads to by the steps of a proof."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, _DIGEST)
        return F.sha2(F.when(F.startswith(step, F.lit(LEFT)), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def verify(rows: DataFrame, proofs: DataFrame) -> DataFrame:
    """Check rows (``key, digest``) as they are now against the proofs of a manifest.

    Returns the proofs' columns with ``folded_root`` and
    ``verified``: whether the row leads to the manifest's root. Rows that share
    a key are matched with that key's leaves in the order of their digests.
    Leaves whose row is gone have nulls and are not verified; rows that the
    manifest lacks are left out.
    """
    ordered = Window.partitionBy("key").orderBy("digest")
    now = rows.select(F.col("key").cast("string"), "digest").withColumn("copy", F.row_number().over(ordered))
    known = proofs.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("leaf")))
    now = now.select(F.col("key").alias("now_key"), F.col("copy").alias("now_copy"), "digest")
    matched = known.join(now, F.col("key").eqNullSafe(F.col("now_key")) & (F.col("copy") == F.col("now_copy")), "left")
    folded = matched.select(*proofs.columns, folded_root("digest", F.col("steps")).alias("folded_root"))
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
