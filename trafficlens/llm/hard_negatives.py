"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Inner products are searched exactly, with pruning by length and by coordinate.
Rows are taken in buckets of similar length, longest first. A product of at
least ``t`` bounds the angle between two vectors, and with it each coordinate
of the row's direction. For the anchor's largest coordinates, binary search in
the bucket's sorted coordinate lists gives the rows in range; only rows in all
of these ranges are verified. ``t`` rises as better partners are found.

Anchors and rows meet in tiles, one group each. Tiles grow with the root of the
number of rows, up to a bound, so neither a group nor the number of partial
results gets out of hand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.llm.workers import share_code

POSITIVES = 5
NEGATIVES = 10
# A negative scores between these hundredths of its positive's score.
WINDOW = (30, 90)

ANCHORS_PER_TILE = 2048
ROWS_PER_TILE = 1 << 18
BUCKETS = (256, 4096)  # rows of the first and of the largest length bucket
FOCUS = 3
SLACK = 1e-9  # for rounding in angles

_LEAST = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max


@dataclass
class Vectors:
    ids: np.ndarray
    labels: np.ndarray
    exact: np.ndarray  # whole numbers
    length: np.ndarray
    unit: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, exact: np.ndarray) -> Vectors:
        length = np.sqrt((exact.astype(float) ** 2).sum(axis=1))
        return cls(ids, labels, exact, length, exact / np.maximum(length, 1e-300)[:, None])

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.exact[rows], self.length[rows], self.unit[rows])


def _matrices(tables: list[pa.Table]) -> list[np.ndarray]:
    """The vectors of each table as rows of equal width; shorter vectors end in zeros."""
    columns = [t["vector"].combine_chunks() for t in tables]
    sizes = [np.diff(c.offsets.to_numpy()) for c in columns]
    width = max((int(s.max(initial=0)) for s in sizes), default=0)
    out = []
    for column, size in zip(columns, sizes):
        matrix = np.zeros((len(size), width), np.int64)
        matrix[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        out.append(matrix)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number vectors, by floating point where that is exact."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _ranges(anchors: Vectors, bucket: Vectors, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Focus coordinates of each anchor, and where the feasible values begin and end in the bucket's sorted lists."""
    focus = np.argsort(-np.abs(anchors.unit), axis=1)[:, :FOCUS]
    to_axis = np.arccos(np.clip(np.take_along_axis(anchors.unit, focus, 1), -1, 1))
    apart = np.arccos(np.clip(cosine, -1, 1))[:, None] + SLACK
    low = np.cos(np.minimum(to_axis + apart, np.pi)) - SLACK
    high = np.cos(np.maximum(to_axis - apart, 0)) + SLACK
    lists = np.argsort(bucket.unit, axis=0)
    begin, end = np.zeros_like(focus), np.zeros_like(focus)
    for f in np.unique(focus):
        at, values = focus == f, bucket.unit[lists[:, f], f]
        begin[at] = np.searchsorted(values, low[at], "left")
        end[at] = np.searchsorted(values, high[at], "right")
    return focus, begin, end, lists


def _bucket_pairs(anchors: Vectors, bucket: Vectors, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (anchor, row of the bucket, product); every pair with a product of at least ``least`` is among them."""
    reach = anchors.length * bucket.length.max()
    open_ = np.flatnonzero(least <= reach * (1 + SLACK) + SLACK)
    bounded = open_[(least[open_] > 0) & (reach[open_] > 0)]
    whole = np.setdiff1d(open_, bounded)
    if len(bounded):
        focus, begin, end, lists = _ranges(anchors.take(bounded), bucket, least[bounded] / reach[bounded])
        narrowest = np.argmin(end - begin, axis=1)
        # Where the narrowest range holds most of the bucket, intersecting would cost more than it saves.
        wide = np.take_along_axis(end - begin, narrowest[:, None], 1)[:, 0] * 2 > len(bucket)
        whole = np.r_[whole, bounded[wide]]
        place = np.empty_like(lists)
        np.put_along_axis(place, lists, np.arange(len(bucket))[:, None], 0)
        for k in np.flatnonzero(~wide):
            n = narrowest[k]
            rows = lists[begin[k, n] : end[k, n], focus[k, n]]
            places = place[rows][:, focus[k]]
            rows = rows[((places >= begin[k]) & (places < end[k])).all(axis=1)]
            if len(rows):
                yield np.full(len(rows), bounded[k]), rows, _products(anchors.exact[bounded[k]][None], bucket.exact[rows])[0]
    if len(whole):
        products = _products(anchors.exact[whole], bucket.exact)
        a, rows = np.nonzero(products >= least[whole][:, None])
        yield whole[a], rows, products[a, rows]


def search(anchors: Vectors, rows: Vectors, least: Callable[[], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (anchor, row, product) bucket by bucket; ``least`` is asked anew before each bucket."""
    by_length = np.argsort(-rows.length, kind="stable")
    start, size = 0, BUCKETS[0]
    while start < len(rows):
        members = by_length[start : start + size]
        start, size = start + size, min(2 * size, BUCKETS[1])
        for a, r, products in _bucket_pairs(anchors, rows.take(members), least()):
            yield a, members[r], products


class Best:
    """The first ``limit`` partners of every slot by score, ties by smaller id."""

    def __init__(self, least: np.ndarray, limit: int):
        self.least, self.limit = least.astype(np.int64), limit
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        good = score >= self.least[slot]
        slot, score, ids = (np.r_[old, new[good]] for old, new in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = rank < self.limit
        self.slot, self.score, self.id = slot[kept], score[kept], ids[kept]
        last = rank == self.limit - 1
        self.least[slot[last]] = np.maximum(self.least[slot[last]], score[last])


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        q, x = (Vectors.of(t["vec_id"].to_numpy(), t["label"].to_numpy(), m) for t, m in zip((anchors, rows), _matrices([anchors, rows])))
        found = []
        for label in np.intersect1d(q.labels, x.labels):
            own, same = q.take(q.labels == label), x.take(x.labels == label)
            best = Best(np.full(len(own), _LEAST), count)
            for a, r, score in search(own, same, lambda: best.least):
                other = own.ids[a] != same.ids[r]
                best.add(a[other], score[other], same.ids[r[other]])
            found.append((own.ids[best.slot], best.id, best.score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["anchor_id", "positive_id", "score"])

    return find


def _negatives(count: int, window: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        q, x = (Vectors.of(t["vec_id"].to_numpy(), t["label"].to_numpy(), m) for t, m in zip((anchors, rows), _matrices([anchors, rows])))
        positives = anchors["positives"].to_pylist()
        most = max(map(len, positives), default=0)
        if not most or not len(x):
            return pa.table([np.zeros(0, np.int64)] * 4, names=["anchor_id", "positive", "negative_id", "score"])
        # A slot is one positive of one anchor; missing positives have an empty window.
        low, high = np.full((len(q), most), _MOST), np.full((len(q), most), _LEAST)
        for i, own in enumerate(positives):
            for k, positive in enumerate(own):
                low[i, k], high[i, k] = -(-window[0] * positive["score"] // 100), window[1] * positive["score"] // 100
        low[low > high] = _MOST
        best = Best(low.ravel(), count)
        for a, r, score in search(q, x, lambda: best.least.reshape(low.shape).min(axis=1)):
            other = q.labels[a] != x.labels[r]
            a, ids, score = a[other], x.ids[r[other]], score[other]
            for k in range(most):
                within = score <= high[a, k]
                best.add(a[within] * most + k, score[within], ids[within])
        return pa.table([q.ids[best.slot // most], best.slot % most, best.id, best.score], names=["anchor_id", "positive", "negative_id", "score"])

    return find


def _first(found: DataFrame, keys: list[str], partner: str, limit: int) -> DataFrame:
    """``best``: the first partners of each key by score, ties by id. Every tile sends at most ``limit`` of them."""
    entry = F.struct((-F.col("score")).alias("gap"), F.col(partner).alias("id"))
    best = found.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list(entry)), 1, limit).alias("best"))
    return best.withColumn("best", F.transform("best", lambda e: F.struct(e["id"].alias("id"), (-e["gap"]).alias("score"))))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector`` (array<long>, whose
    products fit a long). An anchor's positives are the first other rows of its
    label by inner product; the negatives of each are the first rows of other
    labels that score within ``window`` hundredths of it. Ties go to the smaller
    id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows with a null take no part, nor do vectors that hold one. Rows that share
    an id count as one anchor (the least label and vector), are no partners of
    each other, and are partners as often as they occur. Vectors of different
    sizes are filled up with zeros. Other columns are ignored; an empty table
    gives an empty one.
    """
    spark = vectors.sparkSession
    share_code(spark)
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    is_anchor = F.coalesce(is_anchor, F.lit(False))
    rows = vectors.where(whole).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", is_anchor.alias("anchor"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    per_tile = min(ROWS_PER_TILE, max(BUCKETS[0], 16 * math.isqrt(counts["rows"])))
    across, down = (max(1, math.ceil(n / size)) for n, size in ((counts["rows"], per_tile), (counts["anchors"], ANCHORS_PER_TILE)))

    def dealt(df: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        """Each row's own place, repeated for all tiles that it has to meet."""
        # Both places are of one type on both sides: equal numbers of different types hash to different partitions.
        placed = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_tiles)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1))))

    def meet(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        left = dealt(anchors, "down", down, "across", across).groupBy("down", "across")
        right = dealt(rows.drop("anchor"), "across", across, "down", down).groupBy("down", "across")
        return left.cogroup(right).applyInArrow(find, schema)

    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = anchors.select(F.col("vec_id").alias("vec_id"), "row.*")
    found = meet(anchors, _positives(positives), "anchor_id long, positive_id long, score long")
    chosen = _first(found, ["anchor_id"], "positive_id", positives).select(F.col("anchor_id").alias("vec_id"), F.col("best").alias("positives"))
    # Used twice, and far smaller than the rows: a table keeps both searches apart.
    path = new_output_dir(spark, "anchors")
    anchors.join(chosen, "vec_id").write.parquet(path)
    chosen = spark.read.parquet(path)
    mined = meet(chosen, _negatives(negatives, window), "anchor_id long, positive long, negative_id long, score long")
    ranked = _first(mined, ["anchor_id", "positive"], "negative_id", negatives)
    named = chosen.select(F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("positive", "its"))
    return ranked.join(named.withColumn("positive", F.col("positive").cast("long")), ["anchor_id", "positive"]).select(
        "anchor_id", F.col("its.id").alias("positive_id"), "its", F.posexplode("best").alias("place", "negative")
    ).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        F.col("its.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
