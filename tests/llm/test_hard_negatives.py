"""Hard negatives against scoring every pair, with pruning that bites and with ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm import hard_negatives as H
from trafficlens.llm.queries import hard_negatives_of_anchors


def brute_force(rows, anchors, positives=5, negatives=10):
    """(anchor, positive, rank, negative, positive score, negative score) from (id, label, vector) rows."""
    out = []
    for i, label, q in rows:
        if i not in anchors:
            continue
        scored = [(-sum(a * b for a, b in zip(q, v)), j, other) for j, other, v in rows if j != i]
        for gap, j, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            near = sorted(s for s in scored if s[2] != label and -30 * gap <= -100 * s[0] <= -90 * gap)[:negatives]
            out += [(i, j, k + 1, n, -gap, -score) for k, (score, n, _) in enumerate(near)]
    return sorted(out)


def whole_vectors(table):
    rows = []
    for r in table.collect():
        if r.label is None or r.embedding is None or any(x is None or not np.isfinite(x) for x in r.embedding):
            continue
        label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
        rows.append((r.vec_id, label, [int(np.floor(256 * float(x))) for x in r.embedding]))
    return rows


def test_given_vectors_equal_brute_force(spark, data_dir):
    rows = whole_vectors(spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet"))
    got = sorted(map(tuple, hard_negatives_of_anchors(spark, f"{data_dir}/sf0.001").collect()))
    assert got == brute_force(rows, {r[0] for r in rows if r[0] % 100 == 0})


def clustered(n, seed, spread):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 16)) * 100
    label = draw.integers(0, 3, n)
    vectors = centres[draw.integers(0, 6, n)] * draw.uniform(0.2, 2, (n, 1)) + draw.normal(size=(n, 16)) * spread
    return [(i, int(k), list(map(int, v))) for i, (k, v) in enumerate(zip(label, vectors.round()))]


@pytest.mark.parametrize("spread", [1, 30])
def test_pruned_search_equals_brute_force(spark, monkeypatch, spread):
    verified = []
    products = H._products
    monkeypatch.setattr(H, "_products", lambda a, b: verified.append(len(a) * len(b)) or products(a, b))
    rows = clustered(1500, spread, spread)
    q, x = (H.Vectors.of(*map(np.array, zip(*part))) for part in (rows[:40], rows))
    best = H.Best(np.full(len(q), H._LEAST), 7)
    for a, r, score in H.search(q, x, lambda: best.least):
        best.add(a, score, x.ids[r])
    exact = q.exact @ x.exact.T
    for i in range(len(q)):
        assert best.id[best.slot == i].tolist() == sorted(range(len(x)), key=lambda j: (-exact[i, j], j))[:7]
    assert sum(verified) < len(q) * len(x) * 0.8


def test_tiles_in_separate_partitions_meet(spark, monkeypatch):
    monkeypatch.setattr(H, "BUCKETS", (64, 128))
    monkeypatch.setattr(H, "ROWS_PER_TILE", 100)
    monkeypatch.setattr(H, "ANCHORS_PER_TILE", 10)
    rows = clustered(600, 3, 30)
    frame = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = sorted(map(tuple, H.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()))
    finally:
        spark.conf.set(setting, before)
    assert got == brute_force(rows, set(range(0, 600, 20)))


def test_ties_repeated_rows_nulls_and_odd_vectors(spark):
    odd = [(1, 0, [3, 4]), (2, 0, [3, 4]), (3, 0, [3, 4]), (4, 1, [2, 3]), (5, 1, [2, 3]), (6, 1, [0, 0]), (7, 2, [-3, -4]), (8, 1, [1]), (9, 2, [])]
    lost = [(None, 0, [1, 1]), (10, None, [1, 1]), (11, 0, None), (12, 1, [None, 2])]
    schema = "vec_id long, label long, vector array<long>"
    frame = spark.createDataFrame(odd + lost, schema).selectExpr("*", "1 AS across", "2 AS down", "true AS anchor", "0 AS positives")
    got = sorted(map(tuple, H.mine_hard_negatives(frame, F.lit(True)).collect()))
    assert got == brute_force(odd, set(range(20)))
    twice = H.mine_hard_negatives(frame.union(frame), F.col("vec_id") == 1).collect()
    assert sorted({r.positive_id for r in twice}) == [2, 3] and {r.rank for r in twice} == {1, 2, 3, 4}
    assert H.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_large_components_stay_exact():
    a, b = np.array([[2**30, 1]]), np.array([[2**31, 1]])
    assert H._products(a, b)[0, 0] == 2**61 + 1
