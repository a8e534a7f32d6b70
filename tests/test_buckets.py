import random

from frames import requests_frame

from trafficlens.operators import buckets
from trafficlens.operators.buckets import minute_buckets, minute_metrics

# Hand-made requests: (client, port, backend, ts, url, method).
FIXTURE = [
    ("A", "1", "B1", 10, "/", "GET"),
    ("B", "1", "B1", 69, "/", "POST"),
    ("A", "1", "B1", 70, "/", "GET"),
    ("A", "1", "B2", 100, "/", "PUT"),
    ("A", "1", "B1", 129, "/", "GET"),
    ("B", "1", "B1", 135, "/", "GET"),
    ("C", "1", "B2", 1000, "/", "HEAD"),
    ("C", "1", "B2", 1001, "/", "GET"),
]


def brute_anchors(seconds, width=60):
    anchors, threshold = [], None
    for s in sorted(set(seconds)):
        if threshold is None or s >= threshold:
            anchors.append(s)
            threshold = s + width
    return anchors


def test_anchors_match_sequential_fold_across_days(spark):
    rng = random.Random(5)
    seconds = []
    t = 86400 * 10 - 3000
    while len(seconds) < 2500:
        t += rng.choice([0, 1, 7, 30, 59, 60, 61, 119, 3600, 86400 - 30])
        seconds.append(t)
    rows = [("c%d" % (i % 7), "1", "B", s, "/") for i, s in enumerate(seconds)]
    anchors = brute_anchors(seconds)
    got = {r.ts: r.bucket_start for r in minute_buckets(requests_frame(spark, rows)).collect()}
    import bisect

    for s in seconds:
        assert got[s] == anchors[bisect.bisect_right(anchors, s) - 1]


def test_buckets_partition_requests(spark):
    rng = random.Random(9)
    rows = [("c", "1", "B", rng.randint(0, 500000), "/", rng.choice(["GET", "POST", "get"])) for _ in range(500)]
    m = minute_metrics(requests_frame(spark, rows)).collect()
    assert sum(r.posts + r.gets for r in m) == len(rows)
    assert sum(r.gets for r in m) == sum(1 for r in rows if r[5] == "GET")
    starts = sorted(r.bucket_start for r in m)
    assert all(b - a >= 60 for a, b in zip(starts, starts[1:]))


def test_approximate_metrics_are_exact_when_small(spark):
    df = requests_frame(spark, FIXTURE)
    exact = sorted(tuple(r) for r in minute_metrics(df).collect())
    approx = sorted(tuple(r) for r in minute_metrics(df, approximate=True).collect())
    assert exact == approx


def test_metrics_of_stored_requests_shuffle_them_once(spark, tmp_path):
    rng = random.Random(3)
    rows = [(f"c{rng.randrange(9)}", "1", f"b{rng.randrange(4)}", rng.randrange(4000), "/", rng.choice(["GET", "PUT"]), f"lb{rng.randrange(3)}") for _ in range(600)]
    df = requests_frame(spark, rows)
    df.write.parquet(str(tmp_path / "requests"))
    stored = spark.read.schema(df.schema).parquet(str(tmp_path / "requests"))
    anchors = buckets.second_anchors(stored).persist()
    metrics = buckets.metrics_of_stored(stored, anchors)
    assert metrics.columns == minute_metrics(df).columns
    assert sorted(metrics.collect()) == sorted(minute_metrics(df).collect())
    plan = metrics._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [bucket_start#") == 1 and "RepartitionByExpression [ts#" not in plan


def test_tasks_that_count_requests_grow_with_the_log(spark, monkeypatch):
    rows = [(i * 20, "a", f"10.0.0.{i % 7}", "b", "GET") for i in range(90)]
    df = spark.createDataFrame(rows, "ts long, elb string, client_ip string, backend string, method string")
    expected = sorted(tuple(r) for r in minute_metrics(df).collect())
    monkeypatch.setattr(buckets, "REQUESTS_PER_TASK", 2)
    metrics = minute_metrics(df)
    plan = metrics._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [ts#" in plan and ", 45" in plan
    assert sorted(tuple(r) for r in metrics.collect()) == expected
