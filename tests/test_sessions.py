import random

from frames import requests_frame

from trafficlens.operators import reports as R
from trafficlens.operators.sessions import sessionize, sessions

# Hand-made requests: (client_ip, client_port, backend, ts, url).
FIXTURE = [
    ("10.0.0.1", "1001", "B1", 0, "/a"),
    ("10.0.0.1", "1001", "B1", 10, "/a"),
    ("10.0.0.1", "1002", "B1", 1809, "/b"),
    ("10.0.0.1", "1003", "B1", 3609, "/c"),
    ("10.0.0.1", "1004", "B2", 5, "/d"),
    ("10.0.0.1", "1004", "B2", 65, "/e"),
    ("10.0.0.2", "2001", "B1", 20, "/f"),
]


def brute_sessions(rows, gap=1800):
    """Reference sessionizer: a loop over each key's requests in time order."""
    by_key = {}
    for ip, port, backend, ts, url in rows:
        by_key.setdefault((ip, backend), []).append((ts, port, url))
    out = []
    for (ip, backend), reqs in by_key.items():
        reqs.sort()
        current = None
        for ts, port, url in reqs:
            if current is None or ts - current["last"] >= gap:
                if current:
                    out.append(current)
                current = {"ip": ip, "backend": backend, "start": ts, "last": ts, "ports": [], "urls": set()}
            current["last"] = ts
            if ts == current["start"]:
                current["ports"].append(port)
            current["urls"].add(url)
        out.append(current)
    return sorted(
        (s["ip"], s["backend"], min(s["ports"]), s["start"], max(s["last"] - s["start"], 1), len(s["urls"]))
        for s in out
    )


def test_fixture_sessions(spark):
    got = sorted(tuple(r) for r in sessions(requests_frame(spark, FIXTURE)).collect())
    assert got == [
        ("10.0.0.1", "B1", "1001", 0, 1809, 2),
        ("10.0.0.1", "B1", "1003", 3609, 1, 1),
        ("10.0.0.1", "B2", "1004", 5, 60, 2),
        ("10.0.0.2", "B1", "2001", 20, 1, 1),
    ]


def test_fixture_reports(spark):
    s = sessions(requests_frame(spark, FIXTURE))
    avg = R.avg_session_length(s).collect()[0]
    assert avg.sessions == 4 and abs(avg.avg_session_length - 467.75) < 1e-9
    assert R.max_session_length(s).collect()[0][0] == 1809
    assert [tuple(r) for r in R.most_engaged_clients(s).collect()] == [("10.0.0.1:1001", 1809)]
    stats = {r.client_ip: r for r in R.ip_session_stats(s).collect()}
    assert abs(stats["10.0.0.1"].avg_length - 1870 / 3) < 1e-9 and stats["10.0.0.1"].hits == 5
    hits = {r.client_ip: r.avg_url_hits for r in R.avg_url_hits_by_ip(s).collect()}
    assert abs(hits["10.0.0.1"] - 5 / 3) < 1e-9
    cdf = {r.session_length: r.cumulative_share for r in R.session_length_cdf(spark, s).collect()}
    assert len(cdf) == 1810 and cdf[0] == 0 and cdf[1] == 0.5 and cdf[59] == 0.5
    assert cdf[60] == 0.75 and cdf[1808] == 0.75 and cdf[1809] == 1.0
    summary = R.session_summary_row(s).collect()[0]
    assert summary.most_engaged_clients == ["10.0.0.1:1001"]


def test_empty_single_and_tied_inputs(spark):
    empty = sessions(requests_frame(spark, []))
    assert empty.count() == 0
    assert R.avg_session_length(empty).collect()[0].sessions == 0
    assert R.max_session_length(empty).collect()[0][0] is None
    assert R.most_engaged_clients(empty).count() == 0
    assert R.session_length_cdf(spark, empty).count() == 0
    assert R.session_summary_row(empty).collect()[0].most_engaged_clients == []
    single = sessions(requests_frame(spark, [("1.1.1.1", "9", "B", 100, "/")])).collect()
    assert [tuple(r) for r in single] == [("1.1.1.1", "B", "9", 100, 1, 1)]
    tied = requests_frame(spark, [("a", "1", "B", 0, "/"), ("a", "1", "B", 50, "/"), ("b", "2", "B", 7, "/"),
                                  ("b", "3", "B", 7, "/"), ("b", "2", "B", 57, "/")])
    labels = sorted(r.client for r in R.most_engaged_clients(sessions(tied)).collect())
    assert labels == ["a:1", "b:2"]


def test_matches_brute_force_across_day_chunks(spark):
    rng = random.Random(7)
    rows = []
    for key in range(12):
        ts = 86400 * 3 - 5000 + rng.randint(0, 4000)
        for _ in range(rng.randint(1, 60)):
            ts += rng.choice([0, 1, 30, 600, 1799, 1800, 1801, 5000, 86400])
            rows.append((f"10.0.0.{key % 5}", str(rng.randint(1000, 1005)), f"B{key % 3}", ts, f"/u{rng.randint(0, 6)}"))
    got = sorted(tuple(r) for r in sessions(requests_frame(spark, rows)).collect())
    assert got == brute_sessions(rows)


def test_sessionize_partitions_requests_and_ignores_order(spark):
    rng = random.Random(3)
    rows = [("10.1.0.%d" % rng.randint(0, 3), "1", "B", rng.randint(0, 200000), "/x") for _ in range(400)]
    df = requests_frame(spark, rows)
    a = sorted(tuple(r) for r in sessionize(df).collect())
    b = sorted(tuple(r) for r in sessionize(df.orderBy("ts", ascending=False).repartition(7)).collect())
    assert a == b and len(a) == len(rows)


def test_gap_sweep_matches_single_gap_runs(spark):
    rng = random.Random(11)
    rows = [("10.2.0.%d" % rng.randint(0, 4), "1", "B%d" % rng.randint(0, 1), rng.randint(0, 100000), "/")
            for _ in range(300)]
    df = requests_frame(spark, rows)
    sweep = {r.gap_seconds: r for r in R.session_gap_sweep(df).collect()}
    for gap in (60, 600, 1800, 3600):
        ref = brute_sessions(rows, gap)
        assert sweep[gap].sessions == len(ref)
        assert sweep[gap].max_session_length == max(s[4] for s in ref)
        assert abs(sweep[gap].avg_session_length - sum(s[4] for s in ref) / len(ref)) < 1e-9
        within = sum(1 for s in ref if s[4] <= 600) / len(ref)
        assert abs(sweep[gap].share_within_600 - within) < 1e-12


def test_top_k_keeps_ties(spark):
    rows = [(f"10.3.0.{i}", "1", "B", t, "/") for i in range(12) for t in range(1 if i < 11 else 5)]
    top = R.top_clients_by_requests(R.requests_per_client(requests_frame(spark, rows)), 3).collect()
    ranks = sorted((r.rank, r.requests) for r in top)
    assert ranks[0] == (1, 5) and len(top) == 12 and all(r == (2, 1) for r in ranks[1:])
