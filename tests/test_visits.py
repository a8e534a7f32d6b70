"""What clients did last, sessions open at once, and the copy of requests for others. All requests are made up."""

import hashlib
import hmac
import random
from collections import Counter

from frames import requests_frame
from pyspark.sql import functions as F

from trafficlens.operators import concurrency, sharing, visits

DAY = 86400


def test_last_visits_equal_a_plain_loop(spark, tmp_path):
    draw = random.Random(3)
    # The first client never pauses across two midnights; others come and go.
    rows = [("1.1.1.1", "1", "b", t, f"/p{draw.randrange(9)} HTTP/1.1") for t in range(DAY - 9000, 2 * DAY + 9000, 900) for _ in range(2)]
    rows += [(f"2.2.2.{draw.randrange(4)}", "1", draw.choice("bc"), draw.randrange(4 * DAY), f"/q{i} HTTP/1.1") for i in range(300)]
    asked = [(i, draw.choice(["1.1.1.1", "2.2.2.1", "2.2.2.2", "002.2.2.3", "9.9.9.9", "x", None]), draw.choice([None, 5, draw.randrange(5 * DAY)])) for i in range(200)]
    probes = spark.createDataFrame(asked, "probe_id long, ip string, at long").select("probe_id", "ip", F.timestamp_seconds("at").alias("asked_at"))
    path = str(tmp_path / "by-client")
    visits.store_by_client(requests_frame(spark, rows[:5]), path)
    got = {r.probe_id: tuple(r)[2:] for r in visits.last_visits(probes, visits.store_by_client(requests_frame(spark, rows), path)).collect()}

    def expected(ip, at):
        client = "2.2.2.3" if ip == "002.2.2.3" else ip
        visit = []
        for _, _, _, ts, url in sorted((r for r in rows if r[0] == client and (at is None or r[3] <= at)), key=lambda r: r[3]):
            visit = [*visit, (ts, url)] if visit and ts - visit[-1][0] < 1800 else [(ts, url)]
        return (visit[0][0], visit[-1][0], len(visit), max(u for t, u in visit if t == visit[-1][0])) if visit else (None,) * 4

    for i, ip, at in asked:
        assert got[i] == expected(ip, at), (ip, at)


def test_concurrent_sessions_equal_counting_every_second(spark):
    draw = random.Random(4)
    rows = [(draw.choice("ab"), draw.randrange(4000), draw.choice([1, 5, 60, 900])) for _ in range(60)] + [("c", 60, 60), ("c", 120, 300), ("c", 9000, 1)]
    sessions = spark.createDataFrame(rows, "backend string, start_ts long, session_length long")
    got = {(r.backend, r.minute_start): (r.peak_sessions, round(r.avg_sessions * 60), r.started) for r in concurrency.concurrent_sessions(sessions).collect()}
    levels, started = Counter(), Counter()
    for own, start, length in rows:
        for backend in (own, None):
            started[backend, start // 60 * 60] += 1
            levels.update((backend, s) for s in range(start, start + length))
    minutes = {}
    for (backend, second), n in levels.items():
        minutes.setdefault((backend, second // 60 * 60), []).append(n)
    assert got == {k: (max(v), sum(v), started[k]) for k, v in minutes.items()}


def test_shared_requests_hide_addresses_behind_a_keyed_hash(spark):
    rows = [("1.2.3.4", "77", "b", 5, "/a?user=x HTTP/1.1"), ("1.2.3.4", "78", "b", 6, "/b HTTP/1.1"), ("not an address", "1", "b", 6, "/b HTTP/1.1")]
    columns = "ip_start long, ip_end long, loc_id long, country_code string, country string, city string, latitude double, longitude double"
    ranges = spark.createDataFrame([(16909056, 16909311, 1, "FR", "France", "Paris", 1.0, 2.0)], columns)
    for secret in (b"made up for this test", b"long" * 40):
        shared = sharing.shareable_requests(requests_frame(spark, rows), ranges, secret)
        assert shared.columns == ["ts", "elb", "client", "country", "backend", "method", "page"]
        name = {ip: hmac.new(secret, ip.encode(), hashlib.sha256).hexdigest() for ip, *_ in rows}
        got = sorted((r.ts, r.client, r.country, r.page) for r in shared.collect())
        assert got == sorted([(5, name["1.2.3.4"], "France", "/a"), (6, name["1.2.3.4"], "France", "/b"), (6, name["not an address"], None, "/b")])
