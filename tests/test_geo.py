import random

from pyspark.sql import functions as F

from trafficlens.functions.ipv4 import ipv4_canonical, ipv4_to_long
from trafficlens.operators.geo import city_ip_index, country_averages, geolocate_ips, global_averages, ip_profiles
from trafficlens.operators.nearest import nearest_profiles
from trafficlens.operators.predict import predict_ip_sessions


def ip(a, b, c, d):
    return a * 2**24 + b * 2**16 + c * 2**8 + d


RANGE_COLS = "ip_start long, ip_end long, loc_id long, country_code string, country string, city string, " \
             "latitude double, longitude double"


def ranges_frame(spark, rows):
    return spark.createDataFrame(
        [(s, e, i, "CC", country, city, 1.0, 2.0) for i, (s, e, country, city) in enumerate(rows)], RANGE_COLS
    )


def test_ipv4_parsing(spark):
    # Made-up probe addresses covering the accepted and rejected forms.
    cases = [
        (" 10.1.0.20\t", ip(10, 1, 0, 20), "10.1.0.20"),
        ("084.1.2.3", ip(84, 1, 2, 3), "84.1.2.3"),
        ("255.255.255.255", 4294967295, "255.255.255.255"),
        ("256.1.1.1", None, None),
        ("1.2.3", None, None),
        ("", None, None),
        (None, None, None),
        ("2001:db8::1", None, None),
        ("１.2.3.4", None, None),
        ("1.2.3.4\n", None, None),
        ("1.2.3.4.5", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ip string")
    got = df.select(ipv4_to_long(F.col("ip")), ipv4_canonical(F.col("ip"))).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2]) for c in cases]


def fixture_inputs(spark):
    ranges = ranges_frame(
        spark,
        [
            (ip(10, 1, 0, 0), ip(10, 1, 0, 255), "X", "P"),
            (ip(10, 2, 0, 0), ip(10, 2, 0, 255), "X", None),
            (ip(10, 3, 0, 0), ip(10, 3, 0, 255), "X", "Q"),
            (ip(10, 4, 0, 0), ip(10, 4, 0, 255), "Y", "R"),
            (ip(10, 5, 0, 0), ip(10, 5, 0, 255), "Z", "S"),
            (ip(10, 6, 0, 0), ip(10, 6, 0, 255), "Z", None),
            (ip(11, 0, 0, 0), ip(11, 3, 255, 255), "W", "Wide"),
        ],
    )
    stats = spark.createDataFrame(
        [
            ("10.1.0.10", 100.0, 1, 1),
            ("10.1.0.20", 200.0, 2, 1),
            ("10.1.0.90", 600.0, 6, 1),
            ("10.2.0.5", 300.0, 3, 1),
            ("10.4.0.5", 800.0, 13, 1),
            ("10.9.0.9", 50.0, 1, 1),
        ],
        "client_ip string, avg_length double, hits long, sessions long",
    )
    return ranges, stats


def test_prediction_cascade(spark):
    ranges, stats = fixture_inputs(spark)
    profiles = ip_profiles(stats, ranges)
    assert sorted(r.client_ip for r in profiles.collect()) == ["10.1.0.10", "10.1.0.20", "10.1.0.90", "10.2.0.5",
                                                               "10.4.0.5"]
    assert {r.city for r in profiles.collect() if r.client_ip == "10.2.0.5"} == {"NONE"}
    countries = {r.country: (r.avg_length, r.avg_hits) for r in country_averages(profiles).collect()}
    assert countries["X"] == (300.0, 3.0)
    assert tuple(global_averages(profiles).collect()[0])[:2] == (400.0, 5.0)
    probes = [
        ("10.1.0.20", "exact", 200, 2), ("10.1.0.1", "city", 100, 1), ("10.1.0.15", "city", 100, 1),
        ("10.1.0.22", "city", 200, 2), ("10.1.0.200", "city", 600, 6), ("10.2.0.9", "country", 300, 3),
        ("10.3.0.1", "country", 300, 3), ("10.5.0.1", "global", 400, 5), ("10.6.0.1", "global", 400, 5),
        ("10.9.0.1", "global", 400, 5), ("255.255.255.255", "global", 400, 5), ("bad", "global", 400, 5),
        ("11.2.200.1", "global", 400, 5),
    ]
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(probes)], "probe_id long, ip string")
    got = {r.probe_id: (r.tier, r.pred_length, r.pred_hits) for r in predict_ip_sessions(df, profiles, ranges).collect()}
    assert got == {i: (p[1], float(p[2]), float(p[3])) for i, p in enumerate(probes)}


def test_range_join_covers_both_ends_and_wide_blocks(spark):
    ranges, _ = fixture_inputs(spark)
    probes = spark.createDataFrame(
        [(1, "11.0.0.0"), (2, "11.3.255.255"), (3, "11.2.7.7"), (4, "11.4.0.0"), (5, "10.1.0.255")],
        "probe_id long, ip string",
    )
    got = {r.probe_id: r.city for r in geolocate_ips(probes, ranges).collect()}
    assert got == {1: "Wide", 2: "Wide", 3: "Wide", 4: None, 5: "P"}
    plan = geolocate_ips(probes, ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_nearest_matches_brute_force_across_prefixes(spark):
    rng = random.Random(21)
    cities = ["Alpha", "Beta", "Gamma"]
    profiles = []
    seen = set()
    for _ in range(150):
        n = rng.randint(ip(20, 0, 0, 0), ip(20, 12, 0, 0))
        if n in seen:
            continue
        seen.add(n)
        profiles.append((rng.choice(cities), f"{n >> 24}.{(n >> 16) & 255}.{(n >> 8) & 255}.{n & 255}", float(n % 97), n % 13))
    targets = [(rng.choice(cities + ["Delta"]), rng.randint(ip(19, 250, 0, 0), ip(20, 14, 0, 0))) for _ in range(300)]
    pdf = spark.createDataFrame(profiles, "city string, client_ip string, avg_length double, hits long")
    tdf = spark.createDataFrame(targets, "city string, ip_num long").distinct()
    got = {(r.city, r.ip_num): (r.neighbor_ip, r.distance) for r in nearest_profiles(tdf, pdf).collect()}
    for city, n in set(targets):
        cands = [(abs(n - ip(*map(int, p[1].split(".")))), ip(*map(int, p[1].split("."))), p[1]) for p in profiles
                 if p[0] == city]
        if not cands:
            assert (city, n) not in got
            continue
        d, _, name = min(cands)
        assert got[(city, n)] == (name, d)


def test_city_rank_is_dense_per_city(spark):
    rows = [("A", f"30.{i // 3}.0.{i}", 1.0, 1) for i in range(0, 30)] + [("B", "1.1.1.1", 1.0, 1)]
    profiles = spark.createDataFrame(rows, "city string, client_ip string, avg_length double, hits long")
    got = sorted((r.city, r.city_rank, r.ip_num) for r in city_ip_index(profiles).collect())
    a = [g for g in got if g[0] == "A"]
    assert [g[1] for g in a] == list(range(1, 31))
    assert [g[2] for g in a] == sorted(g[2] for g in a)
