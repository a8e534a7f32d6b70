"""Merging landing dates one by one: the store always equals a recomputation, and the changes add up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.operators.requests import parse_access_log
from trafficlens.operators.sessions import in_slots, session_bounds, sessions
from trafficlens.plans import session_store as S
from trafficlens.sources.logs import LOG_LINES_SCHEMA

DAY0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def rows(df):
    return {(r.client_ip, r.backend, r.start_ts): (r.client_port, r.session_length, r.url_hits) for r in df.collect()}


def test_every_merge_equals_a_recomputation(spark):
    draw, lines = random.Random(6), []
    for i in range(900):  # made-up log lines, some of which land a day or two late
        second = draw.randrange(3 * 86400)
        time = (DAY0 + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%SZ")
        client = draw.choice(["1.1.1.1", "1.1.1.1", "1.1.1.2", "1.1.1.3"])
        text = f'{time} lb {client}:{draw.randrange(9)} b:{draw.randrange(2)} 0 0 0 200 200 0 5 "GET /{draw.randrange(7)} HTTP/1.1" "ua" - -'
        lines.append(("f", i, text, DAY0 + dt.timedelta(seconds=second + draw.choice([60, 60, 60, 90_000, 180_000]))))
    landed = spark.createDataFrame(lines + lines[:200], LOG_LINES_SCHEMA).persist()
    store, table = new_output_dir(spark, "store"), {}
    for date in S.landing_dates(landed):
        S.merge_landed(landed, date, store)
        so_far = landed.where(F.col("ingest_ts") < F.lit(dt.datetime.combine(date + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
        want = rows(sessions(parse_access_log(so_far)))
        assert rows(S.read_sessions(spark, store)) == want
        for r in S.read_merges(spark, store).where(F.col("landed_date") == date).collect():
            key, values = (r.client_ip, r.backend, r.start_ts), (r.client_port, r.session_length, r.url_hits)
            if r.change == "removed":
                assert table.pop(key) == values
            else:
                assert (key in table) == (r.change == "changed") and table.get(key) != values
                table[key] = values
        assert table == want
    merges = sorted(map(str, S.read_merges(spark, store).collect()))
    S.merge_landed(landed, date, store)
    assert rows(S.read_sessions(spark, store)) == want and sorted(map(str, S.read_merges(spark, store).collect())) == merges


def test_requests_are_moved_once_to_count_slots_and_urls(spark):
    made = [("1.1.1.1", "b", str(i % 7), i * 60, f"/{i % 5}") for i in range(300)]
    requests = spark.createDataFrame(made, "client_ip string, backend string, client_port string, ts long, url string")
    bounds, visits = session_bounds(in_slots(requests))
    plan = visits._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in bounds.collect()] == [("1.1.1.1", "b", 0, 299 * 60, "0")] and visits.count() == 10 * 5
