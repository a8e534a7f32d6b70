"""The live session report equals the batch report whatever the order, repetition and interruption of files."""

import datetime as dt
import os
import random

import pytest

from trafficlens.config import new_output_dir
from trafficlens.operators.reports import session_summary_row
from trafficlens.operators.requests import parse_access_log
from trafficlens.operators.sessions import sessions
from trafficlens.sources.logs import LOG_LINES_SCHEMA
from trafficlens.streaming import live_report as L

DAY0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def line(second, client, url, backend="10.0.0.1:80"):
    """A made-up log line."""
    time = (DAY0 + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S.000001Z")
    return f'{time} lb {client} {backend} 0 0 0 200 200 0 5 "GET http://x/{url} HTTP/1.1" "ua" - -'


def land(spark, folder, name, lines, landed):
    when = DAY0 + dt.timedelta(seconds=landed)
    spark.createDataFrame([(name, i + 1, text, when) for i, text in enumerate(lines)], LOG_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def drain(spark, folder, out):
    query = L.start(spark, f"{folder}/*", out, max_files=2)
    query.awaitTermination()
    assert query.exception() is None


def rows(df):
    return sorted(map(tuple, df.select(*L.SESSION).collect()))


def test_sessions_wait_until_final_and_late_requests_correct_them(spark):
    folder, out = new_output_dir(spark, "landing"), new_output_dir(spark, "live")
    hour = 3600
    land(spark, folder, "a", [line(0, "1.1.1.1:7", "a"), line(1000, "1.1.1.1:8", "b"), line(5 * hour, "1.1.1.1:9", "c")], hour)
    drain(spark, folder, out)
    assert rows(L.read_published(spark, out)) == []
    land(spark, folder, "b", [line(26 * hour, "2.2.2.2:1", "a")], 26 * hour)
    drain(spark, folder, out)
    backend = "10.0.0.1:80"
    assert rows(L.read_published(spark, out)) == [("1.1.1.1", backend, "7", DAY0.timestamp(), 1000, 2)]
    # Lands later than expected: starts the published session earlier.
    land(spark, folder, "c", [line(-600, "1.1.1.1:3", "b"), line(40 * hour, "3.3.3.3:1", "a")], 40 * hour)
    drain(spark, folder, out)
    want = [("1.1.1.1", backend, "3", DAY0.timestamp() - 600, 1600, 2), ("1.1.1.1", backend, "9", DAY0.timestamp() + 5 * hour, 1, 1)]
    assert rows(L.read_published(spark, out)) == want
    # Sessions are kept in tables; no client is handled by a function of its own.
    assert not os.path.exists(f"{out.removeprefix('file:')}/_checkpoint/state")
    report = spark.read.parquet(f"{out}/report").orderBy("epoch").collect()[-1]
    assert (report.sessions, report.avg_session_length, report.max_session_length, report.most_engaged_clients) == (2, 800.5, 1600, ["1.1.1.1:3"])


@pytest.mark.parametrize("seed", [1, 2])
def test_any_landing_order_gives_the_batch_report(spark, seed):
    draw = random.Random(seed)
    folder, out = new_output_dir(spark, "landing"), new_output_dir(spark, "live")
    made = [line(draw.randrange(4 * 86400), f"1.1.1.{draw.choice([1, 1, 1, 2, 3])}:{draw.randrange(9)}", draw.randrange(6)) for _ in range(600)]
    files = [(f"f{i}", made[i * 100 : i * 100 + 110], draw.randrange(5 * 86400)) for i in range(6)]
    files += [("again", files[2][1], files[2][2])]
    for name, lines, landed in files[:3]:
        land(spark, folder, name, lines, landed)
    drain(spark, folder, out)
    for name, lines, landed in files[3:]:
        land(spark, folder, name, lines + ["not a log line"], landed)
    drain(spark, folder, out)
    batch = sessions(parse_access_log(spark.read.schema(LOG_LINES_SCHEMA).parquet(f"{folder}/*")))
    final = L.finish(spark, out, new_output_dir(spark, "final"))
    assert rows(final.sessions) == rows(batch)
    assert final.summary.collect() == session_summary_row(batch).collect()
    assert final.length_distribution.count() == final.summary.first().max_session_length + 1
