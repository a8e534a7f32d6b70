"""What the batch jobs and streams promise: outputs replaced or refused, late and repeated files, one pass over the raw log."""

import datetime as dt

import pytest

from frames import requests_frame
from trafficlens.functions.parsing import is_valid_line
from trafficlens.operators.buckets import minute_metrics
from trafficlens.operators.requests import parse_access_log
from trafficlens.operators.reports import client_port_churn
from trafficlens.operators.sessions import sessionize, sessions
from trafficlens.plans import jobs, queries, session_store
from trafficlens.sources.logs import LOG_LINES_SCHEMA
from trafficlens.streaming import jobs as streams

MIDNIGHT = dt.datetime(2026, 5, 12, tzinfo=dt.timezone.utc)


def line_at(seconds, path="/"):
    """A made-up valid line so many seconds after midnight."""
    at = (MIDNIGHT + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return f'{at} lb 198.51.100.9:7000 10.8.3.15:80 0.1 0.1 0.1 200 200 0 1 "GET {path} HTTP/1.1" "-" - -'


def landed(spark, lines, landed_at=MIDNIGHT, name="lb-logs/lb/2026/05/12/lb_20260512T0005Z_10.9.0.2_a.log"):
    return spark.createDataFrame([(name, i + 1, line, landed_at) for i, line in enumerate(lines)], LOG_LINES_SCHEMA)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_clears_buckets_that_late_requests_remove(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    waves = [[line_at(10)], [line_at(-20)], [line_at(300), line_at(-20)]]
    for wave, lines in enumerate(waves):
        landed(spark, lines, name=f"f{wave}").coalesce(1).write.mode("append").parquet(landing)
        run(streams.minute_metrics_stream(spark, landing, out))  # each run resumes from the checkpoint
        seen = [line for past in waves[: wave + 1] for line in past]
        expected = minute_metrics(parse_access_log(landed(spark, seen)))
        assert sorted(streams.read_output(spark, out, expected.columns).collect()) == sorted(expected.collect())


def test_clock_minutes_of_an_hour_are_one_file(spark, tmp_path):
    """However many tasks counted them. A table of many small files costs more to write than to count."""
    landing, out, coalesce = str(tmp_path / "landing"), str(tmp_path / "out"), "spark.sql.adaptive.coalescePartitions.enabled"
    landed(spark, [line_at(60 * i) for i in range(90)] + ["broken"]).coalesce(1).write.parquet(landing)
    spark.conf.set(coalesce, "false")
    try:
        run(streams.clock_minute_stream(spark, landing, out))
    finally:
        spark.conf.unset(coalesce)
    minutes = streams.read_output(spark, out, ["minute_start", "requests", "clients"])
    assert len(minutes.inputFiles()) == 2
    start = int(MIDNIGHT.timestamp())
    assert sorted(tuple(r) for r in minutes.collect()) == [(start + 60 * i, 1, 1) for i in range(90)]


def test_sessions_stream_touches_only_sessions_that_a_batch_changes(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    waves = [[line_at(10), line_at(9000)], [line_at(9100)]]
    for wave, lines in enumerate(waves):
        landed(spark, lines, name=f"f{wave}").coalesce(1).write.mode("append").parquet(landing)
        run(streams.sessions_stream(spark, landing, out))
    expected = sessions(parse_access_log(landed(spark, sum(waves, []))))
    assert sorted(streams.read_sessions(spark, out).collect()) == sorted(expected.collect())
    second = session_store.read_log(spark, f"{out}/output").where("merge = 1").collect()
    assert sorted((r.n, r.session_length) for r in second) == [(-1, 1), (1, 100)]


def test_stream_keeps_one_reject_and_request_of_a_file_landed_twice(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for day in (0, 1):
        landed(spark, [line_at(5), "broken"], MIDNIGHT + dt.timedelta(days=day)).coalesce(1).write.mode("append").parquet(landing)
        run(streams.ingest_stream(spark, landing, out))
    requests, rejects = streams.read_ingested(spark, out)
    assert requests.count() == 1 and [(r.line_no, r.line) for r in rejects.collect()] == [(2, "broken")]


def test_a_streamed_batch_checks_every_line_once(spark, tmp_path, monkeypatch):
    checks = []
    monkeypatch.setattr(streams, "is_valid_line", lambda line: checks.append(line) or is_valid_line(line))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    landed(spark, [line_at(5), line_at(5), "broken", line_at(7)]).coalesce(1).write.parquet(landing)
    run(streams.ingest_stream(spark, landing, out))
    requests, rejects = streams.read_ingested(spark, out)
    assert len(checks) == 1
    assert requests.count() == 2 and [(r.line_no, r.line) for r in rejects.collect()] == [(3, "broken")]


def test_ingest_replaces_outputs_and_strict_mode_writes_nothing(spark, tmp_path):
    good, bad, out = str(tmp_path / "good"), str(tmp_path / "bad"), str(tmp_path / "out")
    landed(spark, [line_at(1), line_at(2)]).write.parquet(good)
    landed(spark, [line_at(1), "broken"]).write.parquet(bad)
    with pytest.raises(ValueError, match=":2"):
        jobs.ingest_access_logs(spark, bad, out, strict=True)
    assert not (tmp_path / "out").exists()
    for source, requests, rejects in ((good, 2, 0), (bad, 1, 1), (bad, 1, 1)):
        result = jobs.ingest_access_logs(spark, source, out)
        assert jobs.read_requests_table(spark, result.requests_path).count() == requests
        assert spark.read.parquet(result.rejects_path).count() == rejects


def test_profiles_are_never_overwritten(spark, data_dir, tmp_path):
    tables = [f"{data_dir}/sf0.001/{t}.parquet" for t in ("lb_log_lines", "geo_blocks", "geo_locations")]
    path = str(tmp_path / "profiles")
    before = sorted(jobs.build_ip_profiles(spark, *tables, path).profiles.collect())
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        jobs.build_ip_profiles(spark, *tables, path)
    assert sorted(jobs.read_profiles(spark, path).collect()) == before


def test_raw_log_is_scanned_once_or_not_at_all(spark, data_dir):
    """One-pass queries read the log in their own plan; others read a table of parsed requests."""
    base = f"{data_dir}/sf0.001"

    def raw_scans(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [source_file")

    for name in ("parse_access_log", "distinct_clients", "requests_by_client", "requests_by_time", "hourly_backend_errors"):
        assert raw_scans(getattr(queries, name)(spark, base)) == 1, name
    for name in ("sessions", "client_session_summary", "minute_metrics", "client_requests_in_range"):
        assert raw_scans(getattr(queries, name)(spark, base)) == 0, name


def test_client_port_churn(spark):
    rows = [("a", p, "b1", t, "/") for p, t in (("1", 0), ("2", 5), ("2", 9), ("", 12), ("7", 5000))] + [("z", "080", "b1", 0, "/"), ("z", "80", "b2", 0, "/")]
    found = {r.client_ip: tuple(r)[1:] for r in client_port_churn(sessionize(requests_frame(spark, rows))).collect()}
    assert found == {"a": (5, 2, 2.0, 3), "z": (2, 2, 1.0, 1)}
