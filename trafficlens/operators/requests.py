"""From landed lines to typed requests, and the request-level queries.

Requests are the distinct valid line texts: a redelivered file, a shipper
retry under a new line number, or the same line in two files all give one
request. Validation runs before the de-duplicating shuffle so only valid
text crosses the network, and parsing runs after it so each line is parsed
once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.parsing import (
    epoch_seconds,
    is_valid_line,
    parsed_columns,
    rejection_reason,
)
from trafficlens.operators.common import dealt

# About how many lines one task holds to find repeated ones.
LINES_PER_TASK = 100_000


def parse_access_log(landed: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed requests: one row per distinct valid line text.

    Columns: ts, elb, client_ip, client_port, backend, method, url.
    """
    line = F.col(line_col)
    valid = landed.select(line.alias("_line")).where(is_valid_line(F.col("_line")))
    return dealt(valid, landed.count(), "_line", LINES_PER_TASK).distinct().select(*parsed_columns(F.col("_line")))


def rejected_log_lines(landed: DataFrame) -> DataFrame:
    """Invalid lines with where they came from: one row per distinct (source_file, line_no)."""
    bad = landed.where(~is_valid_line(F.col("line")))
    return bad.dropDuplicates(["source_file", "line_no"]).select(
        "source_file", "line_no", "line", rejection_reason(F.col("line")).alias("reason")
    )


def assert_all_valid(landed: DataFrame) -> None:
    """Strict mode: raise when any line is invalid, naming the first one found."""
    bad = landed.where(~is_valid_line(F.col("line"))).select("source_file", "line_no").limit(1).collect()
    if bad:
        row = bad[0]
        raise ValueError(f"invalid log line {row.source_file}:{row.line_no}")


# Delivered file names: <prefix>/<balancer>/<yyyy>/<mm>/<dd>/<balancer>_<yyyymmddTHHMMZ>_<node ip>_<tag>.log
_FILE_NAME = r"([^/]+)_([0-9]{8}T[0-9]{4}Z)_([^_/]+)_[^_/]+\.log$"


def log_file_inventory(landed: DataFrame) -> DataFrame:
    """Per delivered file: balancer, node, interval end, landing delay, line count and copies.

    One aggregation per file; the copy count comes from a per-(file, line_no)
    pre-aggregate, so no line text is shuffled.
    """
    valid = is_valid_line(F.col("line"))
    per_line = landed.groupBy("source_file", "line_no").agg(
        F.count("*").alias("_copies"),
        F.max("ingest_ts").alias("_ingest_ts"),
        F.min(F.when(valid, epoch_seconds(F.col("line")))).alias("_first_ts"),
        F.max(F.when(valid, epoch_seconds(F.col("line")))).alias("_last_ts"),
    )
    per_file = per_line.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.max("_copies").alias("copies"),
        F.max("_ingest_ts").alias("ingest_ts"),
        F.min("_first_ts").alias("earliest_request_ts"),
        F.max("_last_ts").alias("latest_request_ts"),
    )
    name = F.col("source_file")
    stamp = F.regexp_extract(name, _FILE_NAME, 2)

    def part(start: int, length: int):
        return F.substring(stamp, start, length).try_cast("int")

    interval_end = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), F.lit(0), F.lit("UTC")
    )
    return per_file.select(
        "source_file",
        F.regexp_extract(name, _FILE_NAME, 1).alias("balancer"),
        F.regexp_extract(name, _FILE_NAME, 3).alias("node_ip"),
        interval_end.alias("interval_end"),
        "ingest_ts",
        "lines",
        "copies",
        F.floor((F.unix_micros("ingest_ts") - F.unix_micros(interval_end)) / 1_000_000)
        .cast("long")
        .alias("delay_seconds"),
        "earliest_request_ts",
        "latest_request_ts",
    )


def distinct_clients(requests: DataFrame) -> DataFrame:
    """Every distinct client IP string among valid requests."""
    return requests.select("client_ip").distinct()


def approx_distinct_clients(requests: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL-sketch estimate of distinct client IPs: one pass, fixed-size mergeable sketches per task.

    The sketch keeps an exact coupon list while the cardinality is small and
    has about 0.8% relative error at 2^14 buckets, well inside 5%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", lg_k))
    return requests.agg(estimate.cast("long").alias("distinct_clients"))


def busiest_client(requests: DataFrame) -> DataFrame:
    """One row: the client IP with the most requests, lowest string on ties."""
    counts = requests.groupBy("client_ip").agg(F.count("*").alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc("client_ip")).limit(1).select("client_ip")


def _epoch(value: int | str | _dt.datetime) -> int:
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp())


def client_requests_in_range(
    requests: DataFrame,
    lo: int | str | _dt.datetime,
    hi: int | str | _dt.datetime,
    ip: str | None = None,
) -> DataFrame:
    """URLs one client requested with lo <= ts <= hi, repeats kept.

    ``ip`` defaults to the busiest client, resolved inside the plan as a
    scalar subquery. Bounds and IP enter the plan as typed literals, so the
    filter on ``ts`` is pushed to stored, partitioned requests.
    """
    target = F.lit(ip) if ip is not None else busiest_client(requests).scalar()
    lo_s, hi_s = F.lit(_epoch(lo)).cast("long"), F.lit(_epoch(hi)).cast("long")
    return requests.where((F.col("client_ip") == target) & F.col("ts").between(lo_s, hi_s)).select(
        "client_ip", "url", "ts"
    )


def requests_by_client(requests: DataFrame) -> DataFrame:
    """All requests sorted by client IP, backend and time (a range-partitioned global sort)."""
    return requests.orderBy("client_ip", "backend", "ts")


def requests_by_time(requests: DataFrame) -> DataFrame:
    """All requests sorted by time (a range-partitioned global sort)."""
    return requests.orderBy("ts")


def hourly_backend_errors(landed: DataFrame) -> DataFrame:
    """Per balancer, backend and clock hour: requests, those without an answer, and other server errors.

    Balancers write the backend's status as ``-`` when no backend answered.
    Such lines are no valid requests elsewhere, but count here. Backend ``-``
    holds the requests that the balancer answered itself.
    """
    line = F.col("line")
    # With a 0 in place of the missing status, the usual rule judges the rest of the line.
    with_status = F.regexp_replace(line, r"^((?:\S+ ){8})- ", "$10 ")
    lines = landed.select("line", with_status.alias("_complete")).where(is_valid_line(F.col("_complete"))).select("line").distinct()

    def token(n: int):
        return F.substring_index(F.substring_index(line, " ", n), " ", -1)

    hour = F.floor(epoch_seconds(line) / 3600) * 3600
    status = token(9)
    unanswered = (F.col("backend") == "-") | (status == "-") | status.rlike("^0+$")
    return (
        lines.select(token(2).alias("elb"), token(4).alias("backend"), hour.cast("long").alias("hour_start"), "line")
        .groupBy("elb", "backend", "hour_start")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(unanswered).alias("unanswered"),
            F.count_if(~unanswered & status.rlike("^0*5[0-9][0-9]$")).alias("server_errors"),
        )
    )
