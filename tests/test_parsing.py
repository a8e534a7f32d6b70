from pyspark.sql import functions as F

from trafficlens.operators import requests
from trafficlens.operators.requests import hourly_backend_errors, log_file_inventory, parse_access_log, rejected_log_lines
from trafficlens.sources.logs import LOG_LINES_SCHEMA, log_lines

# Made-up log lines for the test: two valid requests and the usual kinds of malformed line.
LINES = [
    '2026-05-11T14:32:07.250000Z storefront 198.51.100.24:40112 10.8.3.15:80 0.004 0.118 0.003 200 200 312 5120 "GET https://store.example.org/items/42?ref=mail HTTP/1.1" "curl/8.5" ECDHE-RSA-AES256 TLSv1.3',
    '2026-05-11T14:33:40.000500Z storefront 198.51.100.24:40977 - -1 -1 -1 503 0 88 0 "PUT https://store.example.org/basket HTTP/2.0" "-" - -',
    '2026-05-11T14:33:41.100000Z storefront 198.51.100.60:2201 10.8.3.15:80 0.2 0.3 0.2 - - 0 0 "- - - " "-" - -',
    '2026-05-11T14:33:42.100000Z storefront 2001:db8:5::9:8443 10.8.3.15:80 0.2 0.3 0.2 200 200 0 17 "HEAD https://store.example.org/ HTTP/1.1" "-" - -',
    'yesterday storefront 198.51.100.61:2202 10.8.3.15:80 0.2 0.3 0.2 200 200 0 17 "HEAD https://store.example.org/ HTTP/1.1" "-" - -',
    '2026-02-30T14:33:43Z storefront 198.51.100.61:2203 10.8.3.15:80 0.2 0.3 0.2 200 200 0 17 "GET / HTTP/1.1" "-" - -',
    '',
    '2026-05-11T14:33:44Z\tstorefront\t198.51.100.61:2204 10.8.3.15:80 0.2 0.3 0.2 200 200 0 17 "GET / HTTP/1.1"',
    '2026-05-11T14:33:45.5Z storefront 198.51.100.61:2205 10.8.3.15:80 0.2 0.3 0.2 200 502 3',
]
FIRST = 1778509927  # epoch seconds of the first line


def landed(spark, lines, file="lb-logs/storefront/2026/05/11/storefront_20260511T1435Z_10.9.0.2_k7.log"):
    rows = [(file, i + 1, line, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def test_valid_lines_parse_to_requests(spark):
    rows = sorted(parse_access_log(landed(spark, LINES)).collect(), key=lambda r: r.ts)
    assert [tuple(r) for r in rows] == [
        (FIRST, "storefront", "198.51.100.24", "40112", "10.8.3.15:80", "GET", "https://store.example.org/items/42?ref=mail HTTP/1.1"),
        (FIRST + 93, "storefront", "198.51.100.24", "40977", "-", "PUT", "https://store.example.org/basket HTTP/2.0"),
    ]


def test_epoch_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = [r.ts for r in parse_access_log(landed(spark, LINES[:1])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ts == [FIRST]


def test_every_line_is_parsed_or_rejected_once(spark):
    df = landed(spark, LINES)
    rejected = rejected_log_lines(df).collect()
    assert sorted(r.line_no for r in rejected) == [3, 4, 5, 6, 7, 8, 9]
    assert all(r.reason for r in rejected)
    reasons = {r.line_no: r.reason for r in rejected}
    assert reasons[7] == "empty" and reasons[4] == "client"


def test_repeated_lines_and_redelivery_give_one_request(spark):
    doubled = landed(spark, LINES[:2] + LINES[:1])
    redelivered = doubled.unionByName(doubled)
    assert parse_access_log(redelivered).count() == 2
    assert log_lines(redelivered).count() == 3
    assert rejected_log_lines(redelivered).count() == 0


def test_file_inventory(spark):
    df = landed(spark, LINES).withColumn("ingest_ts", F.lit("2026-05-11 14:37:30.5").cast("timestamp"))
    row = log_file_inventory(df.unionByName(df)).collect()[0]
    assert row.balancer == "storefront" and row.node_ip == "10.9.0.2"
    assert row.lines == len(LINES) and row.copies == 2
    assert row.delay_seconds == 150
    assert (row.earliest_request_ts, row.latest_request_ts) == (FIRST, FIRST + 93)


def request_line(request, status="200", backend="10.8.3.15:80", minute=1, port=5000):
    """A made-up line with the given quoted request, backend status, backend and minute."""
    return f'2026-05-11T14:{minute:02d}:00Z storefront 198.51.100.70:{port} {backend} 0.1 0.1 0.1 200 {status} 0 1 {request} "-" - -'


def test_request_ends_at_its_closing_quote(spark):
    lines = [
        request_line('"GET /a"'),  # two tokens; the next quoted field must not supply the third
        request_line('"GET /say?q="hi"&x=1 HTTP/1.1"'),
        request_line('"GET /b HTTP/1.1 extra"'),
        request_line('"GET /c HTTP/1.1"')[: -len(' "-" - -')],
    ]
    assert sorted(r.url for r in parse_access_log(landed(spark, lines)).collect()) == ['/c HTTP/1.1', '/say?q="hi"&x=1 HTTP/1.1']
    assert sorted(r.line_no for r in rejected_log_lines(landed(spark, lines)).collect()) == [1, 3]


def test_hourly_backend_errors(spark):
    get = '"GET / HTTP/1.1"'
    lines = [request_line(get, status, minute=m) for m, status in enumerate(["200", "-", "0", "503", "404"])]
    lines += [request_line(get, "504", backend="-"), lines[3], request_line('"GET /"', "503"), "-"]
    rows = {r.backend: r for r in hourly_backend_errors(landed(spark, lines)).collect()}
    assert {b: (r.requests, r.unanswered, r.server_errors) for b, r in rows.items()} == {"10.8.3.15:80": (5, 2, 1), "-": (1, 1, 0)}
    assert {r.hour_start for r in rows.values()} == {FIRST // 3600 * 3600}


def test_file_names_of_another_form_are_listed(spark):
    row = log_file_inventory(landed(spark, LINES, file="copy of a log")).collect()[0]
    assert row.interval_end is None and row.lines == len(LINES)


def test_tasks_that_find_repeated_lines_grow_with_the_log(spark, monkeypatch):
    df = landed(spark, LINES)
    expected = sorted(tuple(r) for r in parse_access_log(df).collect())
    monkeypatch.setattr(requests, "LINES_PER_TASK", 0.1)
    parsed = parse_access_log(df)
    assert f", {len(LINES) * 10}" in parsed._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert sorted(tuple(r) for r in parsed.collect()) == expected
