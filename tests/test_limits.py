"""Replaying requests against limits. All requests are made up."""

import random

import pytest
from frames import requests_frame

from trafficlens.operators import limits


def _plain(rows, limit):
    """(requests, refused) of every client, one request after another."""
    result = {}
    for client in {r[0] for r in rows}:
        times = sorted(r[3] for r in rows if r[0] == client)
        credit, last, refused = 60, times[0], 0
        for ts in times:
            credit, last = min(60, credit + ts - last), ts
            if credit * limit >= 60:
                credit -= 60 // limit
            else:
                refused += 1
        result[client] = (len(times), refused)
    return result


def test_refusals_equal_a_plain_loop(spark):
    draw = random.Random(5)
    # The first client never pauses for a minute in three hours, so its hours are chained.
    at, rows = 3000, []
    while at < 3 * 3600:
        rows += [("1.1.1.1", "1", "b", at, "/ HTTP/1.1")] * draw.choice([1, 1, 1, 2, 5, 70])
        at += draw.choice([1, 7, 20, 45, 59])
    rows += [(f"2.2.2.{draw.randrange(6)}", "1", "b", draw.randrange(9000), "/ HTTP/1.1") for _ in range(900)]
    rows += [("3.3.3.3", "1", draw.choice("bc"), 3590 + i // 4, "/ HTTP/1.1") for i in range(80)]
    rows += [("4.4.4.4", "1", "b", 7, "/ HTTP/1.1")]
    seconds = limits.client_seconds(requests_frame(spark, rows)).cache()
    refused = limits.refusals(seconds).cache()
    got = {(r.limit_per_minute, r.client_ip): (r.requests, r.refused) for r in refused.collect()}
    expected = {(n, client): found for n in limits.LIMITS for client, found in _plain(rows, n).items()}
    assert got == {key: found for key, found in expected.items() if found[1]}

    report = {r.limit_per_minute: tuple(r)[1:] for r in limits.limit_report(seconds, refused).collect()}
    for n in limits.LIMITS:
        counts = [r for (limit, _), (_, r) in expected.items() if limit == n]
        assert report[n] == (len(rows), sum(counts), len(counts), sum(c > 0 for c in counts), max(counts))


def test_limits_that_refuse_nothing_have_a_row(spark):
    for rows, counts in (([], (0, 0, 0, 0, 0)), ([("1.1.1.1", "1", "b", 5, "/ HTTP/1.1")] * 2, (2, 0, 1, 0, 0))):
        seconds = limits.client_seconds(requests_frame(spark, rows))
        report = limits.limit_report(seconds, limits.refusals(seconds)).collect()
        assert sorted(r.limit_per_minute for r in report) == list(limits.LIMITS)
        assert {tuple(r)[1:] for r in report} == {counts}
    with pytest.raises(ValueError):
        limits.refusals(seconds, [7])
