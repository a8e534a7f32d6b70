"""Anchored 60-second buckets and the per-bucket traffic metrics.

Buckets are anchored on requests, not on the clock: the first anchor is the
earliest request second, and each next anchor is the earliest request second
at least 60 s after the current anchor. Each anchor depends on the one
before, so clock windows (``window(ts, '1 minute')``) give wrong buckets and
the chain has to be folded in time order.

Scale design. Only distinct request seconds matter (at most 86,400 a day,
whatever the traffic). The fold is split by UTC day:

1. For each day, and for each of the 60 possible ways the chain can enter
   it (the previous anchor's threshold falls 0..59 s into the day), a
   vectorized pass finds where the chain leaves the day. Days run in
   parallel, one ``applyInPandas`` group per day.
2. The 60-entry transition of each day is chained across days in order: a
   fold over one small row per day, done with Spark's ``aggregate``.
3. Each day is folded once more from its true entry, giving the anchor of
   every distinct second, and requests join to it on ``ts``.

The fold itself is sequential, which built-in expressions cannot run
efficiently over tens of thousands of elements; it is the one place that
uses pandas, on bounded per-day groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.common import broadcast_if_small, dealt

BUCKET_SECONDS = 60
DAY = 86400
# HLL sketch size (2^14 buckets): about 0.8% relative error, exact coupon lists while small.
SKETCH_LG_K = 14
# About how many requests one task counts at once.
REQUESTS_PER_TASK = 100_000


def _day_exits(width: int, day_seconds: int):
    """applyInPandas function: for one day, the exit offset for every entry offset.

    Self-contained (only numpy and pandas), so it ships to Python workers by value.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        day = int(pdf["day"].iloc[0])
        seconds = np.unique(pdf["ts"].to_numpy(dtype=np.int64))
        day_start = day * day_seconds
        next_start = day_start + day_seconds
        n = len(seconds)
        nxt = np.searchsorted(seconds, seconds + width, side="left")
        # last_from[i]: the final anchor of the day for a chain with an anchor at index i.
        last_from = np.empty(n, dtype=np.int64)
        for i in range(n - 1, -1, -1):
            j = nxt[i]
            last_from[i] = seconds[i] if j >= n else last_from[j]
        exits = []
        for entry in range(width):
            i = int(np.searchsorted(seconds, day_start + entry, side="left"))
            threshold = day_start + entry if i >= n else last_from[i] + width
            exits.append(int(max(threshold - next_start, 0)))
        return pd.DataFrame({"day": [day], "exits": [exits]})

    return run


def _day_assign(width: int, day_seconds: int):
    """applyInPandas function: for one day and its entry offset, the anchor of every second.

    Self-contained (only numpy and pandas), so it ships to Python workers by value.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        day = int(pdf["day"].iloc[0])
        entry = int(pdf["entry"].iloc[0])
        seconds = np.unique(pdf["ts"].to_numpy(dtype=np.int64))
        day_start = day * day_seconds
        nxt = np.searchsorted(seconds, seconds + width, side="left")
        i = int(np.searchsorted(seconds, day_start + entry, side="left"))
        anchors = []
        while i < len(seconds):
            anchors.append(seconds[i])
            i = int(nxt[i])
        anchors = np.asarray(anchors, dtype=np.int64)
        # Seconds before the day's first anchor belong to the previous day's last anchor,
        # which sits at day_start + entry - width when the chain entered with an offset.
        carried = day_start + entry - width
        if len(anchors) == 0:
            bucket = np.full(len(seconds), carried, dtype=np.int64)
        else:
            pos = np.searchsorted(anchors, seconds, side="right") - 1
            bucket = np.where(pos >= 0, anchors[np.clip(pos, 0, None)], carried)
        return pd.DataFrame({"ts": seconds, "bucket_start": bucket.astype(np.int64)})

    return run


def distinct_seconds(requests: DataFrame, day_seconds: int = DAY) -> DataFrame:
    """Distinct request seconds with their UTC day: columns ts, day."""
    return requests.select("ts").distinct().withColumn("day", F.floor(F.col("ts") / day_seconds))


def day_exits(seconds: DataFrame, width: int = BUCKET_SECONDS, day_seconds: int = DAY) -> DataFrame:
    """Per day, the exit offset of the anchor chain for each of the ``width`` entry offsets."""
    return seconds.groupBy("day").applyInPandas(_day_exits(width, day_seconds), schema="day long, exits array<int>")


def chain_days(exits: DataFrame) -> DataFrame:
    """Entry offset of every day, chaining the per-day transitions in day order.

    A day right after the previous one is entered at the previous day's exit
    offset; after an idle day, at offset 0. One small row per day of log.
    """
    folded = exits.agg(F.array_sort(F.collect_list(F.struct("day", "exits"))).alias("days")).select(
        F.explode(
            F.expr(
                """aggregate(days,
                     named_struct('prev', CAST(-2 AS BIGINT), 'cur', 0,
                                  'out', CAST(array() AS array<struct<day:bigint,entry:int>>)),
                     (acc, x) -> named_struct(
                         'prev', x.day,
                         'cur', element_at(x.exits, IF(x.day = acc.prev + 1, acc.cur, 0) + 1),
                         'out', concat(acc.out, array(named_struct(
                             'day', x.day, 'entry', IF(x.day = acc.prev + 1, acc.cur, 0))))),
                     acc -> acc.out)"""
            )
        ).alias("e")
    )
    return folded.select(F.col("e.day").alias("day"), F.col("e.entry").alias("entry"))


def assign_days(
    seconds: DataFrame, entries: DataFrame, width: int = BUCKET_SECONDS, day_seconds: int = DAY
) -> DataFrame:
    """Anchor of every distinct second, folding each day from its entry offset: ts, bucket_start."""
    with_entry = seconds.join(F.broadcast(entries), "day")
    return with_entry.groupBy("day").applyInPandas(
        _day_assign(width, day_seconds), schema="ts long, bucket_start long"
    )


def second_anchors(
    requests: DataFrame, width: int = BUCKET_SECONDS, day_seconds: int = DAY
) -> DataFrame:
    """Anchor (bucket_start) of every distinct request second: columns ts, bucket_start."""
    seconds = distinct_seconds(requests, day_seconds)
    entries = chain_days(day_exits(seconds, width, day_seconds))
    return assign_days(seconds, entries, width, day_seconds)


def minute_buckets(requests: DataFrame, width: int = BUCKET_SECONDS) -> DataFrame:
    """Every request with bucket_start, its anchored bucket."""
    anchors = second_anchors(requests, width)
    return requests.join(anchors, "ts").select("ts", "elb", "client_ip", "backend", "method", "bucket_start")


def minute_metrics(requests: DataFrame, width: int = BUCKET_SECONDS, approximate: bool = False) -> DataFrame:
    """Per anchored bucket: distinct users, backends, user-backend pairs, balancers; posts and gets.

    Requests are first reduced to (second, client, backend, balancer) rows
    with GET and other counts, which is what joins to the anchors; the
    distinct counts then run over that reduced table. ``approximate`` keeps
    HLL sketches per second instead (exact while small), so what is shuffled
    depends on the log's seconds and not on its clients.
    """
    return metrics_for_anchors(requests, second_anchors(requests, width), approximate)


def metrics_for_anchors(requests: DataFrame, anchors: DataFrame, approximate: bool = False) -> DataFrame:
    """Per-bucket metrics of the requests whose second has an anchor in ``anchors`` (ts, bucket_start)."""
    if approximate:
        return _sketched_metrics(requests, anchors)
    # Nearly every request has its own (second, client, backend, balancer).
    by_second = dealt(requests.select("ts", "client_ip", "backend", "elb", "method"), requests.count(), "ts", REQUESTS_PER_TASK)
    per_second = by_second.groupBy("ts", "client_ip", "backend", "elb").agg(
        F.count_if(F.col("method") == "GET").alias("_gets"), F.count("*").alias("_n")
    )
    rows = per_second.join(anchors, "ts")
    return rows.groupBy("bucket_start").agg(
        F.count_distinct("client_ip").cast("long").alias("users"),
        F.count_distinct("backend").cast("long").alias("backends"),
        F.count_distinct("client_ip", "backend").cast("long").alias("active_sessions"),
        F.count_distinct("elb").cast("long").alias("elbs"),
        (F.sum("_n") - F.sum("_gets")).cast("long").alias("posts"),
        F.sum("_gets").cast("long").alias("gets"),
    )


def metrics_of_stored(requests: DataFrame, anchors: DataFrame) -> DataFrame:
    """What ``metrics_for_anchors`` returns, for requests in a table that can be read twice and stored ``anchors``.

    Requests are shuffled once, by bucket and client. Counts per client then add up to those of
    the bucket. Backends and balancers are few, so they are counted apart, before any shuffle.
    """
    rows = requests.select("ts", "client_ip", "backend", "elb", "method").join(broadcast_if_small(anchors), "ts")
    client = ["bucket_start", "client_ip"]
    visits = dealt(rows.select(*client, "backend", "method"), requests.count(), client, REQUESTS_PER_TASK).groupBy(*client, "backend").agg(
        F.count_if(F.col("method") == "GET").alias("gets"), F.count("*").alias("n")
    )
    clients = visits.groupBy(*client).agg(F.count(F.when(F.col("client_ip").isNotNull(), F.col("backend"))).alias("backends"), F.sum("gets").alias("gets"), F.sum("n").alias("n"))
    people = clients.groupBy("bucket_start").agg(
        F.count("client_ip").alias("users"), F.sum("backends").alias("active_sessions"), (F.sum("n") - F.sum("gets")).alias("posts"), F.sum("gets").alias("gets")
    )
    places = rows.groupBy("bucket_start").agg(F.count_distinct("backend").alias("backends"), F.count_distinct("elb").alias("elbs"))
    return people.join(places, "bucket_start").select("bucket_start", "users", "backends", "active_sessions", "elbs", "posts", "gets")


def _sketched_metrics(requests: DataFrame, anchors: DataFrame) -> DataFrame:
    counted = {"users": "client_ip", "backends": "backend", "active_sessions": F.concat_ws("\u0000", "client_ip", "backend"), "elbs": "elb"}
    per_second = requests.groupBy("ts").agg(
        *[F.hll_sketch_agg(value, SKETCH_LG_K).alias(name) for name, value in counted.items()],
        F.count_if(~F.col("method").eqNullSafe("GET")).alias("posts"),
        F.count_if(F.col("method") == "GET").alias("gets"),
    )
    return per_second.join(anchors, "ts").groupBy("bucket_start").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("long").alias(name) for name in counted],
        F.sum("posts").alias("posts"),
        F.sum("gets").alias("gets"),
    )
