"""Replaying the log against limits on the requests of one client.

A limit of N requests a minute gives every client a credit of up to 60 seconds that
grows with time, and takes 60 / N of it for each request let through. After a pause
of a minute the credit is full again, whatever came before, so a client's requests
fall into bursts that are replayed apart. A burst of at most N requests always passes
and is never replayed.

A client that never pauses has one endless burst. It is cut into hours, and every hour
after the first is replayed from each of the 61 credits it can begin with. Only
these answers, one row an hour, are then chained in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.sessions import session_starts

FULL = 60
HOUR = 3600
# Requests a minute. Each divides 60, so that credits stay whole numbers.
LIMITS = (2, 6, 12, 30, 60)


def client_seconds(requests: DataFrame) -> DataFrame:
    """Requests of every client and second: ``client_ip, ts, requests``."""
    return requests.where("client_ip IS NOT NULL AND ts IS NOT NULL").groupBy("client_ip", "ts").agg(F.count("*").alias("requests"))


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _grown(credit: Column, seconds: Column) -> Column:
    return F.least(credit + seconds, _long(FULL))


def _judge(state: Column, second: Column, cost: Column) -> Column:
    """The state after the requests of one second: those that the credit covers pass, the others are refused."""
    credit = _grown(state["credit"], second["ts"] - state["at"])
    passed = F.least(second["requests"], F.floor(credit / cost))
    return F.struct(
        (credit - passed * cost).alias("credit"),
        second["ts"].alias("at"),
        (state["refused"] + second["requests"] - passed).alias("refused"),
    )


def refusals(seconds: DataFrame, limits: Sequence[int] = LIMITS) -> DataFrame:
    """Clients with refused requests under each limit, with the number of all their requests and of the refused.

    ``seconds`` is what ``client_seconds`` returns; it is read three times, so
    store it first. Requests of one second are judged one after another. The
    limits are replayed independently and must divide 60.
    """
    if any(n < 1 or FULL % n for n in limits):
        raise ValueError("limits must divide 60")
    starts = session_starts(seconds.select("client_ip", "ts"), ["client_ip"], FULL)
    placed = seconds.join(starts, ["client_ip", "ts"]).withColumnRenamed("session_start", "burst")
    hours = placed.groupBy("client_ip", "burst", F.floor(F.col("ts") / HOUR).alias("hour")).agg(
        F.sum("requests").alias("_n"), F.sort_array(F.collect_list(F.struct("ts", "requests"))).alias("seconds")
    )
    sizes = hours.groupBy("client_ip", "burst").agg(F.sum("_n").alias("_size")).where(F.col("_size") > min(limits))
    replayed = hours.join(sizes, ["client_ip", "burst"]).withColumn("limit_per_minute", F.explode(F.array(*map(_long, limits))))
    replayed = replayed.where("_size > limit_per_minute").withColumn("cost", F.floor(_long(FULL) / F.col("limit_per_minute")))

    # What each hour makes of every credit it can begin with. A burst begins with a full one.
    opening = F.floor(F.col("burst") / HOUR) == F.col("hour")
    begins = F.when(opening, F.array(_long(FULL))).otherwise(F.sequence(_long(0), _long(FULL)))
    since = F.when(opening, F.col("burst")).otherwise(F.col("hour") * HOUR)
    states = F.transform(begins, lambda c: F.struct(c.alias("credit"), since.alias("at"), _long(0).alias("refused")))
    ends = F.aggregate("seconds", states, lambda now, second: F.transform(now, lambda s: _judge(s, second, F.col("cost"))))
    hour_end = (F.col("hour") + 1) * HOUR
    outcomes = F.transform(ends, lambda s: F.struct(_grown(s["credit"], hour_end - s["at"]).alias("credit"), s["refused"].alias("refused")))

    key = ["limit_per_minute", "client_ip", "burst"]
    chained = replayed.select(*key, "hour", outcomes.alias("outcomes")).groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("hour", "outcomes"))).alias("hours")
    )

    def follow(state: Column, hour: Column) -> Column:
        index = F.when(F.size(hour["outcomes"]) == 1, 0).otherwise(state["credit"].cast("int"))
        outcome = F.get(hour["outcomes"], index)
        return F.struct(outcome["credit"].alias("credit"), (state["refused"] + outcome["refused"]).alias("refused"))

    start = F.struct(_long(FULL).alias("credit"), _long(0).alias("refused"))
    refused = chained.select(*key, F.aggregate("hours", start, follow, lambda s: s["refused"]).alias("refused"))
    refused = refused.groupBy("limit_per_minute", "client_ip").agg(F.sum("refused").alias("refused")).where("refused > 0")
    totals = seconds.groupBy("client_ip").agg(F.sum("requests").alias("requests"))
    return refused.join(totals, "client_ip").select("limit_per_minute", "client_ip", "requests", "refused")


def limit_report(seconds: DataFrame, refused: DataFrame, limits: Sequence[int] = LIMITS) -> DataFrame:
    """One row per limit: all requests and clients, and how many of each it refuses; zeros where it refuses none."""
    every = seconds.agg(F.coalesce(F.sum("requests"), _long(0)).alias("requests"), F.count_distinct("client_ip").alias("clients"))
    every = every.withColumn("limit_per_minute", F.explode(F.array(*map(_long, limits))))
    per_limit = refused.groupBy("limit_per_minute").agg(
        F.sum("refused").alias("refused"), F.count("*").alias("clients_refused"), F.max("refused").alias("max_refused")
    )
    counts = {c: F.coalesce(c, _long(0)).alias(c) for c in ("refused", "clients_refused", "max_refused")}
    return every.join(per_limit, "limit_per_minute", "left").select(
        "limit_per_minute", "requests", counts["refused"], "clients", counts["clients_refused"], counts["max_refused"]
    )
