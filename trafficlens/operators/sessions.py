"""Sessionization and the per-session table.

A session key is (client_ip, backend) by default; within a key, requests are
ordered by ts and a new session starts at the first request and wherever the
gap to the previous request is at least ``gap`` seconds (1799 continues, 1800
splits). Requests in the same second always share a session.

Scale design. One client (a shared egress proxy) may send a large share of
all requests, so a window partitioned by the key alone would put that share
in one task. Instead:

1. Requests are reduced to distinct (key, second) rows. Partial aggregation
   happens map-side, and a key never has more rows than seconds in the log.
2. Those rows are cut into (key, day) chunks. A window inside each chunk
   finds the starts that follow an in-chunk gap; no chunk exceeds 86,400 rows.
3. A small table with one row per (key, chunk) carries the last session
   start across chunk borders, so sessions spanning days stay whole.
4. Requests join back to their second's session start on (key, ts), a key
   spread over every second of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.common import lit_long

SESSION_KEY = ("client_ip", "backend")
SESSION_GAP = 1800
DAY = 86400


def _not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def session_starts(
    key_seconds: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    gap: int | Column = SESSION_GAP,
    chunk_seconds: int = DAY,
) -> DataFrame:
    """Session start of each distinct (key, ts) row.

    ``key_seconds`` holds ``keys`` and ``ts`` with no repeated (key, ts).
    ``gap`` may be a column (for sweeping several gaps in one plan, with the
    gap column among the keys). Returns keys, ts and session_start.
    """
    keys = list(keys)
    gap = lit_long(gap)
    # Stated up front (rows with null keys can never join back anyway), so the optimizer
    # infers no extra filters that differ between the two uses of ``rows`` below; equal
    # subtrees let Spark reuse their shuffle instead of recomputing it.
    rows = _not_null(
        _not_null(key_seconds, [*keys, "ts"]).withColumn("_chunk", F.floor(F.col("ts") / chunk_seconds)), ["_chunk"]
    )
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("ts")
    rows = rows.withColumn("_prev", F.lag("ts").over(in_chunk))
    rows = rows.withColumn("_inner", F.when(F.col("ts") - F.col("_prev") >= gap, F.col("ts")))
    rows = rows.withColumn(
        "_local", F.max("_inner").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    )

    chunks = rows.groupBy(*keys, "_chunk").agg(
        F.min("ts").alias("_cmin"), F.max("ts").alias("_cmax"), F.max("_inner").alias("_clast")
    )
    by_key = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.withColumn("_pmax", F.lag("_cmax").over(by_key))
    opens = F.col("_pmax").isNull() | (F.col("_cmin") - F.col("_pmax") >= gap)
    chunks = chunks.withColumn("_first", F.when(opens, F.col("_cmin")))
    chunks = chunks.withColumn("_last", F.coalesce("_clast", "_first"))
    carry = F.last("_last", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select(*keys, "_chunk", F.coalesce("_first", carry).alias("_entry"))

    return rows.join(chunks, [*keys, "_chunk"]).select(
        *keys, "ts", F.coalesce("_local", "_entry").alias("session_start")
    )


def sessionize(
    requests: DataFrame,
    keys: Sequence[str] = SESSION_KEY,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Every request with ``session_start``, the ts of the first request of its session."""
    keys = list(keys)
    requests = _not_null(requests, [*keys, "ts"])
    seconds = requests.select(*keys, "ts").distinct()
    starts = session_starts(seconds, keys, gap)
    return requests.join(starts, [*keys, "ts"]).select(*requests.columns, "session_start")


def sessions_from_sessionized(sessionized: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """One row per session: start, length (at least 1 s), distinct URLs and first port.

    ``client_port`` is the lowest port string among the requests at the
    session's first second. The distinct-URL count is planned by Spark in
    two phases keyed by URL, so one long session does not load one task.
    """
    keys = list(keys)
    return sessionized.groupBy(*keys, "session_start").agg(
        F.min(F.when(F.col("ts") == F.col("session_start"), F.col("client_port"))).alias("client_port"),
        F.greatest(F.max("ts") - F.col("session_start"), F.lit(1)).cast("long").alias("session_length"),
        F.count_distinct("url").cast("long").alias("url_hits"),
    ).select(*keys, "client_port", F.col("session_start").alias("start_ts"), "session_length", "url_hits")


def sessions(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """The sessions table: client_ip, backend, client_port, start_ts, session_length, url_hits."""
    return sessions_from_sessionized(sessionize(requests, SESSION_KEY, gap))


def in_slots(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Requests dealt by (key, slot of ``gap`` seconds), with a 128-bit digest in place of the URL.

    Requests of one slot are less than ``gap`` apart and so share a session. A
    key has few slots, and a busy client is spread over all of its own.
    """
    rows = _not_null(requests, [*SESSION_KEY, "ts"])
    url_key = F.unhex(F.md5("url")).alias("url_key")
    return rows.select(*SESSION_KEY, "client_port", "ts", url_key, F.floor(F.col("ts") / gap).alias("slot")).repartition(*SESSION_KEY, "slot")


def session_bounds(slotted: DataFrame, gap: int = SESSION_GAP) -> tuple[DataFrame, DataFrame]:
    """What is needed to merge these requests (of ``in_slots``) into other ones later.

    The bounds of their sessions (keys, ``start_ts, end_ts, client_port``) and
    the distinct URLs of each slot (keys, ``slot, url_key, day``).
    """
    first = F.min(F.struct("ts", "client_port")).alias("first")
    slots = slotted.groupBy(*SESSION_KEY, "slot").agg(first, F.max("ts").alias("last"))
    by_key = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    before = F.lag("last").over(by_key)
    opens = F.when(before.isNull() | (F.col("first.ts") - before >= gap), F.col("first.ts"))
    placed = slots.withColumn("_opens", opens).withColumn("start_ts", F.max("_opens").over(by_key))
    port = F.min(F.when(F.col("_opens").isNotNull(), F.col("first.client_port"))).alias("client_port")
    bounds = placed.groupBy(*SESSION_KEY, "start_ts").agg(F.max("last").alias("end_ts"), port)
    visits = slotted.select(*SESSION_KEY, "slot", "url_key").distinct()
    return bounds, visits.withColumn("day", F.floor(F.col("slot") * gap / DAY))


def sessions_of_bounds(bounds: DataFrame, visits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Rows of the sessions table, with ``end_ts``, for given bounds and the visits around them.

    Both meet slot by slot, so a client that never pauses is spread over its
    slots, and only the days between the bounds are read.
    """
    first, last = bounds.agg(F.min("start_ts"), F.max("end_ts")).first()
    days = F.lit(False) if first is None else F.col("day").between(first // gap * gap // DAY, last // DAY)
    slots = F.sequence(F.floor(F.col("start_ts") / gap), F.floor(F.col("end_ts") / gap))
    found = bounds.withColumn("slot", F.explode(slots)).join(visits.where(days).drop("day"), [*SESSION_KEY, "slot"])
    hits = found.groupBy(*SESSION_KEY, "client_port", "start_ts", "end_ts").agg(F.count_distinct("url_key").alias("url_hits"))
    length = F.greatest(F.col("end_ts") - F.col("start_ts"), F.lit(1)).alias("session_length")
    return hits.select(*SESSION_KEY, "client_port", "start_ts", length, "url_hits", "end_ts")
