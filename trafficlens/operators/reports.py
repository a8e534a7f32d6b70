"""Session and traffic reports over the requests and sessions tables.

All of them are aggregations with map-side partial aggregation; global
results (maxima, top-k cuts) are scalar subqueries rather than windows over
the whole table, so nothing is funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.config import shared_dir
from trafficlens.operators.common import prefix_sum, top_k_with_ties
from trafficlens.operators.sessions import SESSION_KEY, session_starts

GAP_SWEEP = (60, 300, 600, 900, 1200, 1800, 3600)
QUANTILES = (0.5, 0.9, 0.95, 0.99)


def avg_session_length(sessions: DataFrame) -> DataFrame:
    return sessions.agg(
        F.count("*").alias("sessions"), F.avg("session_length").cast("double").alias("avg_session_length")
    )


def max_session_length(sessions: DataFrame) -> DataFrame:
    return sessions.agg(F.max("session_length").cast("long").alias("max_session_length"))


def most_engaged_clients(sessions: DataFrame) -> DataFrame:
    """ip:port labels of the sessions at the longest length, ties all kept."""
    longest = sessions.agg(F.max("session_length")).scalar()
    top = sessions.where(F.col("session_length") == longest)
    return top.select(
        F.concat_ws(":", "client_ip", "client_port").alias("client"), "session_length"
    ).distinct()


def avg_url_hits_by_ip(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("client_ip").agg(F.avg("url_hits").cast("double").alias("avg_url_hits"))


def ip_session_stats(sessions: DataFrame) -> DataFrame:
    """Per client IP: mean length, total distinct-URL hits and session count."""
    return sessions.groupBy("client_ip").agg(
        F.avg("session_length").cast("double").alias("avg_length"),
        F.sum("url_hits").cast("long").alias("hits"),
        F.count("*").alias("sessions"),
    )


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("session_length").agg(F.count("*").alias("sessions"))


def session_length_cdf(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """Share of sessions no longer than L for every L in 0..max length.

    The sessions are read once, for their histogram. The dense range of lengths
    is generated distributed (``spark.range``); the running count uses chunked
    prefix sums, not a global window.
    """
    shared_dir(spark)
    hist = session_length_histogram(sessions).checkpoint()
    stats = hist.agg(F.max("session_length").alias("m"), F.sum("sessions").alias("n")).first()
    if stats is None or not stats["n"]:
        return spark.createDataFrame([], "session_length long, cumulative_share double")
    longest, total = int(stats["m"]), int(stats["n"])
    dense = spark.range(0, longest + 1).select(F.col("id").alias("session_length"))
    counted = dense.join(hist, "session_length", "left").fillna(0, ["sessions"])
    running = prefix_sum(counted, "session_length", "sessions", "_cum")
    return running.select(
        "session_length", (F.col("_cum") / F.lit(float(total))).alias("cumulative_share")
    )


def approx_session_length_quantiles(
    spark: SparkSession, sessions: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate length percentiles from mergeable per-task sketches (rank error about 1/accuracy)."""
    qs = list(quantiles)
    approx = sessions.agg(F.percentile_approx("session_length", qs, accuracy).alias("_q"))
    exploded = approx.select(F.posexplode("_q").alias("_i", "session_length"))
    labels = spark.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "_i int, quantile double")
    return exploded.where(F.col("session_length").isNotNull()).join(F.broadcast(labels), "_i").select(
        "quantile", F.col("session_length").cast("long").alias("session_length")
    )


def sessions_within(sessions: DataFrame, limit: int = 600) -> DataFrame:
    """Share of sessions no longer than ``limit`` seconds."""
    agg = sessions.agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("session_length") <= limit).cast("long").alias("within"),
    )
    return agg.select(
        "sessions",
        "within",
        F.when(F.col("sessions") > 0, F.col("within") / F.col("sessions")).alias("share"),
    )


def session_gap_sweep(requests: DataFrame, gaps: Sequence[int] = GAP_SWEEP) -> DataFrame:
    """Session count and lengths for several inactivity gaps.

    Requests are sessionized once, at the smallest gap. What that gives are the
    building blocks of every longer session: a larger gap joins neighbouring
    ones. All gaps read the same ordered blocks, of which a key has at most one
    per smallest gap, so even a client that is always there has few.
    """
    keys = list(SESSION_KEY)
    starts = session_starts(requests.select(*keys, "ts").distinct(), keys, min(gaps))
    blocks = starts.groupBy(*keys, F.col("session_start").alias("_start")).agg(F.max("ts").alias("_end"))
    by_key = Window.partitionBy(*keys).orderBy("_start")
    blocks = blocks.withColumns(
        {"_before": F.col("_start") - F.lag("_end").over(by_key), "_after": F.lead("_start").over(by_key) - F.col("_end")}
    )
    so_far = by_key.rowsBetween(Window.unboundedPreceding, 0)

    def closed(gap: int) -> Column:
        """The length of the session that ends with a block; null where it goes on."""
        opens, closes = (F.col(pause).isNull() | (F.col(pause) >= gap) for pause in ("_before", "_after"))
        start = F.last(F.when(opens, F.col("_start")), ignorenulls=True).over(so_far)
        length = F.greatest(F.col("_end") - start, F.lit(1)).cast("long")
        return F.struct(F.lit(int(gap)).cast("long").alias("gap_seconds"), F.when(closes, length).alias("session_length"))

    ended = blocks.select(F.array(*map(closed, gaps)).alias("_closed")).select(F.inline("_closed")).where("session_length IS NOT NULL")
    return ended.groupBy("gap_seconds").agg(
        F.count("*").alias("sessions"),
        F.avg("session_length").cast("double").alias("avg_session_length"),
        F.max("session_length").cast("long").alias("max_session_length"),
        F.avg(F.when(F.col("session_length") <= 600, 1.0).otherwise(0.0)).alias("share_within_600"),
    )


def client_session_summary(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    per_ip_requests = requests.groupBy("client_ip").agg(
        F.count("*").alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    per_ip_sessions = sessions.groupBy("client_ip").agg(
        F.count("*").alias("sessions"),
        F.sum("session_length").cast("long").alias("total_length"),
        F.avg("session_length").cast("double").alias("avg_length"),
        F.sum("url_hits").cast("long").alias("total_hits"),
        F.avg("url_hits").cast("double").alias("avg_hits"),
    )
    return per_ip_requests.join(per_ip_sessions, "client_ip", "left").select(
        "client_ip",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("total_length", F.lit(0)).cast("long").alias("total_length"),
        "avg_length",
        F.coalesce("total_hits", F.lit(0)).cast("long").alias("total_hits"),
        "avg_hits",
        "requests",
        "first_ts",
        "last_ts",
    )


def backend_session_summary(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per backend: requests, sessions, distinct clients and mean session length.

    Distinct clients are counted from the (backend, client) pre-aggregate,
    which also gives the request count, so one shuffle serves both.
    """
    pairs = requests.groupBy("backend", "client_ip").agg(F.count("*").alias("_n"))
    per_backend = pairs.groupBy("backend").agg(
        F.sum("_n").cast("long").alias("requests"), F.count("*").alias("clients")
    )
    per_backend_sessions = sessions.groupBy("backend").agg(
        F.count("*").alias("sessions"), F.avg("session_length").cast("double").alias("avg_session_length")
    )
    return per_backend.join(per_backend_sessions, "backend", "left").select(
        "backend",
        "requests",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        "clients",
        "avg_session_length",
    )


def requests_per_client(requests: DataFrame) -> DataFrame:
    return requests.groupBy("client_ip").agg(F.count("*").alias("requests"))


def top_clients_by_requests(counts: DataFrame, k: int = 10) -> DataFrame:
    """The clients with the most requests and their share of all, from the counts of ``requests_per_client``."""
    total = counts.agg(F.sum("requests")).scalar()
    top = top_k_with_ties(counts, "requests", k)
    return top.select("client_ip", "requests", "rank", (F.col("requests") / total).alias("share"))


def top_clients_by_session_time(sessions: DataFrame, k: int = 10) -> DataFrame:
    per_ip = sessions.groupBy("client_ip").agg(
        F.sum("session_length").cast("long").alias("total_length"), F.count("*").alias("sessions")
    )
    return top_k_with_ties(per_ip, "total_length", k).select("client_ip", "total_length", "sessions", "rank")


def top_urls_by_sessions(sessionized: DataFrame, k: int = 20) -> DataFrame:
    """URLs reached by the most sessions, with request counts.

    A (url, session) pre-aggregate gives both the distinct session count and
    the request count without a distinct aggregate.
    """
    per_pair = sessionized.groupBy("url", *SESSION_KEY, "session_start").agg(F.count("*").alias("_n"))
    per_url = per_pair.groupBy("url").agg(
        F.count("*").alias("sessions"), F.sum("_n").cast("long").alias("requests")
    )
    return top_k_with_ties(per_url, "sessions", k).select("url", "sessions", "requests", "rank")


def daily_session_summary(sessions: DataFrame) -> DataFrame:
    """Per UTC date of the session start: sessions, clients, lengths and hits."""
    dated = sessions.withColumn("session_date", F.date_from_unix_date(F.floor(F.col("start_ts") / 86400).cast("int")))
    return dated.groupBy("session_date").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("client_ip").alias("clients"),
        F.avg("session_length").cast("double").alias("avg_session_length"),
        F.max("session_length").cast("long").alias("max_session_length"),
        F.sum("url_hits").cast("long").alias("url_hits"),
    )


def session_summary_row(sessions: DataFrame) -> DataFrame:
    """One row: session count, mean and longest length, and the most engaged labels sorted."""
    engaged = most_engaged_clients(sessions).agg(F.sort_array(F.collect_list("client")).alias("labels"))
    summary = sessions.agg(
        F.count("*").alias("sessions"),
        F.avg("session_length").cast("double").alias("avg_session_length"),
        F.max("session_length").cast("long").alias("max_session_length"),
    )
    labels = engaged.scalar()
    return summary.select(
        "sessions",
        "avg_session_length",
        "max_session_length",
        F.coalesce(labels, F.array().cast("array<string>")).alias("most_engaged_clients"),
    )


def client_port_churn(sessionized: DataFrame) -> DataFrame:
    """Per client IP: requests, sessions, and the mean and largest number of distinct source ports in a session."""
    # Counting ports first keeps a busy proxy's requests out of one task.
    per_port = sessionized.groupBy("client_ip", "backend", "session_start", "client_port").agg(F.count("*").alias("_n"))
    per_session = per_port.groupBy("client_ip", "backend", "session_start").agg(
        F.sum("_n").alias("_n"), F.count("*").alias("_ports")
    )
    return per_session.groupBy("client_ip").agg(
        F.sum("_n").alias("requests"),
        F.count("*").alias("sessions"),
        F.avg("_ports").alias("avg_ports"),
        F.max("_ports").alias("max_ports"),
    )
