"""Looking up what single clients did last, from a requests table kept by client.

The table is cut into ranges of (client, time) and sorted by both, so the files and
row groups of other clients are skipped, and a client with a third of all requests
fills many files instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.ipv4 import ipv4_canonical
from trafficlens.operators.common import broadcast_if_small
from trafficlens.operators.sessions import DAY, SESSION_GAP, session_starts

CLIENT_TABLE_SCHEMA = "client_ip string, ts long, url string"
# Later than any request; for questions without a time.
END_OF_TIME = 253_402_300_799


def store_by_client(requests: DataFrame, path: str) -> DataFrame:
    """Write ``client_ip, ts, url`` of all requests in order of client and time, replacing an earlier table."""
    ordered = requests.select("client_ip", "ts", "url").repartitionByRange("client_ip", "ts").sortWithinPartitions("client_ip", "ts")
    ordered.write.mode("overwrite").parquet(path)
    return read_by_client(requests.sparkSession, path)


def read_by_client(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLIENT_TABLE_SCHEMA).parquet(path)


def _client_seconds(requests: DataFrame, gap: int) -> DataFrame:
    """Each client's seconds with requests: the visit's start, the last URL, and requests of the second and up to its end."""
    seconds = requests.groupBy("client_ip", "ts").agg(F.count("*").alias("_n"), F.max("url").alias("last_url"))
    starts = session_starts(seconds.select("client_ip", "ts"), ["client_ip"], gap)
    seconds = seconds.join(starts, ["client_ip", "ts"]).withColumn("_day", F.floor(F.col("ts") / DAY))
    before = Window.partitionBy("client_ip").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy("client_ip", "_day").agg(F.sum("_n").alias("_total"))
    days = days.select("client_ip", "_day", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_earlier"))
    today = F.sum("_n").over(Window.partitionBy("client_ip", "_day").orderBy("ts"))
    return seconds.withColumn("_today", today).join(days, ["client_ip", "_day"]).withColumn("_upto", F.col("_earlier") + F.col("_today"))


def last_visits(probes: DataFrame, by_client: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """For every probe, the latest visit of its address up to ``asked_at`` (null: the whole log).

    A visit is one client's requests on all backends without a pause of ``gap``
    seconds. Probes of invalid addresses, and of clients without an earlier
    request, have nulls.
    """
    until = F.coalesce(F.unix_seconds("asked_at"), F.lit(END_OF_TIME))
    asked = probes.select("probe_id", "ip", ipv4_canonical(F.col("ip")).alias("client_ip"), until.alias("_until"))
    questions = asked.where("client_ip IS NOT NULL").select("client_ip", "_until").distinct()
    clients = broadcast_if_small(questions.select("client_ip").distinct())
    seconds = _client_seconds(by_client.join(clients, "client_ip", "left_semi"), gap)

    # Questions take their place among the client's seconds. The last second before one is
    # searched in its own day, then among the last seconds of earlier days.
    seen = F.struct("ts", "session_start", "last_url", "_upto")
    events = seconds.select("client_ip", "_day", "ts", F.lit(False).alias("_asks"), seen.alias("_seen")).unionByName(
        questions.select("client_ip", F.floor(F.col("_until") / DAY).alias("_day"), F.col("_until").alias("ts"), F.lit(True).alias("_asks")),
        allowMissingColumns=True,
    )
    same_day = Window.partitionBy("client_ip", "_day").orderBy("ts", "_asks")
    before = Window.partitionBy("client_ip").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("client_ip", "_day").agg(F.max("_seen").alias("_last"))
    days = days.select("client_ip", "_day", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    answers = events.withColumn("_today", F.last("_seen", ignorenulls=True).over(same_day)).where("_asks").join(days, ["client_ip", "_day"])
    answers = answers.select("client_ip", F.col("ts").alias("_until"), F.inline(F.array(F.coalesce("_today", "_earlier")))).where("ts IS NOT NULL")

    opened = seconds.where("ts = session_start").select("client_ip", "session_start", (F.col("_upto") - F.col("_n")).alias("_before"))
    answers = answers.join(opened, ["client_ip", "session_start"]).select(
        "client_ip", "_until", F.col("session_start").alias("visit_start"), F.col("ts").alias("last_ts"),
        (F.col("_upto") - F.col("_before")).alias("requests"), "last_url",
    )
    return asked.join(answers, ["client_ip", "_until"], "left").select("probe_id", "ip", "visit_start", "last_ts", "requests", "last_url")
