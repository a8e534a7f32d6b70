"""The session report, kept current while log files land.

A session is published once no file still to come can change it: requests land
at most ``late_hours`` after they were made, so it is final when the newest
landing time is that much and one session gap past its end. A request that lands
later still counts; the sessions that it changes are withdrawn and published
anew.

Every batch is merged into a stored sessions table (``session_store``), whose log
of sessions that came and went tells what to publish. So a batch costs what it
brings and what it touches, however long a client stays.

Tables under the output folder, each with one part per batch, which a repeated
batch replaces:

- ``store``: all sessions so far, those held back included
- ``until``: the end up to which sessions are final, as of that batch
- ``changes``: published sessions (``n`` = 1) and withdrawn ones (``n`` = -1)
- ``lengths``: number of published sessions of each length, as of that batch
- ``report``: the one-row session report as of that batch
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators.reports import avg_url_hits_by_ip, session_length_cdf, session_summary_row
from trafficlens.operators.sessions import DAY, SESSION_GAP
from trafficlens.plans import session_store as S
from trafficlens.sources.logs import LOG_LINES_SCHEMA

LATE_HOURS = 24

CHANGES = "client_ip string, backend string, client_port string, start_ts long, session_length long, url_hits long, n int, epoch long"
SESSION = S.SESSION


def _net(changes: DataFrame) -> DataFrame:
    """The sessions that are published and not withdrawn."""
    return changes.groupBy(*SESSION).agg(F.sum("n").alias("n")).where("n > 0").select(*SESSION)


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions published so far."""
    return _net(spark.read.schema(CHANGES).parquet(f"{out_dir}/changes"))


def _final_until(lines: DataFrame, epoch: int, out_dir: str, margin: int) -> tuple[int, int]:
    """The end up to which sessions are final, before this batch and after it. Kept for the next one."""
    spark = lines.sparkSession
    before = spark.read.parquet(f"{out_dir}/until/epoch={epoch - 1}").first().until if epoch else 0
    newest = lines.agg(F.max(F.unix_seconds("ingest_ts"))).first()[0]
    until = max(before, (newest or 0) - margin)
    spark.createDataFrame([(until,)], "until long").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/until/epoch={epoch}")
    return before, until


def _update(lines: DataFrame, epoch: int, out_dir: str, gap: int, late_hours: int) -> None:
    """Merge one batch of landed lines, publish what became final, and store the report as of now."""
    spark, part, store = lines.sparkSession, f"epoch={epoch}", f"{out_dir}/store"
    before, until = _final_until(lines, epoch, out_dir, late_hours * 3600 + gap)
    S.merge_requests(S.requests_of(lines), epoch, store, gap)
    log = S.read_log(spark, store).where(F.col("merge") <= epoch)
    corrected = log.where((F.col("merge") == epoch) & (F.col("end_ts") <= before)).select(*SESSION, "n")
    ended = (F.col("end_day") >= before // DAY) & (F.col("end_ts") > before) & (F.col("end_ts") <= until)
    changes = corrected.unionByName(S.net(log.where(ended)).select(*SESSION, F.lit(1).alias("n")))
    changes.write.mode("overwrite").parquet(f"{out_dir}/changes/{part}")

    lengths = spark.read.schema(CHANGES).parquet(f"{out_dir}/changes/{part}").select("session_length", F.col("n").cast("long"))
    if epoch:
        lengths = lengths.unionByName(spark.read.parquet(f"{out_dir}/lengths/epoch={epoch - 1}"))
    lengths.groupBy("session_length").agg(F.sum("n").alias("n")).where("n > 0").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/lengths/{part}")
    _report(spark, out_dir, epoch).write.mode("overwrite").parquet(f"{out_dir}/report/{part}")


def _report(spark: SparkSession, out_dir: str, epoch: int) -> DataFrame:
    lengths = spark.read.parquet(f"{out_dir}/lengths/epoch={epoch}")
    count, total, longest = lengths.agg(F.sum("n"), F.sum(F.col("n") * F.col("session_length")), F.max("session_length")).first()
    # Only row groups that may hold a session of the greatest length are read.
    top = _net(spark.read.schema(CHANGES).parquet(f"{out_dir}/changes").where((F.col("session_length") == (longest or 0)) & (F.col("epoch") <= epoch)))
    return session_summary_row(top).select(
        F.lit(count or 0).cast("long").alias("sessions"),
        F.lit(total / count if count else None).cast("double").alias("avg_session_length"),
        F.lit(longest).cast("long").alias("max_session_length"),
        "most_engaged_clients",
    )


def start(
    spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None, gap: int = SESSION_GAP, late_hours: int = LATE_HOURS
) -> StreamingQuery:
    """Read what has landed since the last run, update the report, and stop. Runs resume from the checkpoint."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda lines, epoch: _update(lines, epoch, out_dir, gap, late_hours))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


@dataclass
class FinalReport:
    summary: DataFrame
    sessions: DataFrame
    url_hits: DataFrame
    length_distribution: DataFrame


def finish(spark: SparkSession, out_dir: str, final_dir: str) -> FinalReport:
    """The full report once the input has ended: published sessions and those still held back.

    Writes the sessions, the mean URL hits per IP and the length distribution to
    ``final_dir``. The stream's own tables stay as they are, so it can go on.
    """
    S.read_sessions(spark, f"{out_dir}/store").write.mode("overwrite").parquet(f"{final_dir}/sessions")
    sessions = spark.read.parquet(f"{final_dir}/sessions")
    avg_url_hits_by_ip(sessions).write.mode("overwrite").parquet(f"{final_dir}/avg_url_hits_by_ip")
    session_length_cdf(spark, sessions).write.mode("overwrite").parquet(f"{final_dir}/session_length_cdf")
    return FinalReport(
        session_summary_row(sessions), sessions, spark.read.parquet(f"{final_dir}/avg_url_hits_by_ip"), spark.read.parquet(f"{final_dir}/session_length_cdf")
    )
