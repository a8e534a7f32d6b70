"""A stored sessions table into which newly landed log files are merged, by landing date or batch by batch.

A merge reads only the new lines and the sessions that end late enough to be
touched by them. Sessions and new requests are merged as intervals; only for the
sessions that this makes or alters are URLs counted again.

Merges are numbered in order; a landing date's number is its days since 1970.
Tables under the store's folder, each with one part per merge, which running
that merge again replaces:

- ``visits``: distinct URLs per client, backend and slot of one session gap, by day
- ``log``: sessions that came (``n`` = 1) and went (``n`` = -1), by the day of their end
- ``merges``: what the merge did, for tables further down
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.parsing import is_valid_line, parsed_columns
from trafficlens.operators.sessions import DAY, SESSION_GAP, SESSION_KEY, in_slots, session_bounds, sessions_of_bounds

VISITS = "client_ip string, backend string, slot long, url_key binary, merge long, day long"
LOG = (
    "client_ip string, backend string, client_port string, start_ts long, session_length long, url_hits long, end_ts long, n int, "
    "merge long, end_day long"
)
MERGES = "client_ip string, backend string, start_ts long, change string, client_port string, session_length long, url_hits long, merge long"
VALUES = ["client_port", "session_length", "url_hits"]
SESSION = [*SESSION_KEY, "client_port", "start_ts", "session_length", "url_hits"]


def landing_dates(landed: DataFrame) -> list[dt.date]:
    """The UTC dates on which files landed, in order."""
    dates = landed.select(F.date_from_unix_date(F.floor(F.unix_seconds("ingest_ts") / DAY).cast("int")).alias("date")).distinct()
    return sorted(r.date for r in dates.collect())


def net(log: DataFrame) -> DataFrame:
    """The sessions that came and did not go, with ``end_ts``."""
    return log.groupBy(*SESSION, "end_ts").agg(F.sum("n").alias("n")).where("n > 0").drop("n")


def read_log(spark: SparkSession, store: str) -> DataFrame:
    """Sessions that came and went, by merge. There must have been one."""
    return spark.read.schema(LOG).parquet(f"{store}/log")


def _log_before(spark: SparkSession, store: str, number: int) -> DataFrame:
    """The session log up to a merge. Empty before the first one; visits are written first, and so always there."""
    first = spark.read.schema(VISITS).parquet(f"{store}/visits").agg(F.min("merge")).first()[0]
    if first is None or number <= first:
        return spark.createDataFrame([], LOG)
    return read_log(spark, store).where(F.col("merge") < number)


def read_sessions(spark: SparkSession, store: str) -> DataFrame:
    """The stored sessions table."""
    return net(read_log(spark, store)).select(*SESSION)


def read_merges(spark: SparkSession, store: str) -> DataFrame:
    """What every landing date's merge did: one row per date and session that it added, changed or removed."""
    columns = [F.date_from_unix_date(F.col("merge").cast("int")).alias("landed_date"), *SESSION_KEY, "start_ts", "change", *VALUES]
    return spark.read.schema(MERGES).parquet(f"{store}/merges").select(*columns)


def merge_landed(landed: DataFrame, date: dt.date, store: str, gap: int = SESSION_GAP) -> None:
    """Merge the lines that landed on ``date`` into the store. Dates are merged in order; a date may be run again."""
    start = F.lit(dt.datetime.combine(date, dt.time(), dt.timezone.utc))
    lines = landed.where((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < start + F.expr("INTERVAL 1 DAY")))
    merge_requests(requests_of(lines), (date - dt.date(1970, 1, 1)).days, store, gap)


def requests_of(lines: DataFrame) -> DataFrame:
    """Requests of valid lines, for merging. Repeated lines stay, as they change no session."""
    return lines.where(is_valid_line(F.col("line"))).select(*parsed_columns(F.col("line")))


def merge_requests(requests: DataFrame, number: int, store: str, gap: int = SESSION_GAP) -> None:
    """Merge requests into the store. Merges run in order of their numbers; one may be run again."""
    spark, part = requests.sparkSession, f"merge={number}"
    new = in_slots(requests, gap).persist()
    bounds, visits = session_bounds(new, gap)
    visits.write.mode("overwrite").partitionBy("day").parquet(f"{store}/visits/{part}")
    earliest = new.agg(F.min("ts")).first()[0] or 0

    stored = net(_log_before(spark, store, number).where((F.col("end_day") >= (earliest - gap) // DAY) & (F.col("end_ts") > earliest - gap)))
    both = stored.withColumn("new", F.lit(False)).unionByName(bounds.withColumn("new", F.lit(True)), allowMissingColumns=True)
    in_order = Window.partitionBy(*SESSION_KEY).orderBy("start_ts", "new")
    reach = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    both = both.withColumn("opens", F.when(reach.isNull() | (F.col("start_ts") - reach >= gap), F.col("start_ts")))
    both = both.withColumn("merged_start", F.last("opens", ignorenulls=True).over(in_order))
    both = both.withColumn("touched", F.max("new").over(Window.partitionBy(*SESSION_KEY, "merged_start"))).where("touched").persist()

    port = F.min(F.when(F.col("start_ts") == F.col("merged_start"), F.col("client_port")))
    merged = both.groupBy(*SESSION_KEY, "merged_start").agg(port.alias("client_port"), F.max("end_ts").alias("end_ts")).withColumnRenamed("merged_start", "start_ts")
    known = spark.read.schema(VISITS).parquet(f"{store}/visits").where(F.col("merge") <= number)
    after = sessions_of_bounds(merged, known, gap).select(*SESSION_KEY, "start_ts", F.struct(*VALUES, "end_ts").alias("after"))
    before = both.where("NOT new").select(*SESSION_KEY, "start_ts", F.struct(*VALUES, "end_ts").alias("before"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    differ = before.join(after, [*SESSION_KEY, "start_ts"], "full").where(~F.col("before").eqNullSafe(F.col("after"))).withColumn("change", change).persist()

    entries = F.array(F.struct(F.lit(-1).alias("n"), F.col("before").alias("s")), F.struct(F.lit(1).alias("n"), F.col("after").alias("s")))
    log = differ.select(*SESSION_KEY, "start_ts", F.explode(entries).alias("e")).where("e.s IS NOT NULL").select(*SESSION_KEY, "start_ts", "e.s.*", "e.n")
    log.withColumn("end_day", F.floor(F.col("end_ts") / DAY)).repartition("end_day").write.mode("overwrite").partitionBy("end_day").parquet(f"{store}/log/{part}")
    told = differ.where(~F.struct(*[F.col(f"before.{v}") for v in VALUES]).eqNullSafe(F.struct(*[F.col(f"after.{v}") for v in VALUES])) | (F.col("change") != "changed"))
    told = told.select(*SESSION_KEY, "start_ts", "change", F.coalesce("after", "before").alias("s"))
    told.select(*SESSION_KEY, "start_ts", "change", *[f"s.{v}" for v in VALUES]).write.mode("overwrite").parquet(f"{store}/merges/{part}")
    for frame in (new, both, differ):
        frame.unpersist()
