"""Structured Streaming jobs over log files as they land.

Every job reads the landing folder with ``readStream`` (files are taken in
landing order) and handles each micro-batch in ``foreachBatch``:

1. **Ingest.** The batch's valid lines are parsed and keyed by a SHA-256 of
   the line text. Keys already in the request store (looked up only among
   requests of the batch's own seconds) are skipped, so a redelivered file, a shipper
   retry, or a replayed batch after a restart never writes a request twice.
   Invalid lines go to a rejects table keyed by (source_file, line_no).
2. **Maintain.** A derived table is recomputed only where the batch can
   change it. Sessions are merged into a stored table (``session_store``).
   The others are written with dynamic partition overwrite: clock minutes by
   hour, profiles by a hash bucket of the client, from the stored sessions,
   anchored buckets by day (plus the days whose chain entry moved).

The checkpoint records which files were consumed; ingest is idempotent and
derived partitions are recomputed from the store, so a job stopped at any
point resumes without loss or double counting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions.parsing import is_valid_line, parsed_columns, rejection_reason
from trafficlens.operators import buckets as B
from trafficlens.operators.common import broadcast_if_small, dealt
from trafficlens.operators.geo import ip_profiles
from trafficlens.operators.reports import ip_session_stats
from trafficlens.operators.requests import LINES_PER_TASK
from trafficlens.plans import session_store
from trafficlens.sources.logs import LOG_LINES_SCHEMA, REQUEST_COLUMNS, REQUESTS_SCHEMA

KEY_BUCKETS = 64

STORE_SCHEMA = T.StructType(
    [*REQUESTS_SCHEMA.fields, T.StructField("line_key", T.StringType()), T.StructField("request_date", T.DateType())]
)

REJECTS_STORE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("file_date", T.StringType()),
    ]
)


def _date_of(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.col(ts) / 86400).cast("int"))


def _file_date(name: F.Column) -> F.Column:
    """Date in a delivered file's name (yyyymmdd), the same whenever the file lands; 'none' for other names."""
    found = F.regexp_extract(name, r"_([0-9]{8})T[0-9]{4}Z_", 1)
    return F.when(found == "", "none").otherwise(F.concat(F.lit("d"), found))


def _read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The table at ``path``, or None when there is none yet. Any other error is raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str | None) -> None:
    """Create an empty table at ``path`` when none is there yet (never touches an existing one)."""
    if _read_if_present(spark.read.schema(schema), path) is not None:
        return
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def checked_lines(batch: DataFrame) -> DataFrame:
    """The batch's distinct lines, each checked once: a valid one as a request, others in ``rejected``; all with ``line_key``."""
    line, valid = F.col("line"), F.col("valid")
    place = ["source_file", "line_no"]
    checked = batch.withColumn("valid", is_valid_line(line)).select(
        F.when(valid, line).alias("text"),
        F.when(~valid, F.struct(*place, "line")).alias("rejected"),
        F.sha2(F.when(valid, line).otherwise(F.concat_ws(":", *place)), 256).alias("line_key"),
    )
    # Rejected lines have no text, and so no values in the columns of requests.
    parsed = checked.select(*parsed_columns(F.col("text")), "rejected", "line_key")
    return dealt(parsed, batch.count(), "line_key", LINES_PER_TASK).distinct()


def ingest_batch(lines: DataFrame, store_path: str, rejects_path: str) -> DataFrame:
    """Append the new requests and rejects among a batch's ``checked_lines``; return the batch's valid requests.

    The returned frame holds every valid request of the batch, new or not,
    with ``request_date``; callers use it to find what the batch touched.
    """
    spark = lines.sparkSession
    parsed = lines.where("rejected IS NULL").drop("rejected").withColumn("request_date", _date_of("ts"))
    file_date = F.when(F.col("rejected").isNotNull(), _file_date(F.col("rejected.source_file")))
    found = lines.select(_date_of("ts").alias("request_date"), file_date.alias("file_date")).distinct().collect()
    dates, bad_dates = ({r[c] for r in found if r[c] is not None} for c in ("request_date", "file_date"))
    if dates:
        # Equal lines have equal times, so only requests of the batch's own seconds can be known already.
        seconds = broadcast_if_small(parsed.select("ts").distinct())
        stored = read_store(spark, store_path).where(F.col("request_date").isin(dates))
        known = stored.join(seconds, "ts", "left_semi").select("line_key")
        fresh = parsed.join(known, "line_key", "left_anti")
        fresh.select(*STORE_SCHEMA.fieldNames()).write.mode("append").partitionBy("request_date").parquet(store_path)

    place = ["source_file", "line_no"]
    bad = lines.where("rejected IS NOT NULL").select("rejected.*").dropDuplicates(place).select(
        *place, "line", rejection_reason(F.col("line")).alias("reason"), _file_date(F.col("source_file")).alias("file_date")
    )
    if bad_dates:
        seen = spark.read.schema(REJECTS_STORE_SCHEMA).parquet(rejects_path).where(
            F.col("file_date").isin(bad_dates)
        )
        new_bad = bad.join(seen.select(*place), place, "left_anti")
        new_bad.write.mode("append").partitionBy("file_date").parquet(rejects_path)
    return parsed


def _overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Write ``df``, a table of derived rows, over the partitions that it has rows of: one file for each."""
    whole = df.repartition(partition)
    whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def start(
    spark: SparkSession,
    landing: str,
    store_path: str,
    rejects_path: str,
    checkpoint: str,
    maintain: Callable[[DataFrame, DataFrame, int], None] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream over ``landing`` that ingests every batch and then runs ``maintain``.

    ``maintain(batch_requests, store, epoch_id)`` gets the batch's valid requests,
    the whole request store and the batch's number, which a repeated batch keeps. The query processes the files available now
    (in several batches when ``max_files_per_trigger`` is set) and stops;
    run it again later to pick up newly landed files from the checkpoint.
    """
    _ensure_table(spark, store_path, STORE_SCHEMA, "request_date")
    _ensure_table(spark, rejects_path, REJECTS_STORE_SCHEMA, "file_date")
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        lines = checked_lines(batch).cache()
        parsed = ingest_batch(lines, store_path, rejects_path)
        if maintain is not None:
            maintain(parsed, read_store(batch.sparkSession, store_path), epoch_id)
        lines.unpersist()

    return (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --- derived tables -----------------------------------------------------------------------------


def clock_minute_maintainer(out_path: str) -> Callable[[DataFrame, DataFrame, int], None]:
    """Per clock minute: requests, gets, posts and distinct clients, partitioned by hour."""

    def maintain(batch: DataFrame, store: DataFrame, epoch_id: int) -> None:
        touched = batch.select(F.floor(F.col("ts") / 3600).alias("hour"), "request_date").distinct().collect()
        if not touched:
            return
        hours = sorted({r["hour"] for r in touched})
        dates = sorted({r["request_date"] for r in touched})
        rows = store.where(F.col("request_date").isin(dates)).withColumn("hour", F.floor(F.col("ts") / 3600))
        rows = rows.where(F.col("hour").isin(hours))
        per_minute = rows.groupBy("hour", (F.floor(F.col("ts") / 60) * 60).cast("long").alias("minute_start")).agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("method") == "GET").cast("long").alias("gets"),
            F.count_if(F.col("method") != "GET").cast("long").alias("posts"),
            F.count_distinct("client_ip").alias("clients"),
        )
        _overwrite_partitions(per_minute, out_path, "hour")

    return maintain


def _key_bucket(*cols: str) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(KEY_BUCKETS)).cast("int")


def sessions_maintainer(out_path: str) -> Callable[[DataFrame, DataFrame, int], None]:
    """The stored sessions table, into which every batch is merged."""

    def maintain(batch: DataFrame, store: DataFrame, epoch_id: int) -> None:
        session_store.merge_requests(batch, epoch_id, out_path)

    return maintain


def profiles_maintainer(sessions_path: str, out_path: str, ranges: DataFrame) -> Callable[[DataFrame, DataFrame, int], None]:
    """Profiles of every client IP in the hash buckets the batch touched, from all its stored sessions."""

    def maintain(batch: DataFrame, store: DataFrame, epoch_id: int) -> None:
        session_store.merge_requests(batch, epoch_id, sessions_path)
        buckets = [r[0] for r in batch.select(_key_bucket("client_ip")).distinct().collect()]
        if not buckets:
            return
        rows = session_store.read_sessions(batch.sparkSession, sessions_path).where(_key_bucket("client_ip").isin(buckets))
        profiles = ip_profiles(ip_session_stats(rows), ranges)
        _overwrite_partitions(profiles.withColumn("client_bucket", _key_bucket("client_ip")), out_path, "client_bucket")

    return maintain


def anchored_metrics_maintainer(state_path: str, out_path: str) -> Callable[[DataFrame, DataFrame, int], None]:
    """Anchored-bucket metrics, recomputed for the days a batch changes.

    State: the per-day exit offsets (``<state>/exits``, one partition per
    day) and the chained entry offsets of the previous batch
    (``<state>/entries``, one small row per day). A batch recomputes the
    exits of the days it touched, re-chains all days (one row per day),
    and rebuilds the buckets of the touched days and of every day whose
    entry moved, writing them over their day partitions.
    """
    exits_path, entries_path = f"{state_path}/exits", f"{state_path}/entries"

    def maintain(batch: DataFrame, store: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        touched_rows = batch.select(
            F.floor(F.col("ts") / B.DAY).alias("d1"), F.floor((F.col("ts") - B.BUCKET_SECONDS) / B.DAY).alias("d0")
        ).distinct().collect()
        if not touched_rows:
            return
        data_days = sorted({r["d1"] for r in touched_rows})

        def seconds_of(days: list[int]) -> DataFrame:
            return B.distinct_seconds(store.where(F.col("request_date").isin([_date(d) for d in days])))

        seconds = seconds_of(data_days).persist()
        _overwrite_partitions(B.day_exits(seconds), exits_path, "day")
        exits = spark.read.schema("exits array<int>, day long").parquet(exits_path)
        entries = {r["day"]: r["entry"] for r in B.chain_days(exits).collect()}
        earlier = _read_if_present(spark.read.schema("day long, entry int"), entries_path)
        before = {r["day"]: r["entry"] for r in earlier.collect()} if earlier is not None else {}
        moved = {d for d, e in entries.items() if before.get(d) != e}
        affected = sorted(moved | set(data_days) | {r["d0"] for r in touched_rows if r["d0"] in entries})
        needed = sorted({d for d in affected} | {d + 1 for d in affected if d + 1 in entries})
        entry_rows = spark.createDataFrame([(d, entries[d]) for d in needed if d in entries], "day long, entry int")
        others = sorted(set(needed) - set(data_days))
        anchors = B.assign_days(seconds.unionByName(seconds_of(others)) if others else seconds, entry_rows).persist()
        rows = store.where(F.col("request_date").isin([_date(d) for d in needed]))
        metrics = B.metrics_of_stored(rows, anchors).withColumn("day", F.floor(F.col("bucket_start") / B.DAY))
        # A day can lose its last bucket to the day before. One row without values per day makes
        # sure that every affected day's partition is written over; readers skip these rows.
        marks = spark.createDataFrame([(d,) for d in affected], "day long")
        rebuilt = metrics.where(F.col("day").isin(affected)).unionByName(marks, allowMissingColumns=True)
        _overwrite_partitions(rebuilt, out_path, "day")
        spark.createDataFrame(sorted(entries.items()), "day long, entry int").coalesce(1).write.mode("overwrite").parquet(
            entries_path
        )
        anchors.unpersist()
        seconds.unpersist()

    return maintain


def _date(day: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(day))


# --- ready-made streams ------------------------------------------------------------------------


def _paths(out_dir: str) -> dict[str, str]:
    return {
        "store": f"{out_dir}/requests",
        "rejects": f"{out_dir}/rejects",
        "checkpoint": f"{out_dir}/_checkpoint",
        "state": f"{out_dir}/_state",
        "output": f"{out_dir}/output",
    }


def ingest_stream(spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Continuous ingest: requests in ``<out_dir>/requests`` (by date), rejects in ``<out_dir>/rejects``."""
    p = _paths(out_dir)
    return start(spark, landing, p["store"], p["rejects"], p["checkpoint"], None, max_files)


def clock_minute_stream(spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    p = _paths(out_dir)
    return start(spark, landing, p["store"], p["rejects"], p["checkpoint"], clock_minute_maintainer(p["output"]), max_files)


def sessions_stream(spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    p = _paths(out_dir)
    return start(spark, landing, p["store"], p["rejects"], p["checkpoint"], sessions_maintainer(p["output"]), max_files)


def minute_metrics_stream(spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    p = _paths(out_dir)
    maintain = anchored_metrics_maintainer(p["state"], p["output"])
    return start(spark, landing, p["store"], p["rejects"], p["checkpoint"], maintain, max_files)


def profiles_stream(
    spark: SparkSession, landing: str, out_dir: str, ranges: DataFrame, max_files: int | None = None
) -> StreamingQuery:
    p = _paths(out_dir)
    maintain = profiles_maintainer(f"{p['state']}/sessions", p["output"], ranges)
    return start(spark, landing, p["store"], p["rejects"], p["checkpoint"], maintain, max_files)


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The request store (as the requests table) and the rejects table of a stream."""
    p = _paths(out_dir)
    requests = read_store(spark, p["store"]).select(*REQUEST_COLUMNS, "request_date")
    rejects = spark.read.schema(REJECTS_STORE_SCHEMA).parquet(p["rejects"]).drop("file_date")
    return requests, rejects


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions table of a sessions stream."""
    return session_store.read_sessions(spark, _paths(out_dir)["output"])


def read_output(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """The maintained table of a stream, without its partition column and rows that only mark a partition."""
    return spark.read.parquet(_paths(out_dir)["output"]).select(*columns).dropna("all")
