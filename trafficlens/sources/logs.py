"""The delivered log files, one row per line as it landed.

The landing table has one row per line read from a delivered file:
``source_file`` (the object path), ``line_no`` (1-based), ``line`` (the raw
text) and ``ingest_ts`` (when the file landed). A file delivered twice
appears twice, identical in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.config import new_output_dir
from trafficlens.operators.common import broadcast_if_small

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("elb", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("client_port", T.StringType()),
        T.StructField("backend", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

REQUEST_COLUMNS = [f.name for f in REQUESTS_SCHEMA.fields]


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed-lines table with its declared schema (no inference)."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(path)


def import_text_logs(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write the text log files under ``folder`` as the landed-lines table ``table``, and read it back.

    A line ends at a line feed, a carriage return or both; its text is kept as
    it is. ``source_file`` is the path below the folder and ``ingest_ts`` the
    time when the file was last written. Large files are read in pieces by
    several tasks. The lines are staged with their place in their piece, and the
    pieces' line counts give the numbers of their first lines.
    """
    staged = new_output_dir(spark, "text-lines")
    meta = F.col("_metadata")
    spark.read.option("recursiveFileLookup", "true").text(folder).select(
        meta["file_path"].alias("path"),
        meta["file_block_start"].alias("piece"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
        meta["file_modification_time"].alias("ingest_ts"),
    ).write.parquet(staged)
    # Paths come percent-encoded; a plus sign in them is just that.
    path = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    root = folder.rstrip("/").split("://")[-1].removeprefix("file:") + "/"
    numbered_lines(spark.read.parquet(staged)).select(
        F.substr(path, F.locate(root, path) + len(root)).alias("source_file"), "line_no", "line", "ingest_ts"
    ).write.parquet(table)
    return read_landed_lines(spark, table)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Staged lines with ``line_no``, their place in their file.

    The counts, one row per piece, are sent to the lines, so that no text is moved.
    """
    before = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("path", "piece").agg(F.min("row").alias("_first"), F.count("*").alias("_n"))
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    line_no = F.col("row") - F.col("_first") + F.col("_before") + 1
    return lines.join(broadcast_if_small(pieces), ["path", "piece"]).withColumn("line_no", line_no)


def log_lines(landed: DataFrame) -> DataFrame:
    """One row per distinct (source_file, line_no): redelivered files are read once.

    The text is kept exactly as stored (no trimming). Lines repeated under a
    new line number in the same file stay separate rows. Rows equal in
    (source_file, line_no) are identical copies, so keeping any one of them
    is exact; Spark deduplicates map-side before the shuffle.
    """
    return landed.select("source_file", "line_no", F.col("line").alias("value")).dropDuplicates(
        ["source_file", "line_no"]
    )
