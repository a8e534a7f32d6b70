"""Loading the input tables from a folder and deriving the shared intermediate tables.

A folder holds one Parquet table per input: ``lb_log_lines`` (landed log
lines), ``geo_blocks`` and ``geo_locations`` (the geo database) and
``ip_probes`` (addresses to predict for).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trafficlens.config import new_output_dir
from trafficlens.operators.geo import geo_ranges, ip_profiles
from trafficlens.operators.reports import ip_session_stats
from trafficlens.operators.requests import parse_access_log
from trafficlens.operators.sessions import sessionize
from trafficlens.operators.sessions import sessions as sessions_of
from trafficlens.sources.geo import read_geo_blocks, read_geo_locations, read_ip_probes
from trafficlens.sources.logs import REQUEST_COLUMNS, REQUESTS_SCHEMA, read_landed_lines


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed_lines(spark, table_path(base_dir, "lb_log_lines"))


# What sessions, and what anchored buckets, need of a request. URLs are most of the log's bytes.
SESSION_COLUMNS = ("ts", "client_ip", "client_port", "backend", "url")
BUCKET_COLUMNS = ("ts", "elb", "client_ip", "backend", "method")


def parsed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed requests as a lazy plan, for queries that use them once. Nothing is written."""
    return parse_access_log(landed_lines(spark, base_dir))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for results that are used several times."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_requests(landed: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """Parsed requests, written once to the shared folder with only the named columns and read back.

    For jobs that use the requests several times (sessionization joins them to
    their own per-second session starts): the raw text is then read and parsed
    once, and a lost executor recomputes from the table.
    """
    spark = landed.sparkSession
    path = new_output_dir(spark, "requests")
    parse_access_log(landed).select(*columns).write.parquet(path)
    return spark.read.schema(StructType([REQUESTS_SCHEMA[c] for c in columns])).parquet(path)


def requests(spark: SparkSession, base_dir: str, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    return store_requests(landed_lines(spark, base_dir), columns)


def sessionized(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessionize(requests(spark, base_dir))


def sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions_of(requests(spark, base_dir, SESSION_COLUMNS))


def ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo_ranges(
        read_geo_blocks(spark, table_path(base_dir, "geo_blocks")),
        read_geo_locations(spark, table_path(base_dir, "geo_locations")),
    )


def probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_ip_probes(spark, table_path(base_dir, "ip_probes"))


def stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return ip_session_stats(sessions(spark, base_dir))


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ip_profiles(stats(spark, base_dir), ranges(spark, base_dir))
