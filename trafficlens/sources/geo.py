"""The city-level IP geo database, as two tables, and the probe addresses callers ask about.

``geo_blocks`` holds disjoint inclusive IPv4 ranges (``ip_start``,
``ip_end``, ``loc_id``); ``geo_locations`` one row per location. Both are
reference-sized: their size depends on the database, not on log volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEO_BLOCKS_SCHEMA = T.StructType(
    [
        T.StructField("ip_start", T.LongType()),
        T.StructField("ip_end", T.LongType()),
        T.StructField("loc_id", T.LongType()),
    ]
)

GEO_LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("loc_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

IP_PROBES_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
    ]
)


def read_geo_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GEO_BLOCKS_SCHEMA).parquet(path)


def read_geo_locations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GEO_LOCATIONS_SCHEMA).parquet(path)


def read_ip_probes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(IP_PROBES_SCHEMA).parquet(path)
