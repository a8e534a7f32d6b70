"""Nearest profiled address in the same city: a nearest-neighbour as-of join.

For each probe with a city, the profile of the same city name whose address
number is closest; ties go to the lower number. A self-join per city would
be quadratic. Instead probes and profiles are unioned, and within each
(city, /16 prefix) two windows carry the closest profile at or below and at
or above each probe (both written as backward-looking frames, one over
ascending and one over descending order). A probe whose prefix has no
profile on one side takes the nearest one from the neighbouring prefixes,
found on a table with one row per (city, prefix). No task holds more than
one prefix of one city, whatever the size of the city.

Probes are reduced to distinct address numbers first (an address belongs to
one block, hence one city) and joined back, so a much-repeated address is
computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.ipv4 import ipv4_to_long

PREFIX_BITS = 16

_PROFILE = "struct<ip_num:bigint,client_ip:string,avg_length:double,hits:bigint>"


def nearest_profiles(targets: DataFrame, profiles: DataFrame) -> DataFrame:
    """For distinct (city, ip_num) targets, the nearest same-city profile.

    ``profiles`` has city, client_ip, avg_length, hits. Returns city, ip_num,
    neighbor_ip, distance, avg_length, hits for targets whose city has a
    profile.
    """
    prof = profiles.select(
        "city",
        ipv4_to_long(F.col("client_ip")).alias("ip_num"),
        F.lit(0).alias("_kind"),
        F.struct(
            ipv4_to_long(F.col("client_ip")).alias("ip_num"),
            F.col("client_ip"),
            F.col("avg_length").cast("double").alias("avg_length"),
            F.col("hits").cast("long").alias("hits"),
        ).alias("_p"),
    ).where(F.col("ip_num").isNotNull())
    # Targets in cities without a profile simply find no neighbour and drop out below.
    tgt = targets.select("city", "ip_num", F.lit(1).alias("_kind"), F.lit(None).cast(_PROFILE).alias("_p"))
    rows = prof.unionByName(tgt).withColumn("_prefix", F.shiftright("ip_num", PREFIX_BITS))
    # Stated explicitly so the join below infers no filter that only one use of ``rows`` gets;
    # equal subtrees let Spark reuse the shuffle instead of recomputing the profiles.
    rows = rows.where(F.col("city").isNotNull() & F.col("ip_num").isNotNull() & F.col("_prefix").isNotNull())

    up = Window.partitionBy("city", "_prefix").orderBy(F.asc("ip_num"), F.asc("_kind"))
    down = Window.partitionBy("city", "_prefix").orderBy(F.desc("ip_num"), F.asc("_kind"))
    rows = rows.withColumn(
        "_below", F.last("_p", ignorenulls=True).over(up.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_above", F.last("_p", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)))

    # Per (city, prefix): the highest and lowest profile, carried to prefixes without one.
    ends = rows.groupBy("city", "_prefix").agg(
        F.max("_p").alias("_hi"), F.min("_p").alias("_lo")
    )
    asc_prefix = Window.partitionBy("city").orderBy(F.asc("_prefix")).rowsBetween(Window.unboundedPreceding, -1)
    desc_prefix = Window.partitionBy("city").orderBy(F.desc("_prefix")).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(
        "city",
        "_prefix",
        F.last("_hi", ignorenulls=True).over(asc_prefix).alias("_carry_below"),
        F.last("_lo", ignorenulls=True).over(desc_prefix).alias("_carry_above"),
    )

    probes = rows.where(F.col("_kind") == 1).join(ends, ["city", "_prefix"])
    below = F.coalesce("_below", "_carry_below")
    above = F.coalesce("_above", "_carry_above")
    d_below = F.col("ip_num") - below["ip_num"]
    d_above = above["ip_num"] - F.col("ip_num")
    pick_below = above.isNull() | (below.isNotNull() & (d_below <= d_above))
    best = F.when(pick_below, below).otherwise(above)
    out = probes.select("city", "ip_num", best.alias("_best")).where(F.col("_best").isNotNull())
    return out.select(
        "city",
        "ip_num",
        F.col("_best.client_ip").alias("neighbor_ip"),
        F.abs(F.col("ip_num") - F.col("_best.ip_num")).alias("distance"),
        F.col("_best.avg_length").alias("avg_length"),
        F.col("_best.hits").alias("hits"),
    )


def nearest_ip_in_city(located_probes: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per probe located in a non-empty city that some profile shares.

    ``located_probes`` is the output of ``geolocate_ips``.
    """
    with_city = located_probes.where(F.col("city").isNotNull() & (F.col("city") != "") & F.col("ip_num").isNotNull())
    targets = with_city.select("city", "ip_num").distinct()
    found = nearest_profiles(targets, profiles)
    return with_city.select("probe_id", "city", "ip_num").join(found, ["city", "ip_num"]).select(
        "probe_id", "city", "neighbor_ip", "distance", "avg_length", "hits"
    )
