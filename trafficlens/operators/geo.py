"""Locating IPv4 numbers in the geo database: a range join planned as a hash join.

A bare ``ip BETWEEN ip_start AND ip_end`` condition plans as a nested loop.
Here every block is listed once under each /16 prefix it spans (blocks are
disjoint, so the listing has at most blocks + 65,536 rows), the lookup side
is keyed by its own /16 prefix, and the join is an equi-join on the prefix
with the range test as a residual condition. The listing is
reference-sized, so it is broadcast after a size check; beyond the limit
the join falls back to a shuffle on the prefix.

Callers locate *distinct* addresses and join the result back, so a single
address sending a third of the traffic never forms a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.ipv4 import ipv4_to_long
from trafficlens.operators.common import broadcast_if_small

PREFIX_BITS = 16
LOCATION_COLUMNS = ("loc_id", "country_code", "country", "city", "latitude", "longitude")


def geo_ranges(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per block with its location's country code, country, city and coordinates."""
    locs = broadcast_if_small(locations.select(*LOCATION_COLUMNS))
    return blocks.select("ip_start", "ip_end", "loc_id").join(locs, "loc_id", "left").select(
        "ip_start", "ip_end", *LOCATION_COLUMNS
    )


def _by_prefix(ranges: DataFrame) -> DataFrame:
    prefixes = F.sequence(
        F.shiftright("ip_start", PREFIX_BITS), F.shiftright("ip_end", PREFIX_BITS)
    )
    return ranges.withColumn("_prefix", F.explode(prefixes))


def locate(ips: DataFrame, ip_num_col: str, ranges: DataFrame, how: str = "left") -> DataFrame:
    """Join each row of ``ips`` to the range holding ``ip_num_col`` (inclusive at both ends).

    ``how`` is ``left`` (keep misses, range columns null), ``inner`` or
    ``left_anti``. ``ranges`` needs ``ip_start`` and ``ip_end``; all its other
    columns are carried over.
    """
    listed = broadcast_if_small(_by_prefix(ranges))
    # The lookup key is made non-null (-1 matches no range) so that the optimizer infers no
    # not-null filter from the join; such a filter would be pushed below the aggregates into
    # the log scan, re-run the address parser on every line and defeat exchange reuse.
    num = F.coalesce(F.col(ip_num_col), F.lit(-1).cast("long"))
    keyed = ips.withColumn("_prefix", F.shiftright(num, PREFIX_BITS)).withColumn("_num", num)
    cond = (
        (keyed["_prefix"] == listed["_prefix"])
        & (keyed["_num"] >= listed["ip_start"])
        & (keyed["_num"] <= listed["ip_end"])
    )
    joined = keyed.join(listed, cond, how)
    if how == "left_anti":
        return joined.drop("_prefix", "_num")
    return joined.drop(keyed["_prefix"]).drop(listed["_prefix"]).drop("_num")


def geolocate_ips(probes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every probe with its address number and location; unlocated probes keep null location."""
    numbered = probes.select("probe_id", "ip", ipv4_to_long(F.col("ip")).alias("ip_num"))
    located = locate(numbered, "ip_num", ranges.select("ip_start", "ip_end", *LOCATION_COLUMNS))
    return located.select("probe_id", "ip", "ip_num", "loc_id", "country", "city", "latitude", "longitude")


def client_locations(clients: DataFrame, ranges: DataFrame, how: str = "left") -> DataFrame:
    """Locate rows keyed by distinct client IP strings, adding ip_num and the location columns."""
    numbered = clients.withColumn("ip_num", ipv4_to_long(F.col("client_ip")))
    return locate(numbered, "ip_num", ranges.select("ip_start", "ip_end", *LOCATION_COLUMNS), how)


def ip_profiles(stats: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per located client IP: location, mean length and total hits; 'NONE' for a missing city."""
    located = client_locations(stats.select("client_ip", "avg_length", "hits"), ranges, "inner")
    city = F.when(F.col("city").isNull() | (F.col("city") == ""), F.lit("NONE")).otherwise(F.col("city"))
    return located.select(
        "client_ip", "latitude", "longitude", "country", city.alias("city"), "avg_length", "hits"
    )


def unlocated_clients(stats: DataFrame, ranges: DataFrame) -> DataFrame:
    """Client IPs with sessions that no block holds, with their statistics."""
    unplaced = client_locations(stats.select("client_ip", "avg_length", "hits"), ranges, "left_anti")
    return unplaced.select("client_ip", "avg_length", "hits")


def country_averages(profiles: DataFrame) -> DataFrame:
    """Per non-null country: unweighted mean of profile length and hits, and the profile count."""
    return profiles.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.avg("avg_length").alias("avg_length"),
        F.avg("hits").cast("double").alias("avg_hits"),
        F.count("*").alias("profiles"),
    )


def global_averages(profiles: DataFrame) -> DataFrame:
    return profiles.agg(
        F.avg("avg_length").alias("avg_length"),
        F.avg("hits").cast("double").alias("avg_hits"),
        F.count("*").alias("profiles"),
    )


def city_ip_index(profiles: DataFrame) -> DataFrame:
    """Profiles ranked by address number within each city name (countries merged).

    One city may hold a large share of all profiles, so the rank is built
    per (city, /16 prefix): a row number inside the prefix plus the count of
    the city's profiles in lower prefixes (one row per prefix, at most
    65,536 per city).
    """
    numbered = profiles.select("city", "client_ip", ipv4_to_long(F.col("client_ip")).alias("ip_num"))
    numbered = numbered.withColumn("_prefix", F.shiftright("ip_num", PREFIX_BITS))
    in_prefix = Window.partitionBy("city", "_prefix").orderBy("ip_num", "client_ip")
    numbered = numbered.withColumn("_local", F.row_number().over(in_prefix))
    counts = numbered.groupBy("city", "_prefix").agg(F.count("*").alias("_n"))
    lower = Window.partitionBy("city").orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("city", "_prefix", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["city", "_prefix"]).select(
        "city", "client_ip", "ip_num", (F.col("_offset") + F.col("_local")).cast("long").alias("city_rank")
    )


def country_hourly_traffic(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests and distinct clients per client country and clock hour.

    Requests are first reduced to (client, hour) counts; only the distinct
    client IPs are located, and the (client, hour) rows join to them.
    """
    per_client_hour = requests.groupBy("client_ip", (F.floor(F.col("ts") / 3600) * 3600).alias("hour_start")).agg(
        F.count("*").alias("_n")
    )
    clients = client_locations(per_client_hour.select("client_ip").distinct(), ranges).select(
        "client_ip", "country"
    )
    joined = per_client_hour.join(clients, "client_ip", "left")
    return joined.groupBy("country", F.col("hour_start").cast("long").alias("hour_start")).agg(
        F.sum("_n").cast("long").alias("requests"), F.count("*").alias("clients")
    )


def sessions_by_country(sessions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per client country (null for unlocated): sessions, clients, mean length, total hits."""
    per_client = sessions.groupBy("client_ip").agg(
        F.count("*").alias("_sessions"),
        F.sum("session_length").alias("_length"),
        F.sum("url_hits").alias("_hits"),
    )
    located = client_locations(per_client.select("client_ip"), ranges).select("client_ip", "country")
    joined = per_client.join(located, "client_ip", "left")
    return joined.groupBy("country").agg(
        F.sum("_sessions").cast("long").alias("sessions"),
        F.count("*").alias("clients"),
        (F.sum("_length") / F.sum("_sessions")).cast("double").alias("avg_session_length"),
        F.sum("_hits").cast("long").alias("url_hits"),
    )
