"""Per-probe prediction of session length and hits: a fallback cascade of joins.

For every probe, the first rule that applies wins:

1. its canonical address has a profile: that profile (tier ``exact``);
2. it is not located in the geo database: the global average;
3. its location has no city: the country average when the country has
   profiles, else the global average;
4. some profile shares its exact city name (any country): the nearest such
   profile by address number (tier ``city``);
5. its country has profiles: the country average;
6. otherwise the global average (tier ``global``).

Each input is joined once per probe: exact profiles on the canonical
address, the nearest neighbour on probe id, country averages (one row per
country, a bounded broadcast) on country. The global average is a one-row
scalar subquery, so no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.ipv4 import ipv4_canonical
from trafficlens.operators.geo import country_averages, geolocate_ips, global_averages
from trafficlens.operators.nearest import nearest_ip_in_city


def exact_ip_lookup(probes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each probe with the profile whose client_ip equals its canonical address, if any."""
    keyed = probes.select("probe_id", "ip", ipv4_canonical(F.col("ip")).alias("_canon"))
    prof = profiles.select(F.col("client_ip").alias("_canon"), "avg_length", "hits")
    return keyed.join(prof, "_canon", "left").select("probe_id", "ip", "avg_length", "hits")


def predict_ip_sessions(probes: DataFrame, profiles: DataFrame, ranges: DataFrame) -> DataFrame:
    located = geolocate_ips(probes, ranges)
    exact = exact_ip_lookup(probes, profiles).select(
        "probe_id", F.col("avg_length").alias("_ex_len"), F.col("hits").alias("_ex_hits")
    )
    nearest = nearest_ip_in_city(located, profiles).select(
        "probe_id", F.col("avg_length").alias("_ci_len"), F.col("hits").alias("_ci_hits")
    )
    countries = F.broadcast(
        country_averages(profiles).select(
            "country", F.col("avg_length").alias("_co_len"), F.col("avg_hits").alias("_co_hits")
        )
    )
    overall = global_averages(profiles)
    g_len = overall.select("avg_length").scalar()
    g_hits = overall.select("avg_hits").scalar()

    joined = (
        located.select("probe_id", "ip", "ip_num", "loc_id", "country", "city")
        .join(exact, "probe_id", "left")
        .join(nearest, "probe_id", "left")
        .join(countries, "country", "left")
    )
    has_exact = F.col("_ex_len").isNotNull()
    unlocated = F.col("loc_id").isNull()
    no_city = F.col("city").isNull() | (F.col("city") == "")
    has_country = F.col("_co_len").isNotNull()
    has_city = F.col("_ci_len").isNotNull()
    tier = (
        F.when(has_exact, F.lit("exact"))
        .when(unlocated, F.lit("global"))
        .when(no_city, F.when(has_country, F.lit("country")).otherwise(F.lit("global")))
        .when(has_city, F.lit("city"))
        .when(has_country, F.lit("country"))
        .otherwise(F.lit("global"))
    )
    with_tier = joined.withColumn("tier", tier)
    t = F.col("tier")
    pred_length = (
        F.when(t == "exact", F.col("_ex_len"))
        .when(t == "city", F.col("_ci_len"))
        .when(t == "country", F.col("_co_len"))
        .otherwise(g_len)
    )
    pred_hits = (
        F.when(t == "exact", F.col("_ex_hits"))
        .when(t == "city", F.col("_ci_hits"))
        .when(t == "country", F.col("_co_hits"))
        .otherwise(g_hits)
    )
    return with_tier.select(
        "probe_id",
        "ip",
        "tier",
        pred_length.cast("double").alias("pred_length"),
        pred_hits.cast("double").alias("pred_hits"),
    )
