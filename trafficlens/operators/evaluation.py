"""How good the predictions are: per-IP prediction for unknown addresses, and the load forecast on later minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.ipv4 import ipv4_to_long
from trafficlens.operators import models as M
from trafficlens.operators.features import FORECAST_WINDOW, feature_columns
from trafficlens.operators.nearest import PREFIX_BITS

FOLDS = 10
BACKTEST_SCHEMA = "fold long, first_bucket long, rows long, mse double, unchanged_mse double"


def _with_neighbour(profiles: DataFrame) -> DataFrame:
    """Each profile with ``near``, the other profile of its city string with the closest address (null if none).

    Ties go to the lower number, then the lower address text. Neighbours are
    looked up within (city, /16 prefix); only each prefix's first and last
    address is compared across prefixes, so a large city is spread.
    """
    entry = F.struct("client_ip", "country", "avg_length", "hits")
    # Texts of one number differ at most in leading zeros, so these lists are short.
    numbers = profiles.groupBy("city", ipv4_to_long(F.col("client_ip")).alias("_num")).agg(F.array_sort(F.collect_list(entry)).alias("_own"))
    numbers = numbers.withColumn("_prefix", F.shiftright("_num", PREFIX_BITS)).withColumn("_at", F.struct("_num", F.col("_own")[0].alias("who")))
    inside = Window.partitionBy("city", "_prefix").orderBy("_num")
    numbers = numbers.withColumns({"_below": F.lag("_at").over(inside), "_above": F.lead("_at").over(inside)})
    ends = numbers.groupBy("city", "_prefix").agg(F.min_by("_at", "_num").alias("_lowest"), F.max_by("_at", "_num").alias("_highest"))
    by_city = Window.partitionBy("city").orderBy("_prefix")
    ends = ends.select("city", "_prefix", F.lag("_highest").over(by_city).alias("_before"), F.lead("_lowest").over(by_city).alias("_after"))

    rows = numbers.join(ends, ["city", "_prefix"]).withColumn("own", F.explode("_own"))
    below, above = F.coalesce("_below", "_before"), F.coalesce("_above", "_after")
    lower = above.isNull() | (F.col("_num") - below["_num"] <= above["_num"] - F.col("_num"))
    twin = F.filter("_own", lambda other: other["client_ip"] != F.col("own.client_ip"))
    near = F.when(F.size(twin) > 0, F.get(twin, F.lit(0))).when(below.isNotNull() & lower, below["who"]).otherwise(above["who"])
    return rows.select("city", "own.*", near.alias("near"))


def evaluate_ip_prediction(profiles: DataFrame) -> DataFrame:
    """Predict every profile from all others and compare with its own values, per tier of prediction.

    The means of all other profiles follow from sums: no profile is averaged
    more than once. ``profiles`` is used several times and should be a stored
    table.
    """
    total = profiles.agg(F.count("*").alias("n"), F.sum("avg_length").alias("length"), F.sum("hits").alias("hits")).first()
    countries = profiles.where("country IS NOT NULL").groupBy(F.col("country").alias("_country")).agg(
        F.count("*").alias("_n"), F.sum("avg_length").alias("_length"), F.sum("hits").alias("_hits")
    )
    # One row per country of the world.
    rows = _with_neighbour(profiles).join(F.broadcast(countries), F.col("country") == F.col("_country"), "left")

    def others(n, length, hits):
        return F.struct(((length - F.col("avg_length")) / (n - 1)).alias("length"), ((hits - F.col("hits")) / (n - 1)).alias("hits"))

    in_city = (F.col("city") != "NONE") & F.col("near").isNotNull()
    in_country = F.col("_n") > 1
    by_city = F.struct(F.col("near.avg_length").alias("length"), F.col("near.hits").cast("double").alias("hits"))
    by_country = others(F.col("_n"), F.col("_length"), F.col("_hits"))
    overall = others(F.lit(total["n"]), F.lit(total["length"]), F.lit(total["hits"]))
    predicted = rows.where(F.lit(total["n"] > 1)).select(
        F.when(in_city, "city").when(in_country, "country").otherwise("global").alias("tier"),
        F.when(in_city, by_city).when(in_country, by_country).otherwise(overall).alias("_p"),
        overall.alias("_g"),
        F.col("avg_length").alias("length"),
        "hits",
    )

    def mse(prediction: str, value: str):
        return F.avg((F.col(f"{prediction}.{value}") - F.col(value)) ** 2)

    return predicted.groupBy("tier").agg(
        F.count("*").alias("clients"),
        mse("_p", "length").alias("mse_length"),
        mse("_p", "hits").alias("mse_hits"),
        mse("_g", "length").alias("global_mse_length"),
        mse("_g", "hits").alias("global_mse_hits"),
    )


def backtest_load_forecast(training: DataFrame, window: int = FORECAST_WINDOW, folds: int = FOLDS) -> DataFrame:
    """Forecast each stretch of time from a fit on all earlier ones, and compare with assuming unchanged load.

    Every fold's sums are taken once; a fit on a growing training window only
    adds the next fold's. No row when there are fewer rows than folds.
    """
    spark, features = training.sparkSession, feature_columns(window)
    folded, found = M.contiguous_folds(training, folds)
    if found < folds:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    _, groups = M.sufficient_stats(folded, features, "next_load", by="_fold")
    past, fits = groups[0], []
    for fold in range(1, folds):
        fit = M.ols_from_stats(past)
        fits.append((fold, float(fit.intercept), [float(w) for w in fit.coef]))
        past = past + groups[fold]
    fits = spark.createDataFrame(fits, "_fold int, _intercept double, _weights array<double>")
    values = F.array(*[F.col(f).cast("double") for f in features])
    product = F.aggregate(F.zip_with(values, "_weights", lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    load = (F.col("posts_1") + F.col("gets_1")) / 60
    return (
        folded.join(F.broadcast(fits), "_fold")
        .groupBy((F.col("_fold") + 1).cast("long").alias("fold"))
        .agg(
            F.min("bucket_start").alias("first_bucket"),
            F.count("*").alias("rows"),
            F.avg((F.col("next_load") - F.col("_intercept") - product) ** 2).alias("mse"),
            F.avg((F.col("next_load") - load) ** 2).alias("unchanged_mse"),
        )
    )
