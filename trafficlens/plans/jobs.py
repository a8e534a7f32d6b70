"""The batch jobs: each reads its inputs, writes its tables and returns what it wrote, read back.

Every job writes to folders it is given; the written tables cut the lineage
between stages, so a lost executor recomputes at most one stage's input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.config import shared_dir
from trafficlens.operators import models as M
from trafficlens.operators.buckets import minute_metrics
from trafficlens.operators.features import (
    FORECAST_WINDOW,
    feature_columns,
    last_bucket_features,
    load_features,
)
from trafficlens.operators.geo import geo_ranges, ip_profiles, unlocated_clients
from trafficlens.operators.predict import predict_ip_sessions
from trafficlens.operators.reports import (
    avg_url_hits_by_ip,
    ip_session_stats,
    session_length_cdf,
    session_summary_row,
)
from trafficlens.operators.requests import assert_all_valid, parse_access_log, rejected_log_lines
from trafficlens.operators.sessions import sessions
from trafficlens.plans.tables import BUCKET_COLUMNS, SESSION_COLUMNS, store_requests
from trafficlens.sources.geo import read_geo_blocks, read_geo_locations, read_ip_probes
from trafficlens.sources.logs import REQUESTS_SCHEMA, read_landed_lines

REQUESTS_TABLE_SCHEMA = T.StructType([*REQUESTS_SCHEMA.fields, T.StructField("request_date", T.DateType())])

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("client_ip", T.StringType()),
        T.StructField("backend", T.StringType()),
        T.StructField("client_port", T.StringType()),
        T.StructField("start_ts", T.LongType()),
        T.StructField("session_length", T.LongType()),
        T.StructField("url_hits", T.LongType()),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("client_ip", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("avg_length", T.DoubleType()),
        T.StructField("hits", T.LongType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [T.StructField("bucket_start", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in ("users", "backends", "active_sessions", "elbs", "posts", "gets")]
)


def training_schema(window: int) -> T.StructType:
    return T.StructType(
        [T.StructField("bucket_start", T.LongType())]
        + [T.StructField(c, T.LongType()) for c in feature_columns(window)]
        + [T.StructField("next_load", T.DoubleType())]
    )


def with_request_date(requests: DataFrame) -> DataFrame:
    return requests.withColumn("request_date", F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")))


# --- ingest -------------------------------------------------------------------------------------


@dataclass
class IngestResult:
    requests_path: str
    rejects_path: str


def ingest_access_logs(
    spark: SparkSession, landed_path: str, out_dir: str, strict: bool = False
) -> IngestResult:
    """Parse landed lines into a date-partitioned requests table and a rejects table.

    Redelivered files and repeated lines are dropped (one row per distinct
    valid line text). Strict mode fails before writing anything when any line
    is invalid. Outputs are overwritten, so a re-run replaces them.
    """
    landed = read_landed_lines(spark, landed_path)
    if strict:
        assert_all_valid(landed)
    result = IngestResult(f"{out_dir}/requests", f"{out_dir}/rejects")
    with_request_date(parse_access_log(landed)).write.mode("overwrite").partitionBy("request_date").parquet(
        result.requests_path
    )
    rejected_log_lines(landed).write.mode("overwrite").parquet(result.rejects_path)
    return result


def read_requests_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUESTS_TABLE_SCHEMA).parquet(path)


# --- session report -----------------------------------------------------------------------------


@dataclass
class SessionReport:
    summary: DataFrame
    sessions_path: str
    url_hits_path: str
    cdf_path: str


def session_report(spark: SparkSession, landed_path: str, out_dir: str) -> SessionReport:
    """Sessionize the log and write the sessions, mean URL hits per IP and length distribution.

    The sessions table is written once; every report reads it back, so the
    log is parsed and sessionized a single time.
    """
    sessions_path = f"{out_dir}/sessions"
    sessions(store_requests(read_landed_lines(spark, landed_path), SESSION_COLUMNS)).write.mode("overwrite").parquet(sessions_path)
    stored = spark.read.schema(SESSIONS_SCHEMA).parquet(sessions_path)
    url_hits_path = f"{out_dir}/avg_url_hits_by_ip"
    avg_url_hits_by_ip(stored).write.mode("overwrite").parquet(url_hits_path)
    cdf_path = f"{out_dir}/session_length_cdf"
    session_length_cdf(spark, stored).write.mode("overwrite").parquet(cdf_path)
    return SessionReport(session_summary_row(stored), sessions_path, url_hits_path, cdf_path)


# --- per-IP profiles and prediction ------------------------------------------------------------


@dataclass
class ProfileBuild:
    profiles: DataFrame
    unlocated: DataFrame
    profiles_path: str
    unlocated_path: str


def build_ip_profiles(
    spark: SparkSession, landed_path: str, blocks_path: str, locations_path: str, profiles_path: str
) -> ProfileBuild:
    """Build per-IP profiles with location and store them; fail if the table already exists.

    Clients the geo database cannot place are written beside the profiles
    (``<profiles_path>_unlocated``) instead of being stored as profiles.
    """
    ranges = geo_ranges(read_geo_blocks(spark, blocks_path), read_geo_locations(spark, locations_path))
    requests = store_requests(read_landed_lines(spark, landed_path), SESSION_COLUMNS)
    # Both outputs derive from the per-IP statistics; a reliable checkpoint in the
    # shared folder computes them once and cuts the lineage back to the log.
    shared_dir(spark)
    stats = ip_session_stats(sessions(requests)).checkpoint(eager=True)
    ip_profiles(stats, ranges).write.mode("errorifexists").parquet(profiles_path)
    unlocated_path = f"{profiles_path}_unlocated"
    unlocated_clients(stats, ranges).write.mode("errorifexists").parquet(unlocated_path)
    return ProfileBuild(
        read_profiles(spark, profiles_path), spark.read.parquet(unlocated_path), profiles_path, unlocated_path
    )


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILES_SCHEMA).parquet(path)


def predict_from_stored_profiles(
    spark: SparkSession, profiles_path: str, probes_path: str, blocks_path: str, locations_path: str
) -> DataFrame:
    ranges = geo_ranges(read_geo_blocks(spark, blocks_path), read_geo_locations(spark, locations_path))
    return predict_ip_sessions(read_ip_probes(spark, probes_path), read_profiles(spark, profiles_path), ranges)


# --- load forecasting ---------------------------------------------------------------------------


def store_minute_metrics(spark: SparkSession, landed_path: str, path: str) -> DataFrame:
    requests = store_requests(read_landed_lines(spark, landed_path), BUCKET_COLUMNS)
    minute_metrics(requests).write.mode("overwrite").parquet(path)
    return spark.read.schema(METRICS_SCHEMA).parquet(path)


def store_training_set(spark: SparkSession, metrics: DataFrame, path: str, window: int = FORECAST_WINDOW) -> DataFrame:
    """Write the training rows for ``window``, replacing any earlier table, and read them back."""
    load_features(metrics, window).write.mode("overwrite").parquet(path)
    return spark.read.schema(training_schema(window)).parquet(path)


MODEL_NAMES = ("linear", "lasso", "tree", "forest")
CV_SCHEMA = "model string, rows long, folds long, mse double"
FORECAST_SCHEMA = "model string, folds long, cv_mse double, forecast_load double"


def cross_validate(spark: SparkSession, training: DataFrame, window: int = FORECAST_WINDOW) -> list[tuple]:
    """(model, rows, folds, mse) for the four models; empty below two rows."""
    features = feature_columns(window)
    loo, n = M.ols_loo_mse(training, features, "next_load")
    if n < 2:
        return []
    folded, k = M.contiguous_folds(training, M.CV_FOLDS)
    folded = folded.cache()
    lasso = M.lasso_cv_mse(folded, features, "next_load", M.LASSO_ALPHA, k)
    tree = M.ml_cv_mse(folded, M.tree_estimator("next_load"), features, "next_load")
    forest = M.ml_cv_mse(folded, M.forest_estimator("next_load"), features, "next_load")
    folded.unpersist()
    return [("linear", n, n, loo), ("lasso", n, k, lasso), ("tree", n, k, tree), ("forest", n, k, forest)]


def train_load_forecast(spark: SparkSession, landed_path: str, out_dir: str) -> DataFrame:
    """Build anchored features, store the training set, cross-validate four models and forecast."""
    metrics = store_minute_metrics(spark, landed_path, f"{out_dir}/minute_metrics")
    training = store_training_set(spark, metrics, f"{out_dir}/training_set")
    features = feature_columns(FORECAST_WINDOW)
    scores = cross_validate(spark, training)
    if not scores:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    last = last_bucket_features(metrics, FORECAST_WINDOW).cache()
    stats, _ = M.sufficient_stats(training, features, "next_load")
    forecasts = {
        "linear": M.linear_forecast(last, M.ols_from_stats(stats), features),
        "lasso": M.linear_forecast(last, M.lasso_from_stats(stats, M.LASSO_ALPHA), features),
        "tree": M.ml_forecast(training, last, M.tree_estimator("next_load"), features, "next_load"),
        "forest": M.ml_forecast(training, last, M.forest_estimator("next_load"), features, "next_load"),
    }
    last.unpersist()
    rows = [(name, folds, mse, forecasts[name]) for name, _, folds, mse in scores]
    return spark.createDataFrame(rows, FORECAST_SCHEMA)
