"""Every query as a function of (spark, base_dir), where base_dir holds the input tables.

Each function builds a lazy DataFrame over the whole input tables (jobs that
must write tables write them first, under the session's shared folder, and
return what they wrote, read back).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.config import new_output_dir
from trafficlens.operators import buckets as B
from trafficlens.operators import concurrency as C
from trafficlens.operators import evaluation as E
from trafficlens.operators import geo as G
from trafficlens.operators import limits as L
from trafficlens.operators import nearest as N
from trafficlens.operators import predict as P
from trafficlens.operators import reports as R
from trafficlens.operators import requests as Q
from trafficlens.operators import sharing as SH
from trafficlens.operators import visits as VI
from trafficlens.operators.sessions import sessions as sessions_of
from trafficlens.functions import ipv4 as IP
from trafficlens.plans import jobs as J
from trafficlens.plans import session_store as SS
from trafficlens.plans import tables as T
from trafficlens.plans import views as V
from trafficlens.sources.logs import log_lines as _log_lines

# Window and instants of the default client_requests_in_range query (UTC).
RANGE_LO = "2026-03-02T09:00:00Z"
RANGE_HI = "2026-03-02T09:15:00Z"


# --- lines and requests -----------------------------------------------------------------------


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log_lines(T.landed_lines(spark, base_dir))


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.parsed_requests(spark, base_dir)


def rejected_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.rejected_log_lines(T.landed_lines(spark, base_dir))


def log_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.log_file_inventory(T.landed_lines(spark, base_dir))


def ingest_access_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_output_dir(spark, "ingest")
    result = J.ingest_access_logs(spark, T.table_path(base_dir, "lb_log_lines"), out)
    return J.read_requests_table(spark, result.requests_path)


def distinct_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.distinct_clients(T.parsed_requests(spark, base_dir))


def approx_distinct_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.approx_distinct_clients(T.parsed_requests(spark, base_dir))


def client_requests_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.client_requests_in_range(T.requests(spark, base_dir, ("ts", "client_ip", "url")), RANGE_LO, RANGE_HI)


def requests_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.requests_by_client(T.parsed_requests(spark, base_dir))


def requests_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.requests_by_time(T.parsed_requests(spark, base_dir))


# --- sessions ---------------------------------------------------------------------------------


def sessionize(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.sessionized(spark, base_dir)


def sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.sessions(spark, base_dir)


def avg_session_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.avg_session_length(T.sessions(spark, base_dir))


def max_session_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.max_session_length(T.sessions(spark, base_dir))


def most_engaged_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.most_engaged_clients(T.sessions(spark, base_dir))


def avg_url_hits_by_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.avg_url_hits_by_ip(T.sessions(spark, base_dir))


def request_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean URL hits per client IP, asked in Spark SQL over the ``requests`` and ``sessions`` views."""
    V.register_request_views(T.requests(spark, base_dir))
    return spark.sql(V.AVG_URL_HITS_BY_IP_VIEW_SQL)


def ip_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.stats(spark, base_dir)


def session_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.session_length_histogram(T.sessions(spark, base_dir))


def session_length_cdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.session_length_cdf(spark, T.sessions(spark, base_dir))


def approx_session_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.approx_session_length_quantiles(spark, T.sessions(spark, base_dir))


def session_report(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_output_dir(spark, "session-report")
    return J.session_report(spark, T.table_path(base_dir, "lb_log_lines"), out).summary


def merge_landed_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the log into a stored sessions table, one landing date after the other, and list what each merge changed."""
    store = new_output_dir(spark, "session-store")
    landed = T.landed_lines(spark, base_dir)
    for date in SS.landing_dates(landed):
        SS.merge_landed(landed, date, store)
    return SS.read_merges(spark, store)


def client_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = T.requests(spark, base_dir, T.SESSION_COLUMNS)
    return R.client_session_summary(requests, sessions_of(requests))


def session_gap_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.session_gap_sweep(T.requests(spark, base_dir, ("ts", "client_ip", "backend")))


def sessions_within_ten_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.sessions_within(T.sessions(spark, base_dir), 600)


def backend_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = T.requests(spark, base_dir, T.SESSION_COLUMNS)
    return R.backend_session_summary(requests, sessions_of(requests))


def top_clients_by_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_clients_by_requests(T.stored(R.requests_per_client(T.parsed_requests(spark, base_dir)), "client-counts"), 10)


def top_clients_by_session_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_clients_by_session_time(T.sessions(spark, base_dir), 10)


def top_urls_by_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_urls_by_sessions(T.sessionized(spark, base_dir), 20)


def daily_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_session_summary(T.sessions(spark, base_dir))


def client_port_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct source ports per session of each client IP: many for shared proxies, few for single browsers."""
    return R.client_port_churn(T.sessionized(spark, base_dir))


def hourly_backend_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per backend and clock hour that no backend answered or that failed there."""
    return Q.hourly_backend_errors(T.landed_lines(spark, base_dir))


def last_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each address asked about last visited, and what it did then, from a requests table kept by client."""
    by_client = VI.store_by_client(T.requests(spark, base_dir, ("client_ip", "ts", "url")), new_output_dir(spark, "requests-by-client"))
    return VI.last_visits(T.probes(spark, base_dir), by_client)


def concurrent_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions open at once, minute by minute, on each backend and overall (null), to size backends for their peak."""
    return C.concurrent_sessions(T.sessions(spark, base_dir))


def rate_limit_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """What limits of 2 to 60 requests a minute would refuse. The refusals per limit and client are written as a table."""
    seconds = T.stored(L.client_seconds(T.parsed_requests(spark, base_dir)), "client-seconds")
    return L.limit_report(seconds, T.stored(L.refusals(seconds), "refusals"))


def shareable_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The requests without addresses and query strings, under a secret that is made for this copy and not kept."""
    requests = T.requests(spark, base_dir, ("ts", "elb", "client_ip", "backend", "method", "url"))
    return T.stored(SH.shareable_requests(requests, T.ranges(spark, base_dir), secrets.token_bytes(32)), "shareable-requests")


# --- geo and prediction -----------------------------------------------------------------------


def geo_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.ranges(spark, base_dir)


def ipv4_to_long(spark: SparkSession, base_dir: str) -> DataFrame:
    ip = F.col("ip")
    return T.probes(spark, base_dir).select(
        "probe_id", "ip", IP.ipv4_to_long(ip).alias("ip_num"), IP.ipv4_canonical(ip).alias("ip_canonical")
    )


def ip_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.profiles(spark, base_dir)


def unlocated_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.unlocated_clients(T.stats(spark, base_dir), T.ranges(spark, base_dir))


def geolocate_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.geolocate_ips(T.probes(spark, base_dir), T.ranges(spark, base_dir))


def exact_ip_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.exact_ip_lookup(T.probes(spark, base_dir), T.profiles(spark, base_dir))


def nearest_ip_in_city(spark: SparkSession, base_dir: str) -> DataFrame:
    located = G.geolocate_ips(T.probes(spark, base_dir), T.ranges(spark, base_dir))
    return N.nearest_ip_in_city(located, T.profiles(spark, base_dir))


def city_ip_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.city_ip_index(T.profiles(spark, base_dir))


def country_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.country_averages(T.profiles(spark, base_dir))


def global_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.global_averages(T.profiles(spark, base_dir))


def build_ip_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_output_dir(spark, "ip-profiles")
    build = J.build_ip_profiles(
        spark,
        T.table_path(base_dir, "lb_log_lines"),
        T.table_path(base_dir, "geo_blocks"),
        T.table_path(base_dir, "geo_locations"),
        path,
    )
    return build.profiles


def predict_ip_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    built = build_ip_profiles(spark, base_dir)
    return P.predict_ip_sessions(T.probes(spark, base_dir), built, T.ranges(spark, base_dir))


def evaluate_ip_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of per-IP prediction for unknown addresses: each profiled client predicted from all others."""
    return E.evaluate_ip_prediction(build_ip_profiles(spark, base_dir))


def country_hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.country_hourly_traffic(T.requests(spark, base_dir, ("ts", "client_ip")), T.ranges(spark, base_dir))


def sessions_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.sessions_by_country(T.sessions(spark, base_dir), T.ranges(spark, base_dir))


# --- anchored buckets and load forecasting ----------------------------------------------------


def minute_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.minute_buckets(T.requests(spark, base_dir, T.BUCKET_COLUMNS))


def minute_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.minute_metrics(T.requests(spark, base_dir, T.BUCKET_COLUMNS))


def approx_minute_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.minute_metrics(T.requests(spark, base_dir, T.BUCKET_COLUMNS), approximate=True)


def _stored_metrics(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    return J.store_minute_metrics(spark, T.table_path(base_dir, "lb_log_lines"), f"{out}/minute_metrics")


def store_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_output_dir(spark, "training-set")
    return J.store_training_set(spark, _stored_metrics(spark, base_dir, out), f"{out}/training_set")


def _training(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    out = new_output_dir(spark, "load-models")
    metrics = _stored_metrics(spark, base_dir, out)
    return J.store_training_set(spark, metrics, f"{out}/training_set"), metrics


def load_model_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    training, _ = _training(spark, base_dir)
    return spark.createDataFrame(J.cross_validate(spark, training), J.CV_SCHEMA)


def train_load_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_output_dir(spark, "load-forecast")
    return J.train_load_forecast(spark, T.table_path(base_dir, "lb_log_lines"), out)


def backtest_load_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the load forecast on minutes that its fit has not seen, stretch by stretch."""
    return E.backtest_load_forecast(store_training_set(spark, base_dir))
