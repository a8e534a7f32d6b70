"""Every query with reference SQL, compared with DuckDB on the small and the odd-rows tables."""

import pytest

import oracle
from trafficlens.plans import queries as Q
from trafficlens.plans import sql as S

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(S) if n.endswith("_SQL") and hasattr(Q, n[: -len("_SQL")].lower()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    base = f"{data_dir}/{scale}"
    df = getattr(Q, name)(spark, base)
    rows = df.collect()
    cols, expected = oracle.duckdb_rows(base, getattr(S, name.upper() + "_SQL"))
    problem = oracle.diff(rows, df.columns, expected, cols)
    assert problem is None, problem


@pytest.mark.parametrize("name, keys", [("requests_by_client", ["client_ip", "backend", "ts"]), ("requests_by_time", ["ts"])])
def test_orderings(spark, data_dir, name, keys):
    rows = getattr(Q, name)(spark, f"{data_dir}/sf0.001").collect()
    seen = [tuple(r[k] for k in keys) for r in rows]
    assert seen == sorted(seen)


def test_approximations_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    exact = Q.distinct_clients(spark, base).count()
    approx = Q.approx_distinct_clients(spark, base).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact and (exact >= 100 or approx == exact)
    metrics = {r.bucket_start: r for r in Q.minute_metrics(spark, base).collect()}
    sketched = Q.approx_minute_metrics(spark, base).collect()
    assert len(sketched) == len(metrics)
    for row in sketched:
        for estimate, count in zip(row, metrics[row.bucket_start], strict=True):
            assert estimate == count or (count >= 100 and abs(estimate - count) <= 0.05 * count + 1)
    lengths = sorted(r.session_length for r in Q.sessions(spark, base).collect())
    n = len(lengths)
    for row in Q.approx_session_length_quantiles(spark, base).collect():
        positions = [i for i, v in enumerate(lengths) if v == row.session_length]
        assert positions and positions[0] <= row.quantile * n + 0.01 * n + 1
        assert positions[-1] + 1 >= row.quantile * n - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_request_view_sql_matches_reference(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    df = Q.request_view(spark, base)
    rows = df.collect()
    cols, expected = oracle.duckdb_rows(base, S.AVG_URL_HITS_BY_IP_SQL)
    assert oracle.diff(rows, df.columns, expected, cols) is None
    # Both views stay queryable for further SQL in the session.
    assert spark.sql("SELECT count(*) FROM requests").first()[0] == Q.parse_access_log(spark, base).count()
    assert spark.sql("SELECT count(*) FROM sessions").first()[0] == Q.sessions(spark, base).count()
