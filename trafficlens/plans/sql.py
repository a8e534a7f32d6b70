"""Reference SQL for the queries, written for DuckDB over the same input tables.

Each constant states, in plain SQL over the views ``lb_log_lines``,
``geo_blocks``, ``geo_locations`` and ``ip_probes``, what the query of the
same name returns. They are written independently of the Spark plans (a
plain window over requests for sessions, a recursive CTE for anchored
buckets, a BETWEEN join for geo lookups, a brute-force ranking for the
nearest neighbour) and serve as test oracles.
"""

from __future__ import annotations

# Valid-line pattern (RE2 syntax): time token, balancer, client, backend, three
# processing times, four digit-only fields, and the quoted three-token request.
_LINE_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z"
    r" (\S+) (\S+) (\S+) \S+ \S+ \S+ [0-9]+ [0-9]+ [0-9]+ [0-9]+"
    r' "(\S*[^\s"]) (\S*[^\s"]) (\S+)"(?: |$)'
)

_VALID_LINE = f"""(
    regexp_matches(line, '{_LINE_RE}')
    AND try_strptime(substr(line, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    AND length(regexp_extract(line, '{_LINE_RE}', 3))
        - length(replace(regexp_extract(line, '{_LINE_RE}', 3), ':', '')) = 1
)"""

_REQUESTS = f"""
valid_lines AS (
    SELECT DISTINCT line FROM lb_log_lines WHERE {_VALID_LINE}
),
requests AS (
    SELECT
        CAST(epoch(strptime(substr(line, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS BIGINT) AS ts,
        regexp_extract(line, '{_LINE_RE}', 2) AS elb,
        split_part(regexp_extract(line, '{_LINE_RE}', 3), ':', 1) AS client_ip,
        split_part(regexp_extract(line, '{_LINE_RE}', 3), ':', 2) AS client_port,
        regexp_extract(line, '{_LINE_RE}', 4) AS backend,
        regexp_extract(line, '{_LINE_RE}', 5) AS method,
        regexp_extract(line, '{_LINE_RE}', 6) || ' ' || regexp_extract(line, '{_LINE_RE}', 7) AS url
    FROM valid_lines
)"""

_SESSIONS = (
    _REQUESTS
    + """,
flagged AS (
    SELECT *,
        CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= 1800 THEN 1 ELSE 0 END AS opens
    FROM requests
    WINDOW w AS (PARTITION BY client_ip, backend ORDER BY ts)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY client_ip, backend ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session_no
    FROM flagged
),
sessionized AS (
    SELECT *, min(ts) OVER (PARTITION BY client_ip, backend, session_no) AS session_start FROM numbered
),
sessions AS (
    SELECT client_ip, backend,
        min(CASE WHEN ts = session_start THEN client_port END) AS client_port,
        session_start AS start_ts,
        CAST(greatest(max(ts) - session_start, 1) AS BIGINT) AS session_length,
        CAST(count(DISTINCT url) AS BIGINT) AS url_hits
    FROM sessionized
    GROUP BY client_ip, backend, session_start
)"""
)

_IP_NUM = """CASE WHEN regexp_full_match(trim({c}, ' ' || chr(9)), '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
     AND CAST(split_part(trim({c}, ' ' || chr(9)), '.', 1) AS BIGINT) <= 255
     AND CAST(split_part(trim({c}, ' ' || chr(9)), '.', 2) AS BIGINT) <= 255
     AND CAST(split_part(trim({c}, ' ' || chr(9)), '.', 3) AS BIGINT) <= 255
     AND CAST(split_part(trim({c}, ' ' || chr(9)), '.', 4) AS BIGINT) <= 255
THEN CAST(split_part(trim({c}, ' ' || chr(9)), '.', 1) AS BIGINT) * 16777216
   + CAST(split_part(trim({c}, ' ' || chr(9)), '.', 2) AS BIGINT) * 65536
   + CAST(split_part(trim({c}, ' ' || chr(9)), '.', 3) AS BIGINT) * 256
   + CAST(split_part(trim({c}, ' ' || chr(9)), '.', 4) AS BIGINT) END"""


def ip_num_sql(column: str) -> str:
    """DuckDB expression: the IPv4 number of ``column`` or NULL."""
    return _IP_NUM.format(c=column)


_RANGES = """
ranges AS (
    SELECT b.ip_start, b.ip_end, b.loc_id, l.country_code, l.country, l.city, l.latitude, l.longitude
    FROM geo_blocks b LEFT JOIN geo_locations l USING (loc_id)
)"""

_PROFILES = (
    _SESSIONS
    + ","
    + _RANGES
    + f""",
stats AS (
    SELECT client_ip, avg(session_length) AS avg_length, CAST(sum(url_hits) AS BIGINT) AS hits,
           count(*) AS sessions
    FROM sessions GROUP BY client_ip
),
stats_located AS (
    SELECT s.*, r.loc_id, r.country, r.city, r.latitude, r.longitude
    FROM (SELECT *, {ip_num_sql('client_ip')} AS ip_num FROM stats) s
    LEFT JOIN ranges r ON s.ip_num BETWEEN r.ip_start AND r.ip_end
),
profiles AS (
    SELECT client_ip, latitude, longitude, country,
           CASE WHEN city IS NULL OR city = '' THEN 'NONE' ELSE city END AS city, avg_length, hits
    FROM stats_located WHERE loc_id IS NOT NULL
)"""
)

_PROBES_LOCATED = f"""
probes AS (
    SELECT probe_id, ip, {ip_num_sql('ip')} AS ip_num FROM ip_probes
),
probes_located AS (
    SELECT p.probe_id, p.ip, p.ip_num, r.loc_id, r.country, r.city, r.latitude, r.longitude
    FROM probes p LEFT JOIN ranges r ON p.ip_num BETWEEN r.ip_start AND r.ip_end
),
nearest AS (
    SELECT probe_id, city, neighbor_ip, distance, avg_length, hits FROM (
        SELECT p.probe_id, p.city, f.client_ip AS neighbor_ip, abs(p.ip_num - f.ip_num) AS distance,
               f.avg_length, f.hits,
               row_number() OVER (PARTITION BY p.probe_id ORDER BY abs(p.ip_num - f.ip_num), f.ip_num) AS rn
        FROM probes_located p
        JOIN (SELECT *, {ip_num_sql('client_ip')} AS ip_num FROM profiles) f ON f.city = p.city
        WHERE p.city IS NOT NULL AND p.city <> ''
    ) WHERE rn = 1
)"""

_BUCKETS = (
    _REQUESTS
    + """,
seconds AS (SELECT DISTINCT ts FROM requests),
anchors AS (
    WITH RECURSIVE chain(a) AS (
        SELECT min(ts) FROM seconds
        UNION ALL
        SELECT (SELECT min(ts) FROM seconds WHERE ts >= chain.a + 60) FROM chain
        WHERE (SELECT min(ts) FROM seconds WHERE ts >= chain.a + 60) IS NOT NULL
    )
    SELECT a FROM chain WHERE a IS NOT NULL
),
bucketed AS (
    SELECT r.*, (SELECT max(a) FROM anchors WHERE a <= r.ts) AS bucket_start FROM requests r
),
metrics AS (
    SELECT bucket_start,
        count(DISTINCT client_ip) AS users,
        count(DISTINCT backend) AS backends,
        count(DISTINCT client_ip || chr(0) || backend) AS active_sessions,
        count(DISTINCT elb) AS elbs,
        CAST(sum(CASE WHEN method = 'GET' THEN 0 ELSE 1 END) AS BIGINT) AS posts,
        CAST(sum(CASE WHEN method = 'GET' THEN 1 ELSE 0 END) AS BIGINT) AS gets
    FROM bucketed GROUP BY bucket_start
)"""
)


def _trailing(window: int) -> str:
    sums = []
    for name, source in (("users", "users"), ("sessions", "active_sessions"), ("posts", "posts"), ("gets", "gets")):
        for i in range(1, window + 1):
            sums.append(
                f"CAST(sum({source}) OVER (ORDER BY bucket_start ROWS BETWEEN {i - 1} PRECEDING AND CURRENT ROW)"
                f" AS BIGINT) AS {name}_{i}"
            )
    cols = ",\n        ".join(sums)
    names = ", ".join(f"{n}_{i}" for n in ("users", "sessions", "posts", "gets") for i in range(1, window + 1))
    return (
        "WITH"
        + _BUCKETS
        + f""",
trail AS (
    SELECT bucket_start, row_number() OVER (ORDER BY bucket_start) AS r,
        {cols},
        lead(posts + gets) OVER (ORDER BY bucket_start) / 60.0 AS next_load
    FROM metrics
)
SELECT bucket_start, {names}, next_load FROM trail WHERE r >= {window} AND next_load IS NOT NULL"""
    )


LOG_LINES_SQL = """
SELECT DISTINCT source_file, line_no, line AS value FROM lb_log_lines"""

PARSE_ACCESS_LOG_SQL = "WITH" + _REQUESTS + "\nSELECT * FROM requests"

INGEST_ACCESS_LOGS_SQL = (
    "WITH" + _REQUESTS + "\nSELECT *, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS request_date FROM requests"
)

LOG_FILE_INVENTORY_SQL = f"""
WITH per_line AS (
    SELECT source_file, line_no, count(*) AS copies, max(ingest_ts) AS ingest_ts,
        min(CASE WHEN {_VALID_LINE}
            THEN CAST(epoch(strptime(substr(line, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS BIGINT) END) AS first_ts,
        max(CASE WHEN {_VALID_LINE}
            THEN CAST(epoch(strptime(substr(line, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS BIGINT) END) AS last_ts
    FROM lb_log_lines GROUP BY source_file, line_no
),
per_file AS (
    SELECT source_file, count(*) AS lines, max(copies) AS copies, max(ingest_ts) AS ingest_ts,
        min(first_ts) AS earliest_request_ts, max(last_ts) AS latest_request_ts
    FROM per_line GROUP BY source_file
),
named AS (
    SELECT *, regexp_extract(source_file, '([^/]+)_([0-9]{{8}}T[0-9]{{4}}Z)_([^_/]+)_[^_/]+\\.log$', 1) AS balancer,
        regexp_extract(source_file, '([^/]+)_([0-9]{{8}}T[0-9]{{4}}Z)_([^_/]+)_[^_/]+\\.log$', 3) AS node_ip,
        strptime(regexp_extract(source_file, '([^/]+)_([0-9]{{8}}T[0-9]{{4}}Z)_([^_/]+)_[^_/]+\\.log$', 2),
                 '%Y%m%dT%H%MZ') AS interval_end_naive
    FROM per_file
)
SELECT source_file, balancer, node_ip, interval_end_naive AS interval_end, ingest_ts, lines, copies,
    CAST(floor((epoch_us(ingest_ts) - epoch_us(interval_end_naive)) / 1000000.0) AS BIGINT) AS delay_seconds,
    earliest_request_ts, latest_request_ts
FROM named"""

DISTINCT_CLIENTS_SQL = "WITH" + _REQUESTS + "\nSELECT DISTINCT client_ip FROM requests"

CLIENT_REQUESTS_IN_RANGE_SQL = (
    "WITH"
    + _REQUESTS
    + """,
busiest AS (
    SELECT client_ip FROM requests GROUP BY client_ip ORDER BY count(*) DESC, client_ip LIMIT 1
)
SELECT client_ip, url, ts FROM requests
WHERE client_ip = (SELECT client_ip FROM busiest)
  AND ts BETWEEN epoch(TIMESTAMPTZ '2026-03-02 09:00:00+00') AND epoch(TIMESTAMPTZ '2026-03-02 09:15:00+00')"""
)

REQUESTS_BY_CLIENT_SQL = "WITH" + _REQUESTS + "\nSELECT * FROM requests ORDER BY client_ip, backend, ts"

REQUESTS_BY_TIME_SQL = "WITH" + _REQUESTS + "\nSELECT * FROM requests ORDER BY ts"

SESSIONIZE_SQL = (
    "WITH" + _SESSIONS + "\nSELECT ts, elb, client_ip, client_port, backend, method, url, session_start FROM sessionized"
)

SESSIONS_SQL = "WITH" + _SESSIONS + "\nSELECT * FROM sessions"

AVG_SESSION_LENGTH_SQL = (
    "WITH" + _SESSIONS + "\nSELECT count(*) AS sessions, avg(session_length) AS avg_session_length FROM sessions"
)

MAX_SESSION_LENGTH_SQL = "WITH" + _SESSIONS + "\nSELECT max(session_length) AS max_session_length FROM sessions"

MOST_ENGAGED_CLIENTS_SQL = (
    "WITH"
    + _SESSIONS
    + """
SELECT DISTINCT client_ip || ':' || client_port AS client, session_length FROM sessions
WHERE session_length = (SELECT max(session_length) FROM sessions)"""
)

AVG_URL_HITS_BY_IP_SQL = (
    "WITH" + _SESSIONS + "\nSELECT client_ip, avg(url_hits) AS avg_url_hits FROM sessions GROUP BY client_ip"
)

IP_SESSION_STATS_SQL = (
    "WITH"
    + _SESSIONS
    + """
SELECT client_ip, avg(session_length) AS avg_length, CAST(sum(url_hits) AS BIGINT) AS hits, count(*) AS sessions
FROM sessions GROUP BY client_ip"""
)

SESSION_LENGTH_HISTOGRAM_SQL = (
    "WITH" + _SESSIONS + "\nSELECT session_length, count(*) AS sessions FROM sessions GROUP BY session_length"
)

SESSION_LENGTH_CDF_SQL = (
    "WITH"
    + _SESSIONS
    + """,
lengths AS (SELECT range AS session_length FROM range(0, (SELECT max(session_length) + 1 FROM sessions)))
SELECT l.session_length,
    (SELECT count(*) FROM sessions s WHERE s.session_length <= l.session_length)
        / (SELECT count(*) FROM sessions) AS cumulative_share
FROM lengths l"""
)

SESSION_REPORT_SQL = (
    "WITH"
    + _SESSIONS
    + """
SELECT count(*) AS sessions, avg(session_length) AS avg_session_length,
    max(session_length) AS max_session_length,
    (SELECT list(client ORDER BY client) FROM (
        SELECT DISTINCT client_ip || ':' || client_port AS client FROM sessions
        WHERE session_length = (SELECT max(session_length) FROM sessions))) AS most_engaged_clients
FROM sessions"""
)

CLIENT_SESSION_SUMMARY_SQL = (
    "WITH"
    + _SESSIONS
    + """
SELECT r.client_ip, coalesce(s.sessions, 0) AS sessions, coalesce(s.total_length, 0) AS total_length,
    s.avg_length, coalesce(s.total_hits, 0) AS total_hits, s.avg_hits, r.requests, r.first_ts, r.last_ts
FROM (SELECT client_ip, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
      FROM requests GROUP BY client_ip) r
LEFT JOIN (SELECT client_ip, count(*) AS sessions, CAST(sum(session_length) AS BIGINT) AS total_length,
                  avg(session_length) AS avg_length, CAST(sum(url_hits) AS BIGINT) AS total_hits,
                  avg(url_hits) AS avg_hits
           FROM sessions GROUP BY client_ip) s USING (client_ip)"""
)

SESSION_GAP_SWEEP_SQL = (
    "WITH"
    + _REQUESTS
    + """,
gaps AS (SELECT unnest([60, 300, 600, 900, 1200, 1800, 3600]) AS gap_seconds),
flagged AS (
    SELECT g.gap_seconds, r.client_ip, r.backend, r.ts,
        CASE WHEN lag(r.ts) OVER w IS NULL OR r.ts - lag(r.ts) OVER w >= g.gap_seconds THEN 1 ELSE 0 END AS opens
    FROM requests r, gaps g
    WINDOW w AS (PARTITION BY g.gap_seconds, r.client_ip, r.backend ORDER BY r.ts)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY gap_seconds, client_ip, backend ORDER BY ts
                               RANGE UNBOUNDED PRECEDING) AS session_no
    FROM flagged
),
lengths AS (
    SELECT gap_seconds, greatest(max(ts) - min(ts), 1) AS session_length
    FROM numbered GROUP BY gap_seconds, client_ip, backend, session_no
)
SELECT CAST(gap_seconds AS BIGINT) AS gap_seconds, count(*) AS sessions, avg(session_length) AS avg_session_length,
    CAST(max(session_length) AS BIGINT) AS max_session_length,
    avg(CASE WHEN session_length <= 600 THEN 1.0 ELSE 0.0 END) AS share_within_600
FROM lengths GROUP BY gap_seconds"""
)

SESSIONS_WITHIN_TEN_MINUTES_SQL = (
    "WITH"
    + _SESSIONS
    + """
SELECT count(*) AS sessions, count(*) FILTER (WHERE session_length <= 600) AS within,
    CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE session_length <= 600) / count(*) END AS share
FROM sessions"""
)

BACKEND_SESSION_SUMMARY_SQL = (
    "WITH"
    + _SESSIONS
    + """
SELECT r.backend, r.requests, coalesce(s.sessions, 0) AS sessions, r.clients, s.avg_session_length
FROM (SELECT backend, count(*) AS requests, count(DISTINCT client_ip) AS clients FROM requests GROUP BY backend) r
LEFT JOIN (SELECT backend, count(*) AS sessions, avg(session_length) AS avg_session_length
           FROM sessions GROUP BY backend) s USING (backend)"""
)

TOP_CLIENTS_BY_REQUESTS_SQL = (
    "WITH"
    + _REQUESTS
    + """
SELECT client_ip, requests, rank, share FROM (
    SELECT client_ip, count(*) AS requests, rank() OVER (ORDER BY count(*) DESC) AS rank,
           count(*) / (SELECT count(*) FROM requests) AS share
    FROM requests GROUP BY client_ip
) WHERE rank <= 10"""
)

TOP_CLIENTS_BY_SESSION_TIME_SQL = (
    "WITH"
    + _SESSIONS
    + """
SELECT client_ip, total_length, sessions, rank FROM (
    SELECT client_ip, CAST(sum(session_length) AS BIGINT) AS total_length, count(*) AS sessions,
           rank() OVER (ORDER BY sum(session_length) DESC) AS rank
    FROM sessions GROUP BY client_ip
) WHERE rank <= 10"""
)

TOP_URLS_BY_SESSIONS_SQL = (
    "WITH"
    + _SESSIONS
    + """
SELECT url, sessions, requests, rank FROM (
    SELECT url, count(DISTINCT client_ip || chr(0) || backend || chr(0) || session_start) AS sessions,
           count(*) AS requests,
           rank() OVER (ORDER BY count(DISTINCT client_ip || chr(0) || backend || chr(0) || session_start) DESC)
               AS rank
    FROM sessionized GROUP BY url
) WHERE rank <= 20"""
)

DAILY_SESSION_SUMMARY_SQL = (
    "WITH"
    + _SESSIONS
    + """
SELECT CAST(to_timestamp(start_ts) AT TIME ZONE 'UTC' AS DATE) AS session_date, count(*) AS sessions,
    count(DISTINCT client_ip) AS clients, avg(session_length) AS avg_session_length,
    max(session_length) AS max_session_length, CAST(sum(url_hits) AS BIGINT) AS url_hits
FROM sessions GROUP BY 1"""
)

GEO_RANGES_SQL = "WITH" + _RANGES + "\nSELECT * FROM ranges"

IPV4_TO_LONG_SQL = f"""
SELECT probe_id, ip, {ip_num_sql('ip')} AS ip_num,
    CASE WHEN {ip_num_sql('ip')} IS NOT NULL THEN
        CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 1) AS BIGINT) AS VARCHAR) || '.' ||
        CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 2) AS BIGINT) AS VARCHAR) || '.' ||
        CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 3) AS BIGINT) AS VARCHAR) || '.' ||
        CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 4) AS BIGINT) AS VARCHAR) END AS ip_canonical
FROM ip_probes"""

IP_PROFILES_SQL = "WITH" + _PROFILES + "\nSELECT * FROM profiles"

BUILD_IP_PROFILES_SQL = IP_PROFILES_SQL

UNLOCATED_CLIENTS_SQL = (
    "WITH" + _PROFILES + "\nSELECT client_ip, avg_length, hits FROM stats_located WHERE loc_id IS NULL"
)

GEOLOCATE_IPS_SQL = (
    "WITH"
    + _PROFILES
    + ","
    + _PROBES_LOCATED
    + "\nSELECT probe_id, ip, ip_num, loc_id, country, city, latitude, longitude FROM probes_located"
)

EXACT_IP_LOOKUP_SQL = (
    "WITH"
    + _PROFILES
    + f"""
SELECT p.probe_id, p.ip, f.avg_length, f.hits
FROM (SELECT probe_id, ip,
        CASE WHEN {ip_num_sql('ip')} IS NOT NULL THEN
            CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 1) AS BIGINT) AS VARCHAR) || '.' ||
            CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 2) AS BIGINT) AS VARCHAR) || '.' ||
            CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 3) AS BIGINT) AS VARCHAR) || '.' ||
            CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 4) AS BIGINT) AS VARCHAR) END AS canon
      FROM ip_probes) p
LEFT JOIN profiles f ON f.client_ip = p.canon"""
)

NEAREST_IP_IN_CITY_SQL = "WITH" + _PROFILES + "," + _PROBES_LOCATED + "\nSELECT * FROM nearest"

CITY_IP_INDEX_SQL = (
    "WITH"
    + _PROFILES
    + f"""
SELECT city, client_ip, {ip_num_sql('client_ip')} AS ip_num,
    row_number() OVER (PARTITION BY city ORDER BY {ip_num_sql('client_ip')}, client_ip) AS city_rank
FROM profiles"""
)

COUNTRY_AVERAGES_SQL = (
    "WITH"
    + _PROFILES
    + """
SELECT country, avg(avg_length) AS avg_length, avg(hits) AS avg_hits, count(*) AS profiles
FROM profiles WHERE country IS NOT NULL GROUP BY country"""
)

GLOBAL_AVERAGES_SQL = (
    "WITH"
    + _PROFILES
    + "\nSELECT avg(avg_length) AS avg_length, avg(hits) AS avg_hits, count(*) AS profiles FROM profiles"
)

PREDICT_IP_SESSIONS_SQL = (
    "WITH"
    + _PROFILES
    + ","
    + _PROBES_LOCATED
    + f""",
countries AS (
    SELECT country, avg(avg_length) AS avg_length, avg(hits) AS avg_hits FROM profiles
    WHERE country IS NOT NULL GROUP BY country
),
overall AS (SELECT avg(avg_length) AS avg_length, avg(hits) AS avg_hits FROM profiles),
canon AS (
    SELECT probe_id,
        CASE WHEN {ip_num_sql('ip')} IS NOT NULL THEN
            CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 1) AS BIGINT) AS VARCHAR) || '.' ||
            CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 2) AS BIGINT) AS VARCHAR) || '.' ||
            CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 3) AS BIGINT) AS VARCHAR) || '.' ||
            CAST(CAST(split_part(trim(ip, ' ' || chr(9)), '.', 4) AS BIGINT) AS VARCHAR) END AS canon
    FROM ip_probes
),
decided AS (
    SELECT p.probe_id, p.ip,
        CASE
            WHEN f.client_ip IS NOT NULL THEN 'exact'
            WHEN p.loc_id IS NULL THEN 'global'
            WHEN p.city IS NULL OR p.city = '' THEN CASE WHEN c.country IS NOT NULL THEN 'country' ELSE 'global' END
            WHEN n.probe_id IS NOT NULL THEN 'city'
            WHEN c.country IS NOT NULL THEN 'country'
            ELSE 'global'
        END AS tier,
        f.avg_length AS ex_len, f.hits AS ex_hits, n.avg_length AS ci_len, n.hits AS ci_hits,
        c.avg_length AS co_len, c.avg_hits AS co_hits
    FROM probes_located p
    JOIN canon k USING (probe_id)
    LEFT JOIN profiles f ON f.client_ip = k.canon
    LEFT JOIN nearest n ON n.probe_id = p.probe_id
    LEFT JOIN countries c ON c.country = p.country
)
SELECT probe_id, ip, tier,
    CAST(CASE tier WHEN 'exact' THEN ex_len WHEN 'city' THEN ci_len WHEN 'country' THEN co_len
         ELSE (SELECT avg_length FROM overall) END AS DOUBLE) AS pred_length,
    CAST(CASE tier WHEN 'exact' THEN ex_hits WHEN 'city' THEN ci_hits WHEN 'country' THEN co_hits
         ELSE (SELECT avg_hits FROM overall) END AS DOUBLE) AS pred_hits
FROM decided"""
)

COUNTRY_HOURLY_TRAFFIC_SQL = (
    "WITH"
    + _REQUESTS
    + ","
    + _RANGES
    + f""",
clients AS (
    SELECT client_ip, {ip_num_sql('client_ip')} AS ip_num FROM (SELECT DISTINCT client_ip FROM requests)
),
client_country AS (
    SELECT c.client_ip, r2.country FROM clients c
    LEFT JOIN ranges r2 ON c.ip_num BETWEEN r2.ip_start AND r2.ip_end
)
SELECT cc.country, CAST(floor(q.ts / 3600) * 3600 AS BIGINT) AS hour_start, count(*) AS requests,
    count(DISTINCT q.client_ip) AS clients
FROM requests q JOIN client_country cc USING (client_ip)
GROUP BY 1, 2"""
)

SESSIONS_BY_COUNTRY_SQL = (
    "WITH"
    + _SESSIONS
    + ","
    + _RANGES
    + f""",
clients AS (
    SELECT client_ip, {ip_num_sql('client_ip')} AS ip_num FROM (SELECT DISTINCT client_ip FROM sessions)
),
client_country AS (
    SELECT c.client_ip, r2.country FROM clients c
    LEFT JOIN ranges r2 ON c.ip_num BETWEEN r2.ip_start AND r2.ip_end
)
SELECT cc.country, count(*) AS sessions, count(DISTINCT s.client_ip) AS clients,
    avg(s.session_length) AS avg_session_length, CAST(sum(s.url_hits) AS BIGINT) AS url_hits
FROM sessions s JOIN client_country cc USING (client_ip)
GROUP BY 1"""
)

MINUTE_BUCKETS_SQL = "WITH" + _BUCKETS + "\nSELECT ts, elb, client_ip, backend, method, bucket_start FROM bucketed"

MINUTE_METRICS_SQL = "WITH" + _BUCKETS + "\nSELECT * FROM metrics"

NEXT_MINUTE_LOAD_SQL = (
    "WITH"
    + _BUCKETS
    + """
SELECT * FROM (
    SELECT bucket_start, lead(bucket_start) OVER (ORDER BY bucket_start) AS next_bucket_start,
        lead(posts + gets) OVER (ORDER BY bucket_start) / 60.0 AS next_load
    FROM metrics
) WHERE next_bucket_start IS NOT NULL"""
)

LOAD_FEATURES_SQL = _trailing(10)

STORE_TRAINING_SET_SQL = _trailing(5)


def load_features_sql(window: int) -> str:
    """Training rows with ``window`` trailing buckets."""
    return _trailing(window)

STREAM_CLOCK_MINUTE_TRAFFIC_SQL = (
    "WITH"
    + _REQUESTS
    + """
SELECT CAST(floor(ts / 60) * 60 AS BIGINT) AS minute_start, count(*) AS requests,
    count(*) FILTER (WHERE method = 'GET') AS gets, count(*) FILTER (WHERE method <> 'GET') AS posts,
    count(DISTINCT client_ip) AS clients
FROM requests GROUP BY 1"""
)

CLIENT_PORT_CHURN_SQL = (
    "WITH"
    + _SESSIONS
    + """,
ports AS (
    SELECT client_ip, backend, session_start, count(*) AS requests, count(DISTINCT client_port) AS ports
    FROM sessionized GROUP BY ALL
)
SELECT client_ip, CAST(sum(requests) AS BIGINT) AS requests, count(*) AS sessions,
    avg(ports) AS avg_ports, max(ports) AS max_ports
FROM ports GROUP BY client_ip"""
)

# Lines whose backend status is '-' are valid here; a 0 in its place lets the common pattern judge the rest.
HOURLY_BACKEND_ERRORS_SQL = f"""WITH
statuses AS (
    SELECT DISTINCT line AS original, split_part(line, ' ', 9) AS status,
        regexp_replace(line, '^((?:\\S+ ){{8}})- ', '\\1' || '0 ') AS line
    FROM lb_log_lines
),
hours AS (
    SELECT split_part(line, ' ', 2) AS elb, split_part(line, ' ', 4) AS backend, status,
        CAST(epoch(strptime(substr(line, 1, 13), '%Y-%m-%dT%H')) AS BIGINT) AS hour_start
    FROM statuses WHERE {_VALID_LINE}
),
judged AS (
    SELECT *, backend = '-' OR status = '-' OR regexp_full_match(status, '0+') AS unanswered,
        regexp_full_match(status, '0*5[0-9][0-9]') AS failed
    FROM hours
)
SELECT elb, backend, hour_start, count(*) AS requests,
    count(*) FILTER (unanswered) AS unanswered, count(*) FILTER (failed AND NOT unanswered) AS server_errors
FROM judged GROUP BY elb, backend, hour_start
HAVING count(*) > 0"""

# --- pages and evaluation ----------------------------------------------------------------------

_PAGE = "split_part(split_part({url}, ' ', 1), '?', 1)"

PAGE_RESPONSE_TIMES_SQL = (
    "WITH"
    + _REQUESTS.replace("SELECT\n        CAST(epoch", "SELECT line,\n        CAST(epoch", 1)
    + f""",
timed AS (
    SELECT {_PAGE.format(url='url')} AS page, string_split(line, ' ')[5:7] AS times FROM requests
),
plain AS (
    SELECT page, CAST(times[1] AS DOUBLE) + CAST(times[2] AS DOUBLE) + CAST(times[3] AS DOUBLE) AS seconds
    FROM timed WHERE regexp_full_match(array_to_string(times, ' '), '[0-9]+(\\.[0-9]+)?( [0-9]+(\\.[0-9]+)?){{2}}')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY page ORDER BY seconds) AS place, count(*) OVER (PARTITION BY page) AS n FROM plain
)
SELECT page, count(*) AS requests, sum(seconds) AS total_seconds,
    min(seconds) FILTER (100 * place >= 50 * n) AS p50,
    min(seconds) FILTER (100 * place >= 95 * n) AS p95,
    min(seconds) FILTER (100 * place >= 99 * n) AS p99
FROM ranked GROUP BY page"""
)

PAGE_TRANSITIONS_SQL = (
    "WITH"
    + _REQUESTS.replace("SELECT\n        CAST(epoch", "SELECT line,\n        CAST(epoch", 1)
    + f""",
views AS (
    SELECT client_ip, ts, {_PAGE.format(url='url')} AS page,
        rpad(substr(regexp_extract(split_part(line, ' ', 1), '\\.([0-9]+)', 1), 1, 6), 6, '0') AS fraction
    FROM requests
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY client_ip ORDER BY ts, fraction, page) AS place FROM views
),
paired AS (
    SELECT coalesce(b.ts - a.ts < 1800, false) AS follows, a.page AS before, b.page AS after, a.place IS NOT NULL AS was, b.place IS NOT NULL AS is_
    FROM placed a FULL JOIN placed b ON a.client_ip = b.client_ip AND b.place = a.place + 1
),
pairs AS (
    SELECT before AS from_page, after AS to_page FROM paired WHERE follows
    UNION ALL SELECT before, NULL FROM paired WHERE NOT follows AND was
    UNION ALL SELECT NULL, after FROM paired WHERE NOT follows AND is_
)
SELECT from_page, to_page, count(*) AS transitions FROM pairs GROUP BY ALL"""
)

EVALUATE_IP_PREDICTION_SQL = (
    "WITH"
    + _PROFILES
    + f""",
p AS (SELECT *, {ip_num_sql('client_ip')} AS num FROM profiles),
near AS (
    SELECT a.client_ip, b.avg_length, b.hits
    FROM p a JOIN p b ON a.city = b.city AND a.client_ip <> b.client_ip AND a.city <> 'NONE'
    QUALIFY row_number() OVER (PARTITION BY a.client_ip ORDER BY abs(a.num - b.num), b.num, b.client_ip) = 1
),
land AS (
    SELECT a.client_ip, avg(b.avg_length) AS avg_length, avg(b.hits) AS hits
    FROM p a JOIN p b ON a.country = b.country AND a.client_ip <> b.client_ip GROUP BY a.client_ip
),
world AS (
    SELECT a.client_ip, avg(b.avg_length) AS avg_length, avg(b.hits) AS hits
    FROM p a JOIN p b ON a.client_ip <> b.client_ip GROUP BY a.client_ip
),
predicted AS (
    SELECT CASE WHEN n.client_ip IS NOT NULL THEN 'city' WHEN l.client_ip IS NOT NULL THEN 'country' ELSE 'global' END AS tier,
        p.avg_length, p.hits, coalesce(n.avg_length, l.avg_length, w.avg_length) AS length_, coalesce(n.hits, l.hits, w.hits) AS hits_,
        w.avg_length AS world_length, w.hits AS world_hits
    FROM p JOIN world w USING (client_ip) LEFT JOIN near n USING (client_ip) LEFT JOIN land l USING (client_ip)
)
SELECT tier, count(*) AS clients, avg((length_ - avg_length) ** 2) AS mse_length, avg((hits_ - hits) ** 2) AS mse_hits,
    avg((world_length - avg_length) ** 2) AS global_mse_length, avg((world_hits - hits) ** 2) AS global_mse_hits
FROM predicted GROUP BY tier"""
)

CONCURRENT_SESSIONS_SQL = (
    "WITH"
    + _SESSIONS
    + """,
counted AS (SELECT backend, start_ts, session_length FROM sessions UNION ALL SELECT NULL, start_ts, session_length FROM sessions),
seconds AS (SELECT backend, unnest(range(start_ts, start_ts + session_length)) AS second FROM counted),
levels AS (SELECT backend, second, count(*) AS open FROM seconds GROUP BY ALL),
minutes AS (
    SELECT backend, second - second % 60 AS minute_start, max(open) AS peak_sessions, sum(open) / 60.0 AS avg_sessions
    FROM levels GROUP BY ALL
),
begun AS (SELECT backend, start_ts - start_ts % 60 AS minute_start, count(*) AS started FROM counted GROUP BY ALL)
SELECT m.backend, m.minute_start, m.peak_sessions, CAST(m.avg_sessions AS DOUBLE) AS avg_sessions, coalesce(b.started, 0) AS started
FROM minutes m LEFT JOIN begun b ON m.backend IS NOT DISTINCT FROM b.backend AND m.minute_start = b.minute_start"""
)

_VISITS = """,
visit_flags AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) >= 1800, true) AS opens FROM requests
),
visits AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY client_ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM visit_flags
)"""

PAGES_VISITED_TOGETHER_SQL = (
    "WITH"
    + _REQUESTS
    + _VISITS
    + f""",
opened AS (SELECT DISTINCT client_ip, visit, {_PAGE.format(url='url')} AS page FROM visits),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT client_ip, visit FROM opened)),
pages AS (SELECT page, count(*) AS n FROM opened GROUP BY page),
pairs AS (
    SELECT a.page AS page_a, b.page AS page_b, count(*) AS visits
    FROM opened a JOIN opened b ON a.client_ip = b.client_ip AND a.visit = b.visit AND a.page < b.page GROUP BY ALL
)
SELECT page_a, page_b, visits, a.n AS visits_a, b.n AS visits_b, CAST(visits AS DOUBLE) * total.n / (a.n * b.n) AS lift
FROM pairs JOIN pages a ON a.page = page_a JOIN pages b ON b.page = page_b, total
WHERE 1000 * visits >= total.n"""
)

LAST_VISITS_SQL = (
    "WITH"
    + _REQUESTS
    + f""",
asked AS (
    SELECT row_number() OVER () AS n, probe_id, ip, asked_at,
        CASE WHEN {ip_num_sql('ip')} IS NOT NULL THEN
            array_to_string([CAST(CAST(part AS BIGINT) AS VARCHAR) FOR part IN string_split(trim(ip, ' ' || chr(9)), '.')], '.') END AS canon
    FROM ip_probes
),
seen AS (
    SELECT a.n, q.ts, q.url, coalesce(q.ts - lag(q.ts) OVER (PARTITION BY a.n ORDER BY q.ts) >= 1800, true) AS opens
    FROM asked a JOIN requests q ON q.client_ip = a.canon AND (a.asked_at IS NULL OR q.ts <= epoch(a.asked_at))
),
latest AS (SELECT n, max(ts) FILTER (opens) AS visit_start, max(ts) AS last_ts FROM seen GROUP BY n),
answers AS (
    SELECT n, visit_start, last_ts, count(*) AS requests, max(url) FILTER (ts = last_ts) AS last_url
    FROM seen JOIN latest USING (n) WHERE ts >= visit_start GROUP BY ALL
)
SELECT probe_id, ip, visit_start, last_ts, requests, last_url FROM asked LEFT JOIN answers USING (n)"""
)
