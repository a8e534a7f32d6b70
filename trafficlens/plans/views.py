"""Expose parsed requests and their sessions to Spark SQL.

Analysts who prefer SQL get two session-scoped temporary views, ``requests``
and ``sessions``, over the same plans the DataFrame queries use. The requests
passed in should already be a written table (see ``plans.tables.requests``):
every SQL statement over the views then scans that table instead of
re-parsing the raw log, and a lost executor recomputes from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trafficlens.operators.sessions import sessions

REQUESTS_VIEW = "requests"
SESSIONS_VIEW = "sessions"

# Mean distinct-URL hits per session for each client IP, asked over the views.
AVG_URL_HITS_BY_IP_VIEW_SQL = f"""
SELECT client_ip, CAST(avg(url_hits) AS DOUBLE) AS avg_url_hits
FROM {SESSIONS_VIEW}
GROUP BY client_ip
"""


def register_request_views(requests: DataFrame) -> None:
    """Register ``requests`` and the sessions built from them as temporary views."""
    requests.createOrReplaceTempView(REQUESTS_VIEW)
    sessions(requests).createOrReplaceTempView(SESSIONS_VIEW)
