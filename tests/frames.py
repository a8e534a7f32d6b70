"""Small tables that tests build from tuples."""

def requests_frame(spark, rows):
    """Requests from (client_ip, client_port, backend, ts, url[, method, elb]) tuples."""
    from trafficlens.sources.logs import REQUESTS_SCHEMA

    full = []
    for r in rows:
        client_ip, port, backend, ts, url = r[:5]
        method = r[5] if len(r) > 5 else "GET"
        elb = r[6] if len(r) > 6 else "lb"
        full.append((ts, elb, client_ip, port, backend, method, url))
    return spark.createDataFrame(full, REQUESTS_SCHEMA)
