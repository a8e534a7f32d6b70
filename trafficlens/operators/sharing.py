"""A copy of the requests that can be given to others.

Client addresses become keyed hashes (HMAC-SHA-256), since anyone can hash all four
billion addresses without a key and compare. Query strings, ports and user agents
are left out.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.parsing import page_of
from trafficlens.operators.geo import client_locations

_HASH_BLOCK = 64


def pseudonym(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a string under ``secret``, in lower-case hex."""
    key = (hashlib.sha256(secret).digest() if len(secret) > _HASH_BLOCK else secret).ljust(_HASH_BLOCK, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def shareable_requests(requests: DataFrame, ranges: DataFrame, secret: bytes) -> DataFrame:
    """``ts, elb, client, country, backend, method, page`` of every request, with a pseudonym as client.

    The same secret gives the same pseudonyms in every run. It stands in the query
    plan, so keep plans and event logs of this job as private as the secret.
    """
    if not secret:
        raise ValueError("an empty secret hides nothing")
    clients = client_locations(requests.select("client_ip").distinct(), ranges)
    named = clients.select("client_ip", pseudonym(F.col("client_ip"), secret).alias("client"), "country")
    return requests.join(named, "client_ip").select("ts", "elb", "client", "country", "backend", "method", page_of(F.col("url")).alias("page"))
