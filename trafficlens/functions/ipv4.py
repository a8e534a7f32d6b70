"""IPv4 text to number, as built-in column expressions (Spark has no IPv4 function).

After stripping leading and trailing ASCII spaces and tabs, an address is
valid when it is exactly four groups of 1 to 3 ASCII digits separated by
dots, each at most 255 (leading zeros allowed). Its number is
a*2^24 + b*2^16 + c*2^8 + d as a long; its canonical form drops leading
zeros. Anything else (null, empty, IPv6, full-width digits) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of 1-3 ASCII digits, nothing else (\z: true end of text).
_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _stripped(ip: Column) -> Column:
    return F.btrim(ip, F.lit(" \t"))


def _octets(ip: Column) -> tuple[Column, Column, Column, Column, Column]:
    s = _stripped(ip)
    shaped = F.coalesce(s.rlike(_DOTTED_QUAD), F.lit(False))
    parts = F.split(s, r"\.")
    octets = [F.when(shaped, parts.getItem(i).cast("long")) for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    valid = shaped & F.coalesce(in_range, F.lit(False))
    return valid, *octets


def ipv4_to_long(ip: Column) -> Column:
    """The address number, or null when the text is not a valid IPv4 address."""
    valid, a, b, c, d = _octets(ip)
    return F.when(valid, a * 16777216 + b * 65536 + c * 256 + d)


def ipv4_canonical(ip: Column) -> Column:
    """The address as four decimal values without leading zeros, or null when invalid."""
    valid, a, b, c, d = _octets(ip)
    return F.when(valid, F.concat_ws(".", a.cast("string"), b.cast("string"), c.cast("string"), d.cast("string")))
