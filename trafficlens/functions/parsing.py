"""Column expressions that validate and parse one load-balancer access-log line.

A valid line holds, from its first character, single-space-separated tokens:

    time balancer client backend t_request t_backend t_response
    balancer_status backend_status bytes_in bytes_out "METHOD URL VERSION" ...

The time is ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` and must name a real UTC
instant; the four numeric fields are ASCII digits only (a backend status of
``-`` fails); the request is double-quoted, ends at the first quote before a
space or the line's end (quotes inside a URL are part of it), and holds exactly
three non-whitespace tokens; the client token holds exactly one ``:``. Anything
after the request's closing quote (user agent, TLS cipher and protocol) is
ignored.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time token: year, month, day, hour, minute, second, optional fraction, 'Z'.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?Z "

# The eleven leading tokens (time, balancer, client, backend, three processing times,
# two statuses, bytes in, bytes out) and the quoted three-token request. Tokens are matched
# possessively: each ends at a space, so there is nothing to go back for.
LINE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?Z"
    r" \S++ \S++ \S++ \S++ \S++ \S++"
    r" [0-9]++ [0-9]++ [0-9]++ [0-9]++"
    r' "\S*+(?<!") \S++(?<!") \S+"(?: |$)'
)

# Prefixes of LINE_PATTERN, used to name the first check a rejected line fails.
FIELDS_PATTERN = r"^\S+ \S+ \S+ \S+ \S+ \S+ \S+ "
NUMBERS_PATTERN = FIELDS_PATTERN + r"[0-9]+ [0-9]+ [0-9]+ [0-9]+ "


def _instant(line: Column) -> Column:
    # The first 19 characters are the date and time. The zone is named, so the session's own has no part in it.
    return F.unix_seconds(F.concat(F.substring(line, 1, 19), F.lit("Z")).try_cast("timestamp"))


def time_is_real(line: Column) -> Column:
    """True when the leading time token names a real calendar instant (no Feb 30, no hour 24)."""
    return _instant(line).isNotNull() & (F.substring(line, 1, 4) != "0000")


def epoch_seconds(line: Column) -> Column:
    """Whole UTC epoch seconds of the leading time token, fraction dropped.

    Only meaningful where :func:`time_is_real` holds; independent of the
    session time zone.
    """
    return _instant(line)


def _token(line: Column, index: int) -> Column:
    # Tokens before the request are single-space separated in a valid line; substring_index
    # works on the UTF-8 bytes directly, without splitting the whole line.
    return F.substring_index(F.substring_index(line, " ", index + 1), " ", -1)


def client_token(line: Column) -> Column:
    return _token(line, 2)


def has_one_colon(token: Column) -> Column:
    first = F.locate(":", token)
    return (first > 0) & (F.call_function("locate", F.lit(":"), token, first + 1) == 0)


def is_valid_line(line: Column) -> Column:
    """The whole validity rule as one boolean expression; null lines are invalid.

    One regular-expression match per line; the time and client checks then
    read fixed positions and split tokens.
    """
    shaped = F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))
    return F.when(shaped, time_is_real(line) & has_one_colon(client_token(line))).otherwise(F.lit(False))


def rejection_reason(line: Column) -> Column:
    """Short label of the first check an invalid line fails; null for a valid line."""
    return (
        F.when(line.isNull() | (line == ""), F.lit("empty"))
        .when(~line.rlike(TIME_PATTERN), F.lit("time_format"))
        .when(~time_is_real(line), F.lit("time_invalid"))
        .when(~line.rlike(FIELDS_PATTERN), F.lit("fields"))
        .when(~line.rlike(NUMBERS_PATTERN), F.lit("numbers"))
        .when(~line.rlike(LINE_PATTERN), F.lit("request"))
        .when(~has_one_colon(client_token(line)), F.lit("client"))
    )


def parsed_columns(line: Column) -> list[Column]:
    """The seven request columns of a valid line."""
    # One split serves all columns. The request is the next three tokens after the first eleven.
    token = [F.get(F.split(line, " ", 15), F.lit(i)) for i in range(14)]
    client = token[2]
    return [
        epoch_seconds(line).alias("ts"),
        token[1].alias("elb"),
        F.substring_index(client, ":", 1).alias("client_ip"),
        F.substring_index(client, ":", -1).alias("client_port"),
        token[3].alias("backend"),
        F.substring(token[11], 2, 2**31 - 1).alias("method"),
        # The last quote closes the request.
        F.regexp_replace(F.concat(token[12], F.lit(" "), token[13]), r'"[^"]*$', "").alias("url"),
    ]


def epoch_microseconds(line: Column) -> Column:
    """UTC epoch microseconds of the leading time token; further digits are dropped."""
    fraction = F.regexp_extract(line, r"^[^ .]{19}\.([0-9]{1,6})", 1)
    return epoch_seconds(line) * 1_000_000 + F.rpad(fraction, 6, "0").cast("long")


def response_seconds(line: Column) -> Column:
    """Sum of the three processing times; null where one is no plain number (balancers write -1 without an answer)."""
    times = [_token(line, i) for i in (4, 5, 6)]
    plain = [F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.cast("double")) for t in times]
    return plain[0] + plain[1] + plain[2]


def page_of(url: Column) -> Column:
    """The page behind a logged URL: without the HTTP version and the query string."""
    return F.substring_index(F.substring_index(url, " ", 1), "?", 1)
