"""Stored click fields derived from a raw request's path id and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign then ASCII digits, nothing else (no white space, no dot).
INT64_TEXT = r"\A[+-]?[0-9]+\z"
# Leading or trailing white space, Unicode spaces included.
EDGE_SPACE = r"(?U)\A\s+|\s+\z"
# "host:port" with no colon or bracket in host, or "[host]:port".
HOST_PORT = r"\A(?:\[([^\[\]]*)\]|([^:\[\]]*)):[^:\[\]]*\z"
# The request's UTC minute as written into the derived key.
MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm':00Z'"


def text(c) -> Column:
    """A header or form value; an absent (NULL) value reads as ''."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def parse_int64(raw) -> Column:
    """Signed 64-bit integer from text, or NULL when it is not sign-and-digits or overflows."""
    s = text(raw)
    return F.when(s.rlike(INT64_TEXT), s.try_cast("bigint"))


def one_to_one_lower(c) -> Column:
    """Lower-case with one character per character: dotted capital I becomes a plain i
    (the translation runs only on the rare values that contain it)."""
    s = text(c)
    return F.lower(F.when(s.contains("İ"), F.translate(s, "İ", "i")).otherwise(s))


def _folded(c) -> Column:
    return one_to_one_lower(c)


def client_ip(forwarded_for, remote_addr) -> Column:
    """First entry of a non-empty forwarded list, trimmed (may be ''); otherwise the
    host of ``host:port`` / ``[host]:port``, or the whole remote address."""
    ff = text(forwarded_for)
    remote = text(remote_addr)
    first = F.regexp_replace(F.substring_index(ff, ",", 1), EDGE_SPACE, "")
    return F.when(ff != "", first).otherwise(F.regexp_replace(remote, HOST_PORT, "$1$2"))


def country_code(header, default: str = "US") -> Column:
    """The country header as sent, or the default when it is empty."""
    h = text(header)
    return F.when(h != "", h).otherwise(F.lit(default))


def device_type(user_agent) -> Column:
    """mobile / tablet / desktop by the first matching substring of the lower-cased agent."""
    ua = _folded(user_agent)
    return (
        F.when(ua.contains("mobile") | ua.contains("android") | ua.contains("iphone"), F.lit("mobile"))
        .when(ua.contains("tablet") | ua.contains("ipad"), F.lit("tablet"))
        .otherwise(F.lit("desktop"))
    )


def browser_name(user_agent) -> Column:
    """Browser by ordered substring rules on the lower-cased agent; Edge before Chrome."""
    ua = _folded(user_agent)
    return (
        F.when(ua.contains("edg"), F.lit("Edge"))
        .when(ua.contains("chrome"), F.lit("Chrome"))
        .when(ua.contains("firefox"), F.lit("Firefox"))
        .when(ua.contains("safari"), F.lit("Safari"))
        .otherwise(F.lit("Other"))
    )


def derived_key(link_id, ip, user_agent, referrer, request_time) -> Column:
    """SHA-256 of 'link|ip|agent|referrer|UTC minute' as unpadded URL-safe base64 (43 chars).

    Requests in the same calendar minute with equal fields share the key;
    12:30:59 and 12:31:00 do not. Needs the session time zone set to UTC.
    """
    lid = F.col(link_id) if isinstance(link_id, str) else link_id
    ts = F.col(request_time) if isinstance(request_time, str) else request_time
    message = F.concat_ws(
        "|", lid.cast("string"), text(ip), text(user_agent), text(referrer), F.date_format(ts, MINUTE_FORMAT)
    )
    b64 = F.base64(F.unhex(F.sha2(message, 256)))
    url_safe = F.replace(F.replace(b64, F.lit("+"), F.lit("-")), F.lit("/"), F.lit("_"))
    return F.substring(url_safe, 1, 43)


def idempotency_key(header, derived: Column) -> Column:
    """A non-empty client key, kept exactly, wins over the derived key."""
    h = text(header)
    return F.when(h != "", h).otherwise(derived)
