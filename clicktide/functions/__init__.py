"""Column expressions used by the operators. All are built-in Spark SQL functions,
so they run inside whole-stage code generation."""

from clicktide.functions.request_fields import (
    browser_name,
    client_ip,
    country_code,
    derived_key,
    device_type,
    idempotency_key,
    parse_int64,
    text,
)
from clicktide.functions.text import (
    RESERVED_SLUGS,
    initials,
    is_routable_slug,
    normalize_url,
    referrer_host,
    slugify,
)
from clicktide.functions.params import page_limit, parse_query_int

__all__ = [
    "RESERVED_SLUGS",
    "browser_name",
    "client_ip",
    "country_code",
    "derived_key",
    "device_type",
    "idempotency_key",
    "initials",
    "is_routable_slug",
    "normalize_url",
    "page_limit",
    "parse_int64",
    "parse_query_int",
    "referrer_host",
    "slugify",
    "text",
]
