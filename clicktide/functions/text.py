"""Text clean-up for links, usernames, names and referrers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.request_fields import EDGE_SPACE, one_to_one_lower, text

# Route words of the web service; a profile with one of these slugs cannot be served.
RESERVED_SLUGS = ("login", "logout", "register", "dashboard", "links", "api", "metrics", "static", "up")

# Schemes (compared case-insensitively) that a link URL may keep as typed.
KEPT_URL_PREFIXES = ("http://", "https://", "mailto:", "tel:")


def normalize_url(url) -> Column:
    """Trim; keep allowed schemes and '/'-relative paths; prefix anything else with https://.

    Nothing is rejected: '//host' stays and 'ftp://x' becomes 'https://ftp://x'.
    """
    trimmed = F.regexp_replace(text(url), EDGE_SPACE, "")
    lowered = F.lower(trimmed)
    keep = trimmed.startswith("/")
    for prefix in KEPT_URL_PREFIXES:
        keep = keep | lowered.startswith(prefix)
    return F.when(keep, trimmed).otherwise(F.concat(F.lit("https://"), trimmed))


def slugify(username) -> Column:
    """Lower-case; each run of characters outside a-z0-9 becomes one '-'; outer '-' removed."""
    lowered = one_to_one_lower(username)
    dashed = F.regexp_replace(lowered, "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, r"\A-+|-+\z", "")


def _first_upper(name) -> Column:
    first = F.substring(text(name), 1, 1)
    upper = F.upper(first)
    # Upper-casing maps one code point to one; a letter whose upper case is longer stays.
    return F.when(F.length(upper) == F.length(first), upper).otherwise(first)


def initials(first_name, last_name) -> Column:
    """First code point of each name, upper-cased; an empty name adds nothing."""
    return F.concat(_first_upper(first_name), _first_upper(last_name))


def is_routable_slug(slug) -> Column:
    """True when the slug has no '.' and is not a route word (exact, case-sensitive)."""
    s = text(slug)
    return ~s.contains(".") & ~s.isin(*RESERVED_SLUGS)


def referrer_host(referrer) -> Column:
    """Lower-cased host after the first '://', up to '/', '?', '#' or ':'; else 'direct'."""
    r = text(referrer)
    return F.when(r.contains("://"), F.lower(F.regexp_extract(r, "://([^/?#:]*)", 1))).otherwise(F.lit("direct"))
