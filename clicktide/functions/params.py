"""Query-string parameters of the history API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.request_fields import INT64_TEXT, text

INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1
DEFAULT_PAGE = 50
MAX_PAGE = 100


def parse_query_int(raw) -> Column:
    """Base-10 integer with optional sign; unparsable or empty is 0, overflow clamps to the 64-bit bound."""
    s = text(raw)
    parsed = s.try_cast("bigint")
    return (
        F.when(~s.rlike(INT64_TEXT), F.lit(0).cast("bigint"))
        .when(parsed.isNotNull(), parsed)
        .when(s.startswith("-"), F.lit(INT64_MIN).cast("bigint"))
        .otherwise(F.lit(INT64_MAX).cast("bigint"))
    )


def page_limit(n: Column) -> Column:
    """A page size of 0 or less, or above 100, becomes 50."""
    return F.when((n <= 0) | (n > MAX_PAGE), F.lit(DEFAULT_PAGE).cast("bigint")).otherwise(n)


def page_limit_value(n: int) -> int:
    """The same rule for a page size given as a job parameter."""
    return DEFAULT_PAGE if n <= 0 or n > MAX_PAGE else n
