"""Text keys derived from forum columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag is a non-empty name in angle brackets: '<abc><x-1.2>' holds 'abc' and 'x-1.2'.
TAG_PATTERN = r"<([^<>]+)>"


def tag_list(tags: Column | str) -> Column:
    """The distinct tags of a Tags value, as an array; NULL for NULL."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    return F.array_distinct(F.regexp_extract_all(tags, F.lit(TAG_PATTERN), 1))


def location_key(location: Column | str) -> Column:
    """Location with surrounding white space (any Unicode space) removed, in lower case."""
    location = F.col(location) if isinstance(location, str) else location
    return F.lower(F.regexp_replace(location, r"(?U)^\s+|\s+$", ""))
