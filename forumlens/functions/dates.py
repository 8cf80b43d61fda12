"""Date and time expressions.

Forum timestamps are wall-clock times without a zone (``timestamp_ntz``), so years, days and
differences computed here never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The vote periods of the headline analysis: years 2019 to 2021 are "during", 2022 is
# "after", and every other year, as well as a missing date, is "before".
DURING_YEARS = (2019, 2021)
AFTER_YEAR = 2022
PERIODS = ("before", "during", "after")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str, strict: bool = False, what: str = "date") -> Column:
    """Parse ISO 8601 text without a zone; an already typed column passes through.

    Unparseable text gives NULL, or with ``strict`` fails the job with a message.
    """
    text = _col(text)
    parsed = text.try_cast("timestamp_ntz")
    if not strict:
        return parsed
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text.cast("string")))
                  ).otherwise(parsed)


def year_text(ts: Column | str) -> Column:
    """The calendar year as four-digit text, e.g. '2017'; NULL stays NULL."""
    return F.lpad(F.year(_col(ts)).cast("string"), 4, "0")


def year_int(ts: Column | str) -> Column:
    return F.year(_col(ts))


def day_text(ts: Column | str) -> Column:
    """The calendar day as 'yyyy-MM-dd'."""
    return _col(ts).cast("date").cast("string")


def period_label(ts: Column | str, during: tuple[int, int] = DURING_YEARS,
                 after: int = AFTER_YEAR) -> Column:
    """'during' for years in ``during``, 'after' for ``after``, 'before' otherwise or NULL."""
    year = F.year(_col(ts))
    return (F.when(year.between(during[0], during[1]), F.lit("during"))
            .when(year == after, F.lit("after"))
            .otherwise(F.lit("before")))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, fractional; negative when ``end`` is earlier."""
    return exact_seconds_between(start, end).cast("double")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a decimal with microseconds, straight from the wall clocks."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")
