"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_NAMES = "January|February|March|April|May|June|July|August|September|October|November|December"
_LONG_DATE_PATTERN = rf"(?i)\A(?:{_MONTH_NAMES}) [0-9]{{1,2}}, (?!0000)[0-9]{{4}}\z"


def spelled_date(text: Column) -> Column:
    """Parse a date such as ``May 7, 2015``; return null for other formats and invalid dates."""
    return F.when(text.rlike(_LONG_DATE_PATTERN), F.try_to_date(text, "MMMM d, yyyy"))


def loose_date(text: Column) -> Column:
    """Parse common date formats: ``May 7, 2015``, ``Jun 7 15``, ``6/7/2015``, ``2015-06-07``.

    Ambiguous dates are read month first, and two-digit years as 20xx.
    """
    normalized = F.trim(F.regexp_replace(text, r"[\h,.]+", " "))
    abbreviated = F.regexp_replace(normalized, r"\A([A-Za-z]{3})[A-Za-z]*", "$1")
    formats = {
        r"[A-Za-z]{3} \d\d? \d{4}": "MMM d yyyy",
        r"[A-Za-z]{3} \d\d? \d\d": "MMM d yy",
        r"\d\d?/\d\d?/\d{4}": "M/d/yyyy",
        r"\d{4}-\d\d?-\d\d?": "yyyy-M-d",
    }
    candidates = [
        F.when(
            abbreviated.rlike(rf"\A{pattern}\z"),
            F.try_to_date(abbreviated, date_format),
        )
        for pattern, date_format in formats.items()
    ]
    return F.coalesce(*candidates)


def truncate_to_day(timestamp: Column) -> Column:
    """Return the date part of a timestamp."""
    return timestamp.cast("date")


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def to_month_partition(timestamp: Column) -> Column:
    """Return the month as a partition value such as 202103, or 0 for a null date."""
    day = truncate_to_day(timestamp)
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))
