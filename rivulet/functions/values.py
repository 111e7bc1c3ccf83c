"""Value conversions at the boundaries: counts held as text, epoch
milliseconds to dates, event times to UTC days and reply suffixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional ASCII spaces, an optional sign and decimal digits, optional spaces.
COUNT_TEXT = r"^ *[+-]?[0-9]+ *\z"

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(text: Column | str) -> Column:
    """The number held by a count text, or null when it is not a valid 64-bit integer.

    Valid text is an optional sign and decimal digits with optional surrounding
    ASCII spaces. ``try_cast`` returns null on overflow instead of failing.
    """
    text = _col(text)
    return F.when(text.rlike(COUNT_TEXT), F.trim(text).try_cast("bigint"))


def count_is_valid(text: Column | str) -> Column:
    """True when the text parses (null text counts as a valid zero)."""
    text = _col(text)
    return text.isNull() | parse_count(text).isNotNull()


def count_or_zero(text: Column | str) -> Column:
    """The parsed count, 0 for null text, null for invalid text."""
    text = _col(text)
    return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(parse_count(text))


def count_as_text(count: Column | str) -> Column:
    """Decimal text of a count, without padding."""
    return _col(count).cast("bigint").cast("string")


def millis_to_date(millis: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds, independent of the session time zone."""
    millis = _col(millis)
    return F.date_from_unix_date(F.floor(millis / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def append_suffix(text: Column | str, suffix: str) -> Column:
    """``text`` followed by ``suffix``; null stays null."""
    return F.concat(_col(text), F.lit(suffix))
