"""Column functions that turn raw feed strings into typed values.

Raw feeds are read as strings. A value is only cast after it matches the shape
the column promises, so a bad value becomes NULL (or the documented default)
instead of failing the job under ANSI casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "^[+-]?[0-9]+$"
PLAIN_DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(c) -> Column:
    return F.regexp_replace(_col(c), "^\\s+|\\s+$", "")


def parse_integer(c, type_name: str) -> Column:
    """Integer in the range of ``type_name`` (``int`` or ``bigint``), else NULL.

    Surrounding white space is ignored; the value must be an optionally signed
    run of digits.
    """
    s = _stripped(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(type_name))


def id_or_zero(c, type_name: str = "bigint") -> Column:
    """Integer id, with 0 for a missing or malformed one."""
    return F.coalesce(parse_integer(c, type_name).cast("bigint"), F.lit(0).cast("bigint"))


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half up to ``scale``; anything else gives NULL."""
    s = _stripped(c)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def is_plain_decimal(c) -> Column:
    return _stripped(c).rlike(PLAIN_DECIMAL_PATTERN)


def parse_comma_price(c) -> Column:
    """Legacy price: trimmed, decimal comma turned into a point, 0 when unreadable."""
    text = F.replace(F.trim(_col(c)), F.lit(","), F.lit("."))
    value = F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("decimal(11,2)"))
    return F.coalesce(value, F.lit(0).cast("decimal(11,2)"))


def parse_iso_date(c) -> Column:
    """``YYYY-MM-DD`` text as a date; anything else, including impossible days, gives NULL."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))


def file_date(year="year", month="month", day="day") -> Column:
    """Date of the landed file, rebuilt from its partition columns."""
    return F.make_date(_col(year), _col(month), _col(day))


def zero(type_name: str) -> Column:
    return F.lit(0).cast(type_name)


def stamp_wall_clock(now_utc, time_zone: str) -> Column:
    """Local wall-clock time of a UTC instant, to the second, without a zone."""
    local = F.from_utc_timestamp(F.lit(now_utc).cast("timestamp"), time_zone)
    return F.date_trunc("second", local).cast("timestamp_ntz")
