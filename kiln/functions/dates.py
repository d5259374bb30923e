"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: dt.datetime | dt.date) -> Column:
    """The calendar date of a load stamp, as a literal."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return F.lit(day)


def as_of_timestamp(as_of: dt.datetime) -> Column:
    """A load stamp as a ``timestamp_ntz`` literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def int_to_date(c: Column | str, strict: bool = False) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    NULL, 0 and values whose decimal text is not 8 characters long (a minus
    sign counts) give NULL. An 8-character value that is no calendar date
    (20230231) gives NULL, or raises when ``strict``.

    The default path splits the integer arithmetically and checks month and
    day against the calendar, which keeps the work inside generated code
    instead of formatting and parsing text per row.
    """
    v = _col(c)
    if strict:
        text = v.cast("string")
        return F.when((v != F.lit(0)) & (F.length(text) == F.lit(8)), F.to_date(text, "yyyyMMdd"))
    # Negative 8-character values (a minus sign and 7 digits) are no dates.
    year = F.floor(v / 10000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    shaped = (v >= F.lit(10_000_000)) & (v <= F.lit(99_999_999)) & month.between(1, 12) & (day >= 1)
    month_end = F.dayofmonth(F.last_day(F.when(shaped, F.make_date(year, month, F.lit(1)))))
    return F.when(shaped & (day <= month_end), F.make_date(year, month, day))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def age_in_years(birth: Column | str, on: Column) -> Column:
    """Whole years completed between ``birth`` and the date ``on``."""
    birth = _col(birth)
    years = F.year(on) - F.year(birth)
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return (years - F.when(before_birthday, F.lit(1)).otherwise(F.lit(0))).cast("int")
