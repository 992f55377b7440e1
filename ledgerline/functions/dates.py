"""Date rules: integer YYYYMMDD dates, future dates, months and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import ColumnOrName, col


def as_date_literal(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp_literal(value: str | dt.datetime) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def is_eight_digit(c: ColumnOrName) -> Column:
    """True for 10000000..99999999, NULL for NULL."""
    return col(c).between(10000000, 99999999)


def parse_int_date(c: ColumnOrName, strict: bool = False) -> Column:
    """``YYYYMMDD`` integer to date; NULL unless eight digits and a real calendar date.

    The date is built from the digits with integer arithmetic (about three
    times faster than parsing text); a day past the month's end, such as
    20240230, gives NULL. ``strict=True`` parses text and raises on such a
    date instead.
    """
    c = col(c)
    if strict:
        return F.when(is_eight_digit(c), F.to_date(c.cast("string"), "yyyyMMdd"))
    year = F.floor(c / 10000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    first = F.make_date(year, month, F.lit(1))
    plausible = is_eight_digit(c) & month.between(1, 12) & (day >= 1)
    return F.when(plausible, F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, day - 1)))


def null_future_date(c: ColumnOrName, as_of: str | dt.date) -> Column:
    """Keep dates up to and including ``as_of``; later ones become NULL."""
    c = col(c)
    return F.when(c <= as_date_literal(as_of), c)


def month_start(c: ColumnOrName) -> Column:
    return F.trunc(col(c), "month")


def whole_years_between(born: ColumnOrName, on: ColumnOrName) -> Column:
    """Completed years from ``born`` to ``on``; a 29 February birthday is reached on 1 March."""
    born, on = col(born), col(on)
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def months_between_starts(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    later, earlier = col(later), col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
