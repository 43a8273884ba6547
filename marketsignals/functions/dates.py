"""Date and time column expressions.

Exchange rows carry Republic of China calendar dates ``yyy/mm/dd`` whose year
is the Gregorian year minus 1911. Timestamps are instants; the UTC day of an
instant is computed from epoch microseconds so no session time zone leaks in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_space

_ROC = r"^([0-9]+)/([0-9]+)/([0-9]+)$"
#: Dates as nearly all cells have them.
_SHORT_ROC = r"^[0-9]{1,3}/[0-9]{1,2}/[0-9]{1,2}\z"
ROC_YEAR_OFFSET = 1911
_DAY_MICROS = 86_400_000_000


def roc_date(c) -> Column:
    """Gregorian date of a ``y/m/d`` ROC text, NULL when malformed or non-existent.

    1911 is added to the year before the date is checked, so a leap day such
    as ``113/02/29`` (2024-02-29) survives while ``112/02/29`` does not.

    A text of the usual form is cast after its year is replaced; others are trimmed
    and taken apart, which takes several times as long.
    """
    cell = F.col(c) if isinstance(c, str) else c
    usual_year = F.substring_index(cell, "/", 1).try_cast("int") + ROC_YEAR_OFFSET
    usual = F.concat_ws("-", usual_year.cast("string"), F.replace(F.substring_index(cell, "/", -2), F.lit("/"), F.lit("-")))
    t = strip_space(cell)
    ok = t.rlike(_ROC)
    parts = F.split(t, "/")
    year = F.get(parts, 0).try_cast("int") + ROC_YEAR_OFFSET
    month = F.get(parts, 1).try_cast("int")
    day = F.get(parts, 2).try_cast("int")
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    return F.when(cell.rlike(_SHORT_ROC), usual.try_cast("date")).when(ok & in_range, F.try_to_date(text, "y-M-d"))


def utc_day(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_MICROS)).cast("int"))


def utc_day_end(d) -> Column:
    """First instant after the UTC day ``d`` (midnight UTC of the next day)."""
    c = F.col(d) if isinstance(d, str) else d
    return F.timestamp_micros((F.unix_date(c).cast("bigint") + 1) * F.lit(_DAY_MICROS))


def month_start(d) -> Column:
    """First day of the month of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")
