"""Dates written as text in the retail feeds.

Sales carry ``M/d/yy`` (two-digit years mean 20yy), the calendar ``M/d/yyyy``
and delivery files a ``yyyyMMdd`` stamp in their name.  Impossible days and
other shapes give NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
CALENDAR_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_short_date(c) -> Column:
    """``M/d/yy`` text (one or two digits for month and day) as a DATE in 20yy."""
    t = _col(c)
    return F.when(t.rlike(SHORT_DATE_TEXT), F.try_to_date(t, "M/d/yy"))


def parse_calendar_date(c) -> Column:
    """``M/d/yyyy`` text as a DATE."""
    t = _col(c)
    return F.when(t.rlike(CALENDAR_DATE_TEXT), F.try_to_date(t, "M/d/yyyy"))


def delivery_date(source_file) -> Column:
    """The ``yyyyMMdd`` date written in a delivery file name before ``.csv``."""
    stamp = F.regexp_extract(_col(source_file), r"([0-9]{8})\.csv$", 1)
    return F.when(stamp != "", F.try_to_date(stamp, "yyyyMMdd"))
