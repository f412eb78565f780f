"""Date helpers for valid-time rows.

An open (current) interval ends on ``OPEN_END``. Source exports mark open rows with
``EXPORT_OPEN_END`` instead, which every reader maps to ``OPEN_END``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-end sentinel used in clean tables, and the marker some exports carry instead.
OPEN_END = _dt.date(2099, 1, 1)
EXPORT_OPEN_END = _dt.date(9999, 1, 1)

# Reference date of the data set: ages and tenures are measured up to it.
DATA_AS_OF = _dt.date(2002, 8, 1)


def normalise_open_end(c: Column | str) -> Column:
    """Map the export's open-end marker to ``OPEN_END``; other values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(EXPORT_OPEN_END), F.lit(OPEN_END)).otherwise(c)


def calendar_years(start: Column, end: Column) -> Column:
    """Number of calendar-year boundaries between two dates: ``year(end) - year(start)``.

    2000-12-31 to 2001-01-01 counts 1 (unlike Spark's complete-years ``datediff``)."""
    return (F.year(end) - F.year(start)).cast("int")


def exact_years(start: Column, end: Column) -> Column:
    """Days between two dates divided by 365.25."""
    return F.datediff(end, start).cast("double") / F.lit(365.25)


def as_date(value) -> Column:
    """Literal date column from a ``date`` or ISO text."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)
