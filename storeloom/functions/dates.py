"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, quarter, month, ISO week, day, weekday (Sunday = 0), names.

    Month and day names are full English names without padding.
    """
    d = _col(c)
    dow = F.dayofweek(d) - 1
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "week": F.weekofyear(d),
        "day": F.dayofmonth(d),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": dow.isin(0, 6),
    }


def month_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "month")


def quarter_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "quarter")
