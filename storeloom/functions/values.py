"""Parsing of free-text quantities and arrival estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_DAYS = r"^[0-9]+days\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(c: Column | str) -> Column:
    """Keep only ASCII digits; empty or NULL gives NULL.

    ``2px`` gives 2, ``-3`` gives 3, ``2.5kg`` gives 25, ``none`` gives NULL.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_arrival(text: Column | str, order_date: Column | str) -> Column:
    """Resolve an arrival estimate against its order date.

    ``<n>days`` adds n days to the order date, an exact ``YYYY-MM-DD`` that is
    a real calendar date is taken as is, anything else is NULL.
    """
    t = _col(text)
    d = _col(order_date)
    n = F.regexp_extract(t, "^([0-9]+)days", 1).try_cast("int")
    return (
        F.when(t.rlike(RELATIVE_DAYS), F.date_add(d, n))
        .when(t.rlike(ISO_DATE), t.try_cast("date"))
    )
