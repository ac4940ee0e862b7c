"""Delivery status rules derived from a recorded delay in days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOGISTICS_PROVIDER = "Standard"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivery_columns(delay: Column | str) -> dict[str, Column]:
    """Status, processing hours, on-time flag and provider from a delay.

    A NULL delay counts as 0. ``Delivered`` at 0, ``Delayed`` above,
    ``Unknown`` below (early). Hours are 24 + 24 * delay; on time means at
    most 48 hours and delivered, which reduces to a delay of exactly 0. Hours
    beyond a 32-bit integer are NULL.
    """
    d = F.coalesce(_col(delay), F.lit(0))
    hours = (F.lit(24) + F.lit(24) * d.cast("bigint")).try_cast("int")
    status = F.when(d == 0, "Delivered").when(d > 0, "Delayed").otherwise("Unknown")
    return {
        "delivery_status": status,
        "logistics_provider": F.lit(LOGISTICS_PROVIDER),
        "processing_time_hours": hours,
        "on_time_delivery": (hours <= 48) & (status == "Delivered"),
    }


def on_time_with_grace(has_delay_row: Column | str, delay: Column | str, grace_days: int = 3) -> Column:
    """Older rule: on time when the delay is at most ``grace_days``.

    Unknown (NULL) for orders without a delay row; a delay row whose delay is
    NULL counts as late.
    """
    has_row = _col(has_delay_row)
    d = _col(delay)
    return F.when(~has_row, F.lit(None).cast("boolean")).otherwise(
        F.coalesce(d <= grace_days, F.lit(False))
    )
