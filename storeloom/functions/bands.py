"""Labelling a value by the first threshold it reaches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, thresholds: Sequence[tuple[float, str]], default: str,
         null_label: str | None = None, at_most: bool = False) -> Column:
    """Chained CASE: the label of the first threshold ``value`` reaches.

    With ``at_most`` the test is ``value <= t`` (thresholds ascending), else
    ``value >= t`` (thresholds descending). A NULL value gets ``null_label``,
    or ``default`` when no NULL label is given.
    """
    expr = None
    if null_label is not None:
        expr = F.when(value.isNull(), null_label)
    for t, label in thresholds:
        test = value <= F.lit(t) if at_most else value >= F.lit(t)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(default)


# Return-on-ad-spend ratings of one campaign.
ROAS_RATINGS = [(3, "Excellent (3x+)"), (2, "Good (2-3x)"), (1, "Break-even (1-2x)")]
ROAS_POOR = "Poor (<1x)"

# Profitability by margin percentage.
PROFITABILITY = [(200, "Highly Profitable"), (100, "Profitable"), (0, "Marginal")]

# Monthly performance level by ROAS.
MONTHLY_LEVELS = [(20, "Excellent"), (10, "Good"), (5, "Fair"), (1, "Poor")]

# Overall rating of a campaign by its mean monthly ROAS.
OVERALL_RATINGS = [(20, "High Performer"), (10, "Good Performer"), (5, "Moderate Performer")]

# Consistency by the standard deviation of monthly ROAS (at most).
CONSISTENCY = [(5, "Very Consistent"), (10, "Consistent"), (20, "Variable")]
