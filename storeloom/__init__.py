"""Retail order warehouse on Spark.

Department files land in typed staging tables, a star schema of customers,
products, merchants, staff, campaigns, a calendar and an order fact is built
from them, and sales, return-on-ad-spend and quality reports are computed over
the star. Every step is a DataFrame transformation, so the same code runs on a
laptop and on a cluster.
"""

from storeloom.settings import RunSettings

__all__ = ["RunSettings"]
