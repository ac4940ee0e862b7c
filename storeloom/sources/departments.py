"""The twelve department tables, read lazily from one folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

# Department tables as they land, one Parquet table each.
DEPARTMENT_TABLES = (
    "product_catalog",
    "merchant_registry",
    "staff_roster",
    "campaign_catalog",
    "customer_profiles",
    "customer_jobs",
    "order_headers",
    "line_prices",
    "line_products",
    "order_assignments",
    "campaign_touches",
    "delivery_delays",
)

# Order-side tables that reference an order id.
ORDER_SIDE_TABLES = (
    "line_prices",
    "line_products",
    "order_assignments",
    "campaign_touches",
    "delivery_delays",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class DepartmentTables(Mapping[str, DataFrame]):
    """Read-on-demand mapping from table name to DataFrame.

    Nothing is read until a table is used, and each table is read once per
    instance, so a plan that uses a table twice scans the same relation and
    Spark can reuse the exchange.
    """

    def __init__(self, spark: SparkSession, root: str, names: tuple[str, ...] = DEPARTMENT_TABLES):
        self.spark = spark
        self.root = root
        self._names = names
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_departments(spark: SparkSession, root: str) -> DepartmentTables:
    return DepartmentTables(spark, root)
