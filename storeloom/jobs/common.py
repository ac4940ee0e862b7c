"""Shared wiring of the runnable jobs: inputs, settings and the built star."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from storeloom.operators.materialize import materialize
from storeloom.operators.together import run_together
from storeloom.plans import facts, mart_views, roas, staging
from storeloom.settings import RunSettings
from storeloom.sinks.tables import Warehouse
from storeloom.sources.departments import DepartmentTables, read_departments


# Session setting: when "true", jobs over the same folder in one session share
# one context whose dimensions and facts are persisted after first use.
SHARE_CONTEXT = "storeloom.jobs.shareContext"

_shared: dict[tuple[int, str], "JobContext"] = {}


@dataclass
class JobContext:
    """Department tables of one input folder plus the run settings.

    Built pieces (dimensions, the order fact, campaign facts) are created
    once per context and shared by every report that needs them, so one job
    plans each piece a single time.
    """

    spark: SparkSession
    root: str
    settings: RunSettings
    persist: bool = False

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist() if self.persist else df

    @cached_property
    def tables(self) -> DepartmentTables:
        return read_departments(self.spark, self.root)

    @cached_property
    def star(self) -> facts.Star:
        """The six dimensions, each written once so that no later step plans or computes it again."""
        s = facts.build_star(self.spark, self.tables, self.settings)
        built = (s.calendar, s.customer, s.product, s.merchant, s.staff, s.campaign)
        return facts.Star(*map(self._keep, run_together([partial(materialize, d, "dimension") for d in built])))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._keep(facts.fact_orders(self.tables, self.star, self.settings.now))

    @cached_property
    def costed_campaigns(self) -> DataFrame:
        return self._keep(roas.assign_campaign_costs(self.star.campaign, self.settings.now))

    @cached_property
    def campaign_performance(self) -> DataFrame:
        return self._keep(facts.fact_campaign_performance(self.tables["campaign_touches"], self.star,
                                                          self.settings.now))

    @cached_property
    def campaign_cost(self) -> DataFrame:
        return self._keep(facts.fact_campaign_cost(self.costed_campaigns, self.settings.as_of, self.settings.now))

    def store_mart_tables(self, warehouse: Warehouse, names: Sequence[str] = mart_views.TABLES, by_order: bool = False) -> None:
        """Store the tables that marts read.

        With ``by_order`` the order-keyed ones are bucketed: marts then join
        them without a shuffle, which pays once several marts are read.
        """
        plain = self.warehouse_tables()
        campaigns = {
            "dim_campaign": lambda: self.costed_campaigns, "fact_campaign_performance": lambda: self.campaign_performance,
            "fact_campaign_cost": lambda: self.campaign_cost,
        }
        tables = {name: campaigns[name]() if name in campaigns else plain[name] for name in names}
        buckets = staging.order_buckets(self.spark) if by_order else None
        run_together([partial(warehouse.replace, name, table, buckets if name in mart_views.ORDER_KEYED else None)
                      for name, table in tables.items()])

    def mart(self, name: str) -> DataFrame:
        """Publish one mart as a view over stored tables and return it."""
        warehouse = Warehouse(self.spark)
        self.store_mart_tables(warehouse, mart_views.tables_read(name))
        return mart_views.publish_view(warehouse, name, self.settings.calendar_start)

    def warehouse_tables(self) -> dict[str, DataFrame]:
        s = self.star
        return {
            "dim_date": s.calendar, "dim_customer": s.customer, "dim_product": s.product,
            "dim_merchant": s.merchant, "dim_staff": s.staff, "dim_campaign": s.campaign,
            "fact_orders": self.fact_orders,
        }


def context(spark: SparkSession, root: str, settings: RunSettings | None = None) -> JobContext:
    """The context of a job over ``root``.

    With ``storeloom.jobs.shareContext`` set to ``true`` (and default
    settings), jobs of one session over the same folder share a context and
    its persisted pieces; tables changed on disk in between are then not
    seen, so this is meant for sessions that read fixed inputs.
    """
    if settings is None and spark.conf.get(SHARE_CONTEXT, "false") == "true":
        key = (id(spark), root)
        if key not in _shared:
            _shared[key] = JobContext(spark, root, RunSettings(), persist=True)
        return _shared[key]
    return JobContext(spark, root, settings or RunSettings())
