"""Warehouse tables stored through the Spark catalog.

A table is replaced by writing a complete new version under a fresh name and
then pointing a view with the table's name at it. The switch is one catalog
operation, so readers see either the old or the new table and never a
partly written one; a stopped write leaves only an unreferenced version.
Old versions are left in place for the operators' retention policy: this
module never deletes data.
"""

from __future__ import annotations

import itertools
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_seq = itertools.count(1)
_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")

# Column of a stored version that names the delivery which brought a row; tables are read without it.
DELIVERY = "delivery"

# Property of a table's view that names the stored version it shows.
_VERSION = "storeloom.version"


def _checked_delivery(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
        raise ValueError(f"bad delivery name {name!r}")
    return name


class Warehouse:
    """Named tables of one catalog database.

    ``location`` (optional) places the database's files; otherwise the
    session's SQL warehouse directory is used, which on a cluster is shared
    storage.
    """

    def __init__(self, spark: SparkSession, database: str = "storeloom", location: str | None = None):
        if not _NAME.match(database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.database = database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
        self._token = uuid.uuid4().hex[:10]

    def _qualified(self, name: str) -> str:
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"{self.database}.{name}"

    def _new_version(self, name: str) -> str:
        return self._qualified(f"{name}__v{self._token}_{next(_seq)}")

    def replace(self, name: str, df: DataFrame, bucket_by: tuple[int, str] | None = None,
                delivery: str | None = None) -> DataFrame:
        """Store ``df`` as the new content of ``name``.

        ``bucket_by`` = (buckets, column) stores the rows hash-bucketed and
        sorted on that column, so later aggregations and joins on it read
        co-located rows without a shuffle. With ``delivery`` the rows are
        stored under that name, and later deliveries can be added. Returns the
        stored version itself, which later replacements of ``name`` do not
        change.
        """
        version = self._new_version(name)
        columns = df.columns
        if delivery is not None:
            df = df.withColumn(DELIVERY, F.lit(_checked_delivery(delivery)))
        if bucket_by:
            # One task holds all rows of a bucket, so each bucket is one file.
            df = df.repartition(*bucket_by)
        writer = df.write.format("parquet")
        if delivery is not None:
            writer = writer.partitionBy(DELIVERY)
        if bucket_by:
            writer = writer.bucketBy(*bucket_by).sortBy(bucket_by[1])
        writer.saveAsTable(version)
        shown = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} TBLPROPERTIES ('{_VERSION}' = '{version}') AS SELECT {shown} FROM {version}")
        return self.spark.table(version).select(columns)

    def _version_of(self, name: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)} ('{_VERSION}')").first()["value"]

    def append(self, name: str, df: DataFrame, delivery: str | None = None) -> DataFrame:
        """Append rows to the current version of a table, creating it on first use.

        Columns are matched by name. With ``delivery`` the rows take the place
        of those that an earlier attempt at the same delivery has left, so a
        stopped append can be repeated and adds nothing twice. The table must
        have been created with a delivery then.
        """
        if not self.exists(name):
            return self.replace(name, df, delivery=delivery)
        version = self._version_of(name)
        stored = self.spark.table(version)
        columns = [c for c in stored.columns if c != DELIVERY]
        if (DELIVERY in stored.columns) != (delivery is not None):
            raise ValueError(f"{name} is stored {'by' if delivery is None else 'without'} delivery")
        if delivery is None:
            df.select(columns).write.insertInto(version)
        else:
            into = f"INSERT OVERWRITE TABLE {version} PARTITION ({DELIVERY} = '{_checked_delivery(delivery)}')"
            self.spark.sql(into + " SELECT * FROM {rows}", rows=df.select(columns))
        return self.table(name)

    def by_delivery(self, name: str) -> DataFrame:
        """A table's rows with the delivery that brought each."""
        return self.spark.table(self._version_of(name))

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Publish a query over table names as a catalog view, evaluated on every read.

        The names are looked up again at each read, so the view follows every
        later replacement of its tables, in this session and in others.
        """
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}")
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)
