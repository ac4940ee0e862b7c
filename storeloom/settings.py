"""Run parameters and session helpers shared by every job."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import SparkSession

# Default business calendar covered by dim_date.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# Default run date and run timestamp used when a caller passes none.
DEFAULT_AS_OF = date(2024, 6, 30)
DEFAULT_NOW = datetime(2024, 6, 30, 0, 0, 0)

# Open-ended validity of a dimension member.
END_OF_TIME = datetime(9999, 12, 31, 0, 0, 0)


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one warehouse run.

    ``now`` stamps load times (``effective_date``, ``updated_at`` ...);
    ``as_of`` is the business date of the run (future-order checks, cost
    dates, today's orders). Calendar bounds define ``dim_date``.
    """

    now: datetime = DEFAULT_NOW
    as_of: date = DEFAULT_AS_OF
    calendar_start: date = CALENDAR_START
    calendar_end: date = CALENDAR_END
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one if absent.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that is used
    as is. Only in local runs may it be unset; a folder below the SQL warehouse
    directory is used then.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
        configured = base.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Session settings this library is tuned for.

    Adaptive execution re-plans joins from runtime sizes (broadcasting small
    dimensions, splitting skewed partitions such as the hot product) and
    coalesces small shuffle partitions toward the advisory size (64 MB), so
    ``shuffle_partitions`` can be set for the largest shuffle (about the
    shuffled bytes over 128 MB) and smaller ones shrink by themselves. Scan
    splits of 128 MB keep every task's input well inside executor memory.
    ANSI mode stays on, so every parse uses ``try_*`` functions and an
    arithmetic overflow fails the job instead of producing wrong money.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf
