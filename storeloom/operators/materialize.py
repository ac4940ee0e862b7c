"""Cutting lineage by writing an intermediate result once.

An eager reliable ``checkpoint()`` runs its plan twice unless the data is
cached: once to count, once more to write the checkpoint files. Writing the
result as Parquet into the session's checkpoint folder (shared storage on a
cluster) computes it exactly once, and reading it back gives a plan that
starts from the stored files, so later jobs and retries after a lost
executor never recompute the upstream stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from storeloom.settings import checkpoint_dir


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return it read back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
