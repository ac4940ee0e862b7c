"""Snapshot maintenance: insert-missing, update-in-place, upserts, new columns.

Parquet tables cannot be updated in place, so each operator is a pure
function from the current snapshot and the incoming rows to the next
snapshot; the caller stores it as a new table version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.operators.keys import rank_int_key
from storeloom.operators.materialize import materialize


def insert_missing(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append incoming rows whose key is not in the target (``NOT EXISTS``)."""
    fresh = incoming.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every column of existing keys and insert new keys."""
    kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def changed(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """True when any pair differs, NULL-safely."""
    diff = F.lit(False)
    for o, n in zip(old, new, strict=True):
        diff = diff | ~o.eqNullSafe(n)
    return diff


def upsert_changed(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                   watch: Sequence[str], keep_from_target: Sequence[str] = ()) -> DataFrame:
    """Insert new keys; replace existing rows only when a watched column changed.

    ``keep_from_target`` columns keep the target's value even on replacement.
    Rows of the target without an incoming row stay as they are.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    s = incoming.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    cond = [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys]
    j = t.join(s, cond, "full")
    has_t = F.col(f"t_{keys[0]}").isNotNull()
    has_s = F.col(f"s_{keys[0]}").isNotNull()
    diff = changed([F.col(f"t_{c}") for c in watch], [F.col(f"s_{c}") for c in watch])
    take_new = has_s & (~has_t | diff)
    out = []
    for c in cols:
        if c in keep_from_target:
            v = F.when(has_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        else:
            v = F.when(take_new, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        out.append(v.alias(c))
    return j.select(*out)


def add_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each absent column with its default (``ADD COLUMN IF NOT EXISTS``)."""
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def merge_dimension(existing: DataFrame, source: DataFrame, natural_key: str, surrogate_key: str,
                    attributes: Sequence[str], now_col: Column,
                    new_member_defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Type 1 dimension load into an existing snapshot.

    Members present in the source keep their surrogate key and take the
    source attributes (``updated_at`` is stamped even if nothing changed).
    New natural keys get the next surrogate keys in ascending natural-key
    order. Members absent from the source are kept unchanged. Surrogate keys
    never change. ``new_member_defaults`` fill the columns of new members
    that the source does not carry (validity, audit and constant columns).
    """
    cols = existing.columns
    defaults = dict(new_member_defaults or {})
    source = materialize(source, "members")
    src = source.select(natural_key, *attributes)
    updated = update_from(existing, src, natural_key, attributes, now_col)
    top = existing.agg(F.max(surrogate_key)).first()[0] or 0
    new_members = source.join(existing.select(natural_key), natural_key, "left_anti")
    numbered = rank_int_key(new_members, natural_key, surrogate_key, offset=int(top))
    additions = numbered.select(
        *[(F.col(c) if c in numbered.columns else defaults.get(c, F.lit(None)))
          .cast(existing.schema[c].dataType).alias(c) for c in cols]
    )
    return updated.unionByName(additions)


def update_from(existing: DataFrame, src: DataFrame, natural_key: str,
                attributes: Sequence[str], now_col: Column) -> DataFrame:
    """Overwrite ``attributes`` of members found in ``src`` and stamp ``updated_at``.

    Members without a source row are returned unchanged.
    """
    s = src.select(natural_key, *[F.col(a).alias(f"_src_{a}") for a in attributes]).withColumn(
        "_src_match", F.lit(True)
    )
    j = existing.join(s, natural_key, "left")
    matched = F.coalesce(F.col("_src_match"), F.lit(False))
    out = []
    for c in existing.columns:
        if c in attributes:
            out.append(F.when(matched, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(matched, now_col).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
