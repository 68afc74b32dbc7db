"""What changed between two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fingerprint(columns: list[str]) -> Column:
    """128 bits that differ when a value does; NULLs are marked, since a hash passes over them."""
    values = [*columns, *(F.col(c).isNull() for c in columns)]
    return F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))


def compare_snapshots(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ: ``change``, ``changed_columns``, the newer row as ``row`` and the older one as ``before``.

    ``change`` is ``insert``, ``delete`` or ``update``; ``changed_columns`` lists the columns that an update
    changes, in the table's order. A deleted key has no ``row``, an inserted one no ``before``. Two NULLs are alike. Keys must be unique and not NULL.

    All rows meet by key and fingerprint alone; whole rows are only fetched for the keys that changed.
    """
    columns = newer.columns
    prints = [df.select(key, _fingerprint(columns).alias(name)) for df, name in ((older, "_old"), (newer, "_new"))]
    changed = prints[0].join(prints[1], key, "full").where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        key, F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update").alias("change"))
    before = older.select(F.col(key).alias("_key"), F.struct(*columns).alias("before"))
    after = newer.select(F.col(key).alias("_key"), F.struct(*columns).alias("row"))
    rows = (changed.join(before, F.col(key) == F.col("_key"), "left").drop("_key")
            .join(after, F.col(key) == F.col("_key"), "left").drop("_key"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in columns if c != key)))
    return rows.select(key, "change", F.when(F.col("change") == "update", differing).alias("changed_columns"), "row", "before")


def apply_changes(older: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The newer snapshot, from the older one and what ``compare_snapshots`` found."""
    untouched = older.join(changes.select(key), key, "left_anti").select(*older.columns)
    return untouched.unionByName(changes.where("row is not null").select("row.*"))
