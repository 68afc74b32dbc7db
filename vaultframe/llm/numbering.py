"""Numbering the rows of large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which every group is split by a hash of its rows.
PARTS = 4096


def number_rows(rows: DataFrame, group: str, order: list[str], number: str, parts: int = PARTS) -> DataFrame:
    """Add the column ``number``: 0, 1, 2, ... without gaps within each value of ``group``.

    Rows are dealt to parts of their group by a hash of the ``order`` columns. Parts are
    numbered side by side, each after as many rows as the parts before it hold. Rows that
    agree in all ``order`` columns may swap numbers.
    """
    split = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (split.groupBy(group, "_part").count()
              .select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_part").orderBy(*order)
    placed = split.withColumn("_place", F.row_number().over(within) - 1)
    return (placed.join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(number, F.col("_before") + F.col("_place"))
            .drop("_part", "_place", "_group", "_of", "_before"))
