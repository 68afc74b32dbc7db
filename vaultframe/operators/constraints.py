"""Loading tables as a database with declared constraints would: row by row, parents first.

Whether a row is refused depends on the rows before it: a refused row makes no later one a
duplicate and is nobody's parent. Instead of going row by row, duplicates settle in rounds. In each
round every row that comes first among the open rows of all its values is inserted, and the others
with those values are refused. Only rows that share a value with another take part.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultframe.functions.columns import branch_key, casefold_key, dedupe_by_key
from vaultframe.operators.quality import FOREIGN_KEYS, UNIQUE_COLUMNS, row_rules
from vaultframe.session import checkpoint_dir
from vaultframe.sources.schemas import ENUMS, VAULT_FLOOR, key_column, schema_of

# Tables by the order they can be loaded in; those of one step don't refer to one another.
LOAD_STEPS = (("branches",), ("employees", "customers", "cash_events"),
              ("accounts", "credit_cards", "loan_applications", "fixed_deposits", "logins"),
              ("beneficiaries", "tickets", "card_payments"))

# Tables in which rows with one key are copies of one event.
EVENT_TABLES = ("logins", "cash_events", "card_payments")


class Load(NamedTuple):
    inserted: DataFrame  # the table's rows, as given
    refused: DataFrame   # the same columns and `reason`


def _shuffled(rows: DataFrame) -> DataFrame:
    """One side of a join that grows with the tables: it is sorted and merged, never gathered to be broadcast."""
    return rows.hint("merge")


def _breaks_a_rule(table: str) -> Column:
    """Whether a row breaks a column rule; rules on entries of nested columns don't count."""
    breaches = [F.coalesce(breach, F.lit(False)) for column, _, breach in row_rules(table) if "." not in column]
    return reduce(Column.__or__, breaches, F.lit(False))


def _has_parents(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``_parents``: whether every reference is NULL or names an inserted row."""
    found = F.lit(True)
    for i, (_, column, parent, key) in enumerate(ref for ref in FOREIGN_KEYS if ref[0] == table):
        same = branch_key if key == "branch_id" else F.col
        keys = parents[parent].select(same(key).alias(f"_parent{i}")).where(F.col(f"_parent{i}").isNotNull()).distinct()
        rows = rows.join(keys if parent == "branches" else _shuffled(keys), same(column) == F.col(f"_parent{i}"), "left")
        found &= F.col(column).isNull() | F.col(f"_parent{i}").isNotNull()
    return rows.withColumn("_parents", found).drop(*(name for name in rows.columns if name.startswith("_parent")))


def _shared_values(table: str, rows: DataFrame) -> DataFrame:
    """``place``, ``free`` (has its parents), ``column`` and ``value`` where several rows hold an equal value.

    Text is equal ignoring case and accents; ``value`` is then the smallest spelling.
    """
    parts = []
    for column in (key_column(table), *(c for c in UNIQUE_COLUMNS.get(table, ()) if "." not in c)):
        text = isinstance(schema_of(table)[column].dataType, StringType)
        held = rows.select("_place", "_parents", column).where(F.col(column).isNotNull()).withColumn(
            "_value", casefold_key(column) if text else F.col(column))
        groups = held.groupBy("_value").agg(F.min(column).cast("string").alias("value"), F.count("*").alias("n")).where("n > 1")
        parts.append(held.join(_shuffled(groups), "_value").select(
            F.col("_place").alias("place"), F.col("_parents").alias("free"), F.lit(column).alias("column"), "value"))
    return reduce(DataFrame.unionAll, parts)


def insert_first(values: DataFrame) -> DataFrame:
    """Who gets each value when rows are inserted by ascending ``place`` and no value may repeat.

    ``values`` has a row for each ``place``, ``column`` and ``value``. Returns those of the inserted places.
    A chain of rows, each sharing another value with the next, takes a round for every two of its rows.
    """
    checkpoint_dir(values.sparkSession)
    open_, taken = values.checkpoint(), values.limit(0)
    while not open_.isEmpty():
        first = open_.groupBy("column", "value").agg(F.min("place").alias("first"))
        ahead = (open_.join(_shuffled(first), ["column", "value"]).groupBy("place")
                 .agg(F.min(F.col("place") == F.col("first")).alias("ahead")).where("ahead").select("place"))
        won = open_.join(_shuffled(ahead), "place", "left_semi").checkpoint()
        settled = open_.join(_shuffled(won.select("column", "value")), ["column", "value"], "left_semi").select("place").distinct()
        open_ = open_.join(_shuffled(settled), "place", "left_anti").checkpoint()
        taken = taken.unionByName(won)
    return taken


def insert_rows(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> Load:
    """Insert rows in the order of their first column and refuse those that break a constraint.

    ``parents`` holds the inserted rows of the tables that this one refers to. ``reason`` is the first that
    applies: ``row_rule``, ``duplicate`` (of a row inserted before) or ``no_parent``. Of rows with one key,
    the order is that of a hash of the row. Events with one key are one row.
    """
    columns, key = rows.columns, key_column(table)
    if table in EVENT_TABLES:
        judged = _has_parents(table, dedupe_by_key(rows, key), parents).withColumn("_duplicate", F.lit(False))
    else:
        checkpoint_dir(rows.sparkSession)
        place = F.struct(F.col(key).alias("key"), F.xxhash64(*columns).alias("hash"), F.monotonically_increasing_id().alias("row"))
        placed = _has_parents(table, rows.withColumn("_place", place).checkpoint(), parents)
        shared = _shared_values(table, placed.where(~_breaks_a_rule(table))).checkpoint()
        taken = insert_first(shared.where("free").select("place", "column", "value"))
        late = (shared.join(_shuffled(taken.withColumnRenamed("place", "first")), ["column", "value"]).where("first < place")
                .select(F.col("place").alias("_place")).distinct().withColumn("_late", F.lit(True)))
        judged = placed.join(_shuffled(late), "_place", "left").withColumn("_duplicate", F.col("_late").isNotNull())
    reason = (F.when(_breaks_a_rule(table), "row_rule").when(F.col("_duplicate"), "duplicate")
              .when(~F.col("_parents"), "no_parent"))
    judged = judged.select(*columns, reason.alias("reason"))
    return Load(judged.where("reason is null").select(*columns), judged.where("reason is not null"))


def set_entries_apart(table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take broken entries out of nested columns: vaults below the floor, interest with an unknown status,
    and feedback with a rating out of range or an id that an earlier ticket has.

    Returns the rows without them, and the entries as ``table_name``, ``row_key``, ``column_name`` and ``entry`` (JSON).
    """
    key = key_column(table)
    if table == "tickets":
        kept = F.coalesce(F.col("feedback.rating").between(1, 5), F.lit(True))
        firsts = (rows.where(kept & F.col("feedback.feedback_id").isNotNull())
                  .groupBy(F.col("feedback.feedback_id").alias("_id")).agg(F.min(key).alias("_first")))
        rows = rows.join(_shuffled(firsts), F.col("feedback.feedback_id") == F.col("_id"), "left")
        broken = F.col("feedback").isNotNull() & ~(kept & (F.col("_first").isNull() | (F.col("_first") == F.col(key))))
        apart = rows.where(broken).select(key, F.lit("feedback").alias("column_name"), F.col("feedback").alias("entry"))
        rows = rows.withColumn("feedback", F.when(~broken, F.col("feedback"))).drop("_id", "_first")
    elif table in ("branches", "fixed_deposits"):
        column = "vaults" if table == "branches" else "schedule"

        def breaks(entry: Column) -> Column:
            breach = (entry["amount"] < F.lit(VAULT_FLOOR).cast("decimal(12,2)") if table == "branches"
                      else ~entry["status"].isin(*ENUMS[table, "schedule.status"]))
            return F.coalesce(breach, F.lit(False))

        apart = rows.select(key, F.lit(column).alias("column_name"), F.explode(F.filter(column, breaks)).alias("entry"))
        rows = rows.withColumn(column, F.filter(column, lambda entry: ~breaks(entry)))
    else:
        return rows, rows.sparkSession.createDataFrame([], "table_name string, row_key string, column_name string, entry string")
    return rows, apart.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                              "column_name", F.to_json("entry").alias("entry"))
