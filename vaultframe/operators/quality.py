"""Table-wide data-quality checks: column rules, unique keys and references.

The bank's schema declares NOT NULL columns, enums, text lengths, ranges, unique
columns and foreign keys. Parquet enforces none of them, so each becomes a job
that reports the rows breaking it. Every check is a scan with Column
expressions plus at most one aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultframe.functions.columns import branch_key, casefold_key
from vaultframe.sources.schemas import ENUMS, VAULT_FLOOR, key_column

# Columns that must hold a value.
NOT_NULL = {
    "employees": ("salary",),
    "customers": ("birth_date", "ssn", "credit_score"),
    "accounts": ("balance",),
}

# Longest text, in characters, a column may hold.
MAX_LENGTH = {
    "employees": {"first_name": 10, "last_name": 10, "job_title": 20, "email": 50},
    "customers": {"first_name": 100, "last_name": 100, "email": 100, "phone": 20, "address": 500},
    "credit_cards": {"card_number": 16},
    "beneficiaries": {"name": 255},
    "logins": {"ip_address": 45},
}

# Tables whose rows the column rules check.
RULE_TABLES = ("branches", "employees", "customers", "accounts", "credit_cards", "loan_applications",
               "fixed_deposits", "beneficiaries", "tickets", "logins", "cash_events")


def _range_rules(table: str) -> list[tuple[str, Column]]:
    """(column path, breach condition) of the range rules of ``table``."""
    if table == "customers":
        return [("credit_score", ~F.col("credit_score").between(300, 850))]
    if table == "tickets":
        return [("feedback.rating", ~F.col("feedback.rating").between(1, 5))]
    if table == "branches":
        floor = F.lit(VAULT_FLOOR).cast("decimal(12,2)")
        return [("vaults.amount", F.exists("vaults", lambda v: v["amount"] < floor))]
    return []


def _enum_breach(table: str, column: str, allowed: tuple[str, ...]) -> Column:
    if "." in column:  # an enum field inside an array of structs
        array, field = column.split(".")
        return F.exists(array, lambda x: x[field].isNotNull() & ~x[field].isin(*allowed))
    return ~F.col(column).isin(*allowed)


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column path, rule, breach condition) of every column rule of ``table``."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL.get(table, ())]
    rules += [(c, "enum", _enum_breach(table, c, allowed))
              for (t, c), allowed in ENUMS.items() if t == table]
    rules += [(c, "length", F.length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items()]
    rules += [(c, "range", cond) for c, cond in _range_rules(table)]
    return rules


def validate_rows(table: str, df: DataFrame) -> DataFrame:
    """Rows of one table breaking its column rules: table, row key, column, rule.

    All rules are tested in one pass: each becomes a nullable struct, the array of
    breaches is compacted and exploded. A NULL passes every rule but not_null.
    Repeated rows report once.
    """
    rules = row_rules(table)
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, row_key string, column_name string, rule string")
    findings = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, cond in rules]))
    key = key_column(table)
    return (df.select(F.col(key).cast("string").alias("row_key"), F.explode(findings).alias("f"))
            .select(F.lit(table).alias("table_name"), "row_key", "f.column_name", "f.rule")
            .distinct())


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Column-rule findings of every checked table in ``tables``."""
    parts = [validate_rows(name, tables[name]) for name in RULE_TABLES if name in tables]
    return reduce(DataFrame.unionByName, parts)


# Columns declared unique beyond each table's key (its first column).
UNIQUE_COLUMNS = {
    "branches": ("phone",),
    "employees": ("email", "phone"),
    "customers": ("email", "phone"),
    "credit_cards": ("card_number",),
    "tickets": ("feedback.feedback_id",),
}


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values held by more than one row in key columns and declared-unique columns.

    Text compares ignoring case and accents; the group shows its smallest spelling
    in binary order and counts every row holding any spelling, exact repeated rows
    included. Each column is one aggregation whose partial (map-side) step folds
    repeats before the shuffle; numeric keys group exactly, with no collation cost.
    """
    parts = []
    for name, df in tables.items():
        for column in (key_column(name),) + UNIQUE_COLUMNS.get(name, ()):
            values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
            if isinstance(values.schema["value"].dataType, StringType):
                grouped = values.groupBy(casefold_key("value").alias("value_key")).agg(
                    F.min("value").alias("value"), F.count(F.lit(1)).alias("occurrences"))
            else:
                grouped = values.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
            parts.append(grouped.filter(F.col("occurrences") > 1).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("value").cast("string").alias("value"), "occurrences"))
    return reduce(DataFrame.unionByName, parts)


# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("employees", "branch_id", "branches", "branch_id"),
    ("customers", "branch_id", "branches", "branch_id"),
    ("cash_events", "branch_id", "branches", "branch_id"),
    ("accounts", "customer_id", "customers", "customer_id"),
    ("credit_cards", "customer_id", "customers", "customer_id"),
    ("loan_applications", "customer_id", "customers", "customer_id"),
    ("fixed_deposits", "customer_id", "customers", "customer_id"),
    ("logins", "customer_id", "customers", "customer_id"),
    ("card_payments", "customer_id", "customers", "customer_id"),
    ("beneficiaries", "account_id", "accounts", "account_id"),
    ("tickets", "account_id", "accounts", "account_id"),
    ("card_payments", "account_id", "accounts", "account_id"),
    ("card_payments", "card_id", "credit_cards", "card_id"),
)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values that name no parent row, with the number of child rows carrying each.

    Child values are counted per distinct value first, so the anti-join moves one
    row per value, not per child row, and a hot customer collapses map-side.
    Branch ids match ignoring case. NULL references pass.
    """
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        counted = (tables[child].filter(F.col(ccol).isNotNull())
                   .groupBy(F.col(ccol).alias("v")).agg(F.count(F.lit(1)).alias("rows")))
        if pcol == "branch_id":
            parents = tables[parent].select(branch_key(pcol).alias("k")).distinct()
            orphans = counted.join(parents, branch_key("v") == F.col("k"), "left_anti")
        else:
            parents = tables[parent].select(F.col(pcol).alias("v")).distinct()
            orphans = counted.join(parents, "v", "left_anti")
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                                    F.col("v").cast("string").alias("key_value"), "rows"))
    return reduce(DataFrame.unionByName, parts)


CHECK_KINDS = ("row_rule", "unique", "reference")


def quality_summary(table_names: list[str], row_findings: DataFrame, unique_findings: DataFrame,
                    reference_findings: DataFrame) -> DataFrame:
    """Findings and affected rows per (table, check kind), zeros included."""
    spark = row_findings.sparkSession
    rows = row_findings.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("row_key").alias("affected_rows")
    ).withColumn("check_kind", F.lit("row_rule"))
    uniq = unique_findings.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("findings"), F.sum("occurrences").alias("affected_rows")
    ).withColumn("check_kind", F.lit("unique"))
    refs = reference_findings.groupBy(F.col("child_table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("findings"), F.sum("rows").alias("affected_rows")
    ).withColumn("check_kind", F.lit("reference"))
    found = rows.unionByName(uniq).unionByName(refs)
    grid = spark.createDataFrame([(t, k) for t in table_names for k in CHECK_KINDS],
                                 "table_name string, check_kind string")
    return (grid.join(found, ["table_name", "check_kind"], "left")
            .select("table_name", "check_kind",
                    F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"),
                    F.coalesce("affected_rows", F.lit(0)).cast("bigint").alias("affected_rows")))
