"""Loading and data-quality jobs, deduplication of event tables, flat tables
of nested columns and identifier protection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.functions.columns import dedupe_by_key
from vaultframe.operators import changes, constraints, people, quality
from vaultframe.session import mark_complete, new_run_dir, run_concurrently, write_parquet
from vaultframe.sources import loading, nested
from vaultframe.sources.schemas import BANK_TABLES, key_column
from vaultframe.sources.tables import read_table, read_tables


def load_bank_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed load of all twelve tables; returns rows read, loaded and quarantined per table."""
    run = new_run_dir(spark, "load_bank_tables", out_dir)
    report = write_parquet(loading.load_bank_tables(spark, data_dir, run), f"{run}/report")
    mark_complete(spark, run)
    return report


def load_with_constraints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all twelve tables as the bank's schema would; returns every refused row with its reason.

    Writes each table's inserted rows under ``tables``, its refused rows under ``refused``, and broken vaults,
    interest and feedback under ``entries``. Tables that don't refer to one another are loaded side by side.
    """
    run = new_run_dir(spark, "load_with_constraints", out_dir)
    inserted: dict[str, DataFrame] = {}
    refused: dict[str, DataFrame] = {}

    def load(table: str) -> None:
        result = constraints.insert_rows(table, read_table(spark, data_dir, table), inserted)
        refused[table] = write_parquet(result.refused, f"{run}/refused/{table}")
        rows, entries = constraints.set_entries_apart(table, result.inserted)
        inserted[table] = write_parquet(rows, f"{run}/tables/{table}")
        if table in ("branches", "fixed_deposits", "tickets"):
            entries.write.parquet(f"{run}/entries/{table}")

    for step in constraints.LOAD_STEPS:
        run_concurrently({table: (lambda name=table: load(name)) for table in step})
    mark_complete(spark, run)
    parts = [refused[table].select(F.lit(table).alias("table_name"), F.col(key_column(table)).cast("string").alias("row_key"),
                                   "reason") for table in BANK_TABLES]
    return reduce(DataFrame.unionAll, parts)


def validate_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row breaking a column rule: not_null, enum, length or range."""
    return quality.validate_tables(read_tables(spark, data_dir, *quality.RULE_TABLES))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeated in key columns and declared-unique columns."""
    return quality.check_unique(read_tables(spark, data_dir, *BANK_TABLES))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference names no parent, for every foreign key."""
    return quality.check_references(read_tables(spark, data_dir, *BANK_TABLES))


def quality_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Findings per table and check kind, combining all three checks.

    The three finding sets are written first, side by side, and the summary
    counts the written files, so each check runs once.
    """
    tables = read_tables(spark, data_dir, *BANK_TABLES)
    run = new_run_dir(spark, "quality_summary", out_dir)
    found = run_concurrently({
        "row_rules": lambda: write_parquet(quality.validate_tables(tables), f"{run}/row_rules"),
        "unique": lambda: write_parquet(quality.check_unique(tables), f"{run}/unique"),
        "references": lambda: write_parquet(quality.check_references(tables), f"{run}/references")})
    rows, uniq, refs = found["row_rules"], found["unique"], found["references"]
    summary = write_parquet(quality.quality_summary(list(BANK_TABLES), rows, uniq, refs), f"{run}/summary")
    mark_complete(spark, run)
    return summary


# The event tables whose rows may be replayed copies.
EVENT_TABLES = ("logins", "cash_events", "card_payments")


def deduplicate_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each event table with one row per event id; report rows in and out."""
    run = new_run_dir(spark, "deduplicate_events", out_dir)

    def dedupe(name: str) -> tuple[str, int, int, int]:
        raw = read_table(spark, data_dir, name)
        clean = write_parquet(dedupe_by_key(raw, key_column(name)), f"{run}/{name}")
        rows_in, rows_out = raw.count(), clean.count()
        return name, rows_in, rows_out, rows_in - rows_out

    report = list(run_concurrently({name: (lambda n=name: dedupe(n)) for name in EVENT_TABLES}).values())
    mark_complete(spark, run)
    return spark.createDataFrame(report, "table_name string, rows_in bigint, rows_out bigint, copies_removed bigint")


def branch_holdings_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat holdings table, one row per branch vault."""
    run = new_run_dir(spark, "branch_holdings_table", out_dir)
    return write_parquet(nested.branch_holdings(read_table(spark, data_dir, "branches")), f"{run}/branch_holdings")


def interest_schedule_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat interest schedule table of all fixed deposits."""
    run = new_run_dir(spark, "interest_schedule_table", out_dir)
    return write_parquet(nested.interest_schedule(read_table(spark, data_dir, "fixed_deposits")),
                         f"{run}/interest_schedule")


def feedback_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat service feedback table, at most one row per ticket."""
    run = new_run_dir(spark, "feedback_table", out_dir)
    return write_parquet(nested.service_feedback(read_table(spark, data_dir, "tickets")), f"{run}/feedback")


def protect_identifiers(spark: SparkSession, data_dir: str, key: bytes, out_dir: str | None = None) -> DataFrame:
    """Write the customers table with national identifiers encrypted under ``key``.

    Returns customer_id and the ciphertext read back from the written table.
    """
    run = new_run_dir(spark, "protect_identifiers", out_dir)
    protected = write_parquet(changes.protect_identifiers(read_table(spark, data_dir, "customers"), key),
                              f"{run}/customers")
    return protected.select("customer_id", protected["ssn"].alias("ssn_protected"))


#: Tables whose rows name a customer.
OF_CUSTOMERS = ("accounts", "credit_cards", "loan_applications", "fixed_deposits", "logins", "card_payments", "payment_audit")


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge people who are registered as several customers and write every table with the kept ids.

    Returns each customer of such a person, with the kept id, how many they were, and the accounts moved.
    """
    run = new_run_dir(spark, "merge_duplicate_customers", out_dir)
    customers = read_table(spark, data_dir, "customers")
    found = write_parquet(people.duplicate_customers(customers), f"{run}/duplicates")
    gone = found.where("customer_id <> kept_customer_id")
    tables = {name: read_table(spark, data_dir, name) for name in OF_CUSTOMERS}
    moved = tables["accounts"].join(gone.select("customer_id"), "customer_id").groupBy("customer_id").agg(
        F.count("*").alias("accounts_moved"))
    written = {name: (lambda n=name: write_parquet(people.under_kept_ids(tables[n], found), f"{run}/{n}")) for name in tables}
    run_concurrently({"customers": lambda: write_parquet(
        customers.join(gone.select("customer_id"), "customer_id", "left_anti").select(*customers.columns), f"{run}/customers"),
        **written})
    mark_complete(spark, run)
    return found.join(moved, "customer_id", "left").withColumn(
        "accounts_moved", F.coalesce("accounts_moved", F.lit(0).cast("bigint")))
