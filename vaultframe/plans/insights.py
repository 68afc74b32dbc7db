"""Analytics jobs: login patterns, balance distributions and combined profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultframe.operators import activity, profiles
from vaultframe.operators.cash_ledger import post_cash
from vaultframe.session import new_run_dir, write_parquet
from vaultframe.sources.tables import read_table, read_tables


def failed_logins_by_customer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins per customer and day with the distinct addresses used."""
    return activity.failed_logins_by_customer_day(read_table(spark, data_dir, "logins"))


def login_distinct_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct login addresses per customer."""
    return activity.login_distinct_ips_approx(read_table(spark, data_dir, "logins"))


def account_balance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th-percentile balance per account type."""
    return activity.account_balance_quantiles_approx(read_table(spark, data_dir, "accounts"))


def login_break_ins(spark: SparkSession, data_dir: str, failures: int = 3) -> DataFrame:
    """Successful logins that end a run of failed ones, the mark of a guessed password."""
    return activity.login_break_ins(read_table(spark, data_dir, "logins"), failures)


def customer_risk_profile(spark: SparkSession, data_dir: str, as_of: str = "2025-04-15") -> DataFrame:
    """One risk row per customer: product, deposits, debt ratio, utilisation and loans."""
    t = read_tables(spark, data_dir, "customers", "accounts", "credit_cards", "fixed_deposits",
                    "loan_applications")
    return profiles.customer_risk_profile(t["customers"], t["accounts"], t["credit_cards"],
                                          t["fixed_deposits"], t["loan_applications"], as_of)


def branch_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-branch scorecard; the cash posting it needs is written once and read back."""
    t = read_tables(spark, data_dir, "branches", "employees", "customers", "accounts", "cash_events")
    run = new_run_dir(spark, "branch_scorecard", out_dir)
    outcomes = write_parquet(post_cash(t["cash_events"], t["branches"]), f"{run}/cash_outcomes")
    return profiles.branch_scorecard(t["branches"], t["employees"], t["customers"], t["accounts"],
                                     t["cash_events"], outcomes)
