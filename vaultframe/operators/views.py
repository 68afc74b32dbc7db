"""The bank's standing views: account overview, loan status, branch performance
and counter transaction summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.columns import branch_key, dedupe_by_key, full_name, utc_date


def _account_beneficiaries(accounts: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Accounts with ``b``, their number of beneficiary rows (0 when none)."""
    per_account = beneficiaries.groupBy("account_id").agg(F.count(F.lit(1)).alias("b"))
    return (accounts.select("account_id", "customer_id", "balance")
            .join(per_account, "account_id", "left")
            .withColumn("b", F.coalesce("b", F.lit(0).cast("bigint"))))


def account_overview(customers: DataFrame, accounts: DataFrame, beneficiaries: DataFrame,
                     corrected: bool = False) -> DataFrame:
    """Per customer with accounts: total balance and number of beneficiaries.

    The bank's view joins beneficiaries before summing, so each balance counts
    ``max(1, b)`` times where ``b`` is its account's beneficiary rows; that is the
    default. ``corrected=True`` counts each account once. Beneficiaries are
    aggregated per account first, so no row fans out.
    """
    acc = _account_beneficiaries(accounts, beneficiaries)
    if corrected:
        weighted = F.col("balance")
        out_type = "decimal(22,2)"
    else:
        weighted = F.col("balance") * F.greatest(F.col("b"), F.lit(1))
        out_type = "decimal(38,2)"
    per_customer = acc.groupBy("customer_id").agg(
        F.sum(weighted).cast(out_type).alias("total_balance"),
        F.sum("b").cast("bigint").alias("beneficiary_count"))
    return (customers.select("customer_id", full_name().alias("customer_name"))
            .join(per_customer, "customer_id", "inner")
            .select("customer_id", "customer_name", "total_balance", "beneficiary_count"))


def loan_status(scored: DataFrame, customers: DataFrame) -> DataFrame:
    """Each scored application of an existing customer with the customer's name."""
    return (scored.join(customers.select("customer_id", full_name().alias("customer_name")), "customer_id")
            .select("application_id", "customer_id", "customer_name", F.col("amount").alias("loan_amount"),
                    F.col("decision").alias("loan_status"), "score"))


def loan_status_by_review(applications: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each application of an existing customer with every stored review of it.

    An application without a review has one row with NULL ``loan_status``, ``score`` and ``reviewed_at``; each
    review adds a row. ``reviews`` has the columns of ``score_loans``.
    """
    names = customers.select("customer_id", full_name().alias("customer_name"))
    return (applications.select("application_id", "customer_id", F.col("amount").alias("loan_amount"))
            .join(names, "customer_id")
            .join(reviews.select("application_id", F.col("decision").alias("loan_status"), "score", "reviewed_at"),
                  "application_id", "left")
            .select("application_id", "customer_id", "customer_name", "loan_amount", "loan_status", "score", "reviewed_at"))


def branch_performance(branches: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per branch: accounts held by its customers and their total balance.

    Accounts are summed per customer before meeting customers, so the big join
    carries at most one row per customer, and the per-branch sums are partial
    aggregates that stay small however skewed a branch is; adaptive execution
    turns the final join into a broadcast once it sees one row per branch.
    Branch ids match ignoring letter case; empty branches get 0 accounts and a
    NULL total.
    """
    per_customer = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance").alias("s"))
    per_branch = (customers.select("customer_id", branch_key("branch_id").alias("bkey"))
                  .join(per_customer, "customer_id")
                  .groupBy("bkey")
                  .agg(F.sum("n").alias("total_accounts"),
                       F.sum("s").cast("decimal(22,2)").alias("total_balance")))
    return (branches.select("branch_id", "branch_name", branch_key("branch_id").alias("bkey"))
            .join(per_branch, "bkey", "left")
            .select("branch_id", "branch_name",
                    F.coalesce("total_accounts", F.lit(0)).cast("bigint").alias("total_accounts"),
                    "total_balance"))


def transaction_summary(cash_events: DataFrame, by_day: bool = False) -> DataFrame:
    """Counter (``In-Store``) cash transactions per service type: count and total.

    Replayed copies of an event count once. ``by_day=True`` also groups by the
    UTC date of the event, with NULL times in a group of their own.
    """
    events = dedupe_by_key(cash_events.filter(F.col("channel") == "In-Store"), "event_id")
    keys = [F.col("service_type").alias("transaction_type")]
    if by_day:
        keys = [utc_date("service_at").alias("service_date")] + keys
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"))
