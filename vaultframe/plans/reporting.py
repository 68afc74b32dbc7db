"""Read-only report jobs: reports, views and metrics over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultframe.operators import lending, metrics, reports, statements, totals, views
from vaultframe.session import mark_complete, new_run_dir, write_parquet
from vaultframe.sources.tables import read_table, read_tables


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with full name, job title, branch label and branch address, by employee id."""
    t = read_tables(spark, data_dir, "employees", "branches")
    return reports.employee_directory(t["employees"], t["branches"])


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's account count and '$ <sum>' balance label, ordered by the label text."""
    t = read_tables(spark, data_dir, "customers", "accounts")
    return reports.customer_balances(t["customers"], t["accounts"])


def customer_balances_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer balance report ordered by the numeric total."""
    t = read_tables(spark, data_dir, "customers", "accounts")
    return reports.customer_balances(t["customers"], t["accounts"], corrected=True)


def atm_flow_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATM deposit and withdrawal totals per branch, by branch name."""
    t = read_tables(spark, data_dir, "branches", "cash_events")
    return reports.atm_flow_by_branch(t["branches"], t["cash_events"])


def open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with open tickets: accounts holding one and the ticket count."""
    t = read_tables(spark, data_dir, "customers", "accounts", "tickets")
    return reports.open_tickets(t["customers"], t["accounts"], t["tickets"])


def high_card_debt(spark: SparkSession, data_dir: str, threshold: str = "5000.00") -> DataFrame:
    """Customers' debt over cards owing more than the threshold, largest first."""
    t = read_tables(spark, data_dir, "credit_cards", "customers")
    return reports.high_card_debt(t["credit_cards"], t["customers"], threshold)


def deposit_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fixed deposit paired with each active savings or checking account of its owner."""
    t = read_tables(spark, data_dir, "customers", "fixed_deposits", "accounts")
    return reports.deposit_account_pairs(t["customers"], t["fixed_deposits"], t["accounts"])


def deposits_by_beneficiary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit totals per customer and beneficiary name, repeated-name inflation included."""
    t = read_tables(spark, data_dir, "accounts", "beneficiaries", "customers", "fixed_deposits")
    return reports.deposits_by_beneficiary(t["accounts"], t["beneficiaries"], t["customers"],
                                           t["fixed_deposits"])


def deposits_by_beneficiary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit totals per customer and beneficiary name, each shown once."""
    t = read_tables(spark, data_dir, "accounts", "beneficiaries", "customers", "fixed_deposits")
    return reports.deposits_by_beneficiary(t["accounts"], t["beneficiaries"], t["customers"],
                                           t["fixed_deposits"], corrected=True)


def customer_total_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances plus deposits per customer as the double join computes them."""
    t = read_tables(spark, data_dir, "customers", "accounts", "fixed_deposits")
    return reports.customer_total_holdings(t["customers"], t["accounts"], t["fixed_deposits"])


def customer_total_holdings_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances plus deposits per customer, each row counted once."""
    t = read_tables(spark, data_dir, "customers", "accounts", "fixed_deposits")
    return reports.customer_total_holdings(t["customers"], t["accounts"], t["fixed_deposits"],
                                           corrected=True)


def loan_review_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant, credit score, amount and total balance of each reviewable application."""
    t = read_tables(spark, data_dir, "loan_applications", "customers", "accounts")
    return reports.loan_review_inputs(t["loan_applications"], t["customers"], t["accounts"])


def payment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (card, account) pair of one customer with both balances."""
    t = read_tables(spark, data_dir, "credit_cards", "customers", "accounts")
    return reports.payment_candidates(t["credit_cards"], t["customers"], t["accounts"])


def cash_events_with_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cash event beside each vault of its branch."""
    t = read_tables(spark, data_dir, "cash_events", "branches")
    return reports.cash_events_with_holdings(t["cash_events"], t["branches"])


def deletion_blockers(spark: SparkSession, data_dir: str, as_of: str = "2025-04-15") -> DataFrame:
    """Application and live-deposit pairs that block deleting a customer."""
    t = read_tables(spark, data_dir, "customers", "loan_applications", "fixed_deposits")
    return reports.deletion_blockers(t["customers"], t["loan_applications"], t["fixed_deposits"], as_of)


def low_balance_accounts(spark: SparkSession, data_dir: str, limit: str = "1000.00") -> DataFrame:
    """Accounts strictly below the limit, of any type or status."""
    return reports.low_balance_accounts(read_table(spark, data_dir, "accounts"), limit)


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with accounts: total balance and beneficiaries, inflation included."""
    t = read_tables(spark, data_dir, "customers", "accounts", "beneficiaries")
    return views.account_overview(t["customers"], t["accounts"], t["beneficiaries"])


def account_overview_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with accounts: plain total balance and beneficiaries."""
    t = read_tables(spark, data_dir, "customers", "accounts", "beneficiaries")
    return views.account_overview(t["customers"], t["accounts"], t["beneficiaries"], corrected=True)


def loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with its applicant's name and the review's decision and score."""
    t = read_tables(spark, data_dir, "loan_applications", "customers", "accounts")
    scored = lending.scored_applications(t["loan_applications"], t["customers"], t["accounts"])
    return views.loan_status(scored, t["customers"])


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and total balance of each branch's customers, empty branches included."""
    t = read_tables(spark, data_dir, "branches", "customers", "accounts")
    return views.branch_performance(t["branches"], t["customers"], t["accounts"])


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter cash transactions by service type: count and total."""
    return views.transaction_summary(read_table(spark, data_dir, "cash_events"))


def transaction_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter cash transactions by UTC day and service type: count and total."""
    return views.transaction_summary(read_table(spark, data_dir, "cash_events"), by_day=True)


def debt_to_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card debt over account balance per customer as the joined sums compute it."""
    t = read_tables(spark, data_dir, "credit_cards", "customers", "accounts")
    return metrics.debt_to_liquidity(t["credit_cards"], t["customers"], t["accounts"])


def debt_to_liquidity_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card debt over account balance per customer, each row counted once."""
    t = read_tables(spark, data_dir, "credit_cards", "customers", "accounts")
    return metrics.debt_to_liquidity(t["credit_cards"], t["customers"], t["accounts"], corrected=True)


def deposit_annual_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly interest of each deposit with the rate rounded to a whole percent."""
    return metrics.deposit_annual_return(read_table(spark, data_dir, "fixed_deposits"))


def deposit_annual_return_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly interest of each active deposit at its exact rate."""
    return metrics.deposit_annual_return(read_table(spark, data_dir, "fixed_deposits"), corrected=True)


def product_suggestion(spark: SparkSession, data_dir: str, as_of: str = "2025-04-15") -> DataFrame:
    """An account product for every customer from age in completed years."""
    return metrics.product_suggestion(read_table(spark, data_dir, "customers"), as_of)


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's balance as a percentage of its limit, with a percent label."""
    return metrics.card_utilization(read_table(spark, data_dir, "credit_cards"))


def active_deposit_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's total of active fixed deposits, 0.00 when none."""
    t = read_tables(spark, data_dir, "customers", "fixed_deposits")
    return metrics.active_deposit_total(t["customers"], t["fixed_deposits"])


def interest_schedule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and paid deposit interest per due month and deposit status."""
    return reports.interest_schedule_summary(read_table(spark, data_dir, "fixed_deposits"))


def ticket_feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, feedback and average valid rating per ticket category."""
    return reports.ticket_feedback_summary(read_table(spark, data_dir, "tickets"))


def store_overviews(accounts: DataFrame, branches: DataFrame, customers: DataFrame, beneficiaries: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Write the branch and customer totals of all accounts, to be kept up to date by ``refresh_overviews``."""
    spark = accounts.sparkSession
    return write_parquet(totals.account_totals(accounts, branches, customers, beneficiaries),
                         f"{new_run_dir(spark, 'overviews', out_dir)}/totals")


def refresh_overviews(stored: DataFrame, changes: DataFrame, branches: DataFrame, customers: DataFrame,
                      beneficiaries: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Bring stored totals up to date by account changes as ``compare_snapshots`` finds them.

    Writes the batch and the refreshed totals, and returns them as the two reports show them.
    """
    spark = stored.sparkSession
    run = new_run_dir(spark, "overviews", out_dir)
    batch = totals.signed_changes(write_parquet(changes, f"{run}/changes"))
    fresh = write_parquet(totals.refresh_totals(stored, totals.account_totals(batch, branches, customers, beneficiaries)),
                          f"{run}/totals")
    mark_complete(spark, run)
    return totals.show_totals(fresh, branches)


def account_statements(spark: SparkSession, data_dir: str, year: int = 2023, out_dir: str | None = None) -> DataFrame:
    """Write a year's monthly statement of every account that moved."""
    run = new_run_dir(spark, "account_statements", out_dir)
    t = read_tables(spark, data_dir, "account_snapshots", "payment_audit")
    return write_parquet(statements.account_statements(t["account_snapshots"], t["payment_audit"], year), f"{run}/statements")
