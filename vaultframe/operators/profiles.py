"""Combined views: one risk row per customer and one scorecard row per branch.

Both are joins of per-key aggregates that other jobs define. Every input is
first reduced to one row per customer (or branch), so the joins are one-to-one
and share the same hash partitioning on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.columns import branch_key
from vaultframe.operators import metrics, reports, views
from vaultframe.operators.cash_ledger import branch_positions
from vaultframe.operators.lending import scored_applications


def customer_risk_profile(customers: DataFrame, accounts: DataFrame, cards: DataFrame,
                          deposits: DataFrame, applications: DataFrame,
                          as_of_date: str = "2025-04-15") -> DataFrame:
    """Age band product, active deposits, debt to liquidity, utilisation and loan decisions."""
    products = metrics.product_suggestion(customers, as_of_date).select("customer_id", "suggested_account")
    deposits_total = metrics.active_deposit_total(customers, deposits)
    ratio = metrics.debt_to_liquidity(cards, customers, accounts, corrected=True)
    util = (metrics.card_utilization(cards).groupBy("customer_id")
            .agg(F.max("utilization").alias("max_utilization"),
                 F.count_if(F.coalesce(F.col("outstanding") > F.col("credit_limit"), F.lit(False)))
                 .alias("over_limit_cards")))
    loans = (scored_applications(applications, customers, accounts)
             .groupBy("customer_id")
             .agg(F.count_if(F.col("decision") == "Accepted").alias("accepted_loans"),
                  F.count_if(F.col("decision") == "Declined").alias("declined_loans")))
    zero = F.lit(0).cast("bigint")
    return (products.join(deposits_total, "customer_id", "left")
            .join(ratio, "customer_id", "left")
            .join(util, "customer_id", "left")
            .join(loans, "customer_id", "left")
            .select("customer_id", "suggested_account", "active_deposit_total", "debt_to_liquidity",
                    "max_utilization",
                    F.coalesce("over_limit_cards", zero).alias("over_limit_cards"),
                    F.coalesce("accepted_loans", zero).alias("accepted_loans"),
                    F.coalesce("declined_loans", zero).alias("declined_loans")))


def branch_scorecard(branches: DataFrame, employees: DataFrame, customers: DataFrame,
                     accounts: DataFrame, cash_events: DataFrame, cash_outcomes: DataFrame) -> DataFrame:
    """Staff, customers, accounts, balances, ATM flows and closing cash per branch.

    ``cash_outcomes`` are the posting outcomes of all cash events (see
    ``cash_ledger.post_cash``), from which the closing vault cash is taken.
    """
    keyed = branches.select("branch_id", "branch_name", branch_key("branch_id").alias("bkey"))
    staff = employees.groupBy(branch_key("branch_id").alias("bkey")).agg(F.count(F.lit(1)).alias("employees"))
    clients = customers.groupBy(branch_key("branch_id").alias("bkey")).agg(F.count(F.lit(1)).alias("customers"))
    perf = views.branch_performance(branches, customers, accounts).select("branch_id", "total_accounts",
                                                                          "total_balance")
    flows = (reports.atm_flow_by_branch(branches, cash_events)
             .groupBy("branch_id")
             .agg(F.sum(F.when(F.col("service_type") == "Deposit", F.col("total_amount")))
                  .cast("decimal(22,2)").alias("atm_deposits"),
                  F.sum(F.when(F.col("service_type") == "Withdrawal", F.col("total_amount")))
                  .cast("decimal(22,2)").alias("atm_withdrawals")))
    closing = branch_positions(cash_outcomes, branches).select("branch_id", F.col("closing_balance")
                                                               .alias("closing_cash"))
    zero = F.lit(0).cast("bigint")
    return (keyed.join(staff, "bkey", "left").join(clients, "bkey", "left")
            .join(perf, "branch_id", "left").join(flows, "branch_id", "left")
            .join(closing, "branch_id", "left")
            .select("branch_id", "branch_name", F.coalesce("employees", zero).alias("employees"),
                    F.coalesce("customers", zero).alias("customers"), "total_accounts", "total_balance",
                    "atm_deposits", "atm_withdrawals", "closing_cash"))
