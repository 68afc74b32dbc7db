"""The bank's reports: directories, balances, cash flows, tickets, debt,
deposits and the inputs of loan and payment decisions.

Where the bank's own SQL inflates sums through fan-out joins, the default keeps
its numbers, computed from per-key aggregates with the closed forms, and
``corrected=True`` gives each row once. Aggregating before joining keeps every
join at one row per key, so no join multiplies rows it later has to sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.columns import (
    branch_key, casefold_key, dedupe_by_key, full_name, money_text,
)


def employee_directory(employees: DataFrame, branches: DataFrame) -> DataFrame:
    """Employees with the label ``<branch id> - <branch name>`` and branch address.

    Employees whose branch id matches no branch (ignoring case) are left out.
    Ordered by employee id.
    """
    b = branches.select(
        branch_key("branch_id").alias("bkey"),
        F.concat(F.col("branch_id"), F.lit(" - "), F.col("branch_name")).alias("branch_label"),
        "address")
    return (employees.select("employee_id", full_name().alias("employee_name"), "job_title",
                             branch_key("branch_id").alias("bkey"))
            .join(b, "bkey")
            .select("employee_id", "employee_name", "job_title", "branch_label", "address")
            .orderBy("employee_id"))


def _account_totals(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.sum("balance").cast("decimal(22,2)").alias("total_balance"))


def customer_balances(customers: DataFrame, accounts: DataFrame, corrected: bool = False) -> DataFrame:
    """Every customer's account count and total balance written as ``'$ <sum>'``.

    The bank orders this report by the label text, descending, so ``$ 9.00``
    ranks above ``$ 41732.27``; that is the default. ``corrected=True`` adds the
    numeric ``total_balance`` and orders by it. Customers without accounts, or with
    only NULL balances, have a NULL label and come last.
    """
    out = (customers.select("customer_id", full_name().alias("customer_name"), "email", "phone")
           .join(_account_totals(accounts), "customer_id", "left")
           .withColumn("total_accounts", F.coalesce("total_accounts", F.lit(0)).cast("bigint"))
           .withColumn("balance_label", F.concat(F.lit("$ "), money_text("total_balance"))))
    cols = ["customer_id", "customer_name", "email", "phone", "total_accounts", "balance_label"]
    if corrected:
        return out.select(*cols, "total_balance").orderBy(F.col("total_balance").desc_nulls_last())
    return out.select(*cols).orderBy(F.col("balance_label").desc_nulls_last())


def atm_flow_by_branch(branches: DataFrame, cash_events: DataFrame) -> DataFrame:
    """Total ATM deposits and ATM withdrawals per branch, ordered by branch name.

    Replayed copies count once. The sum is a partial aggregate per
    (branch, type), so a busy branch does not concentrate work in one task.
    """
    events = dedupe_by_key(
        cash_events.filter((F.col("channel") == "ATM")
                           & F.col("service_type").isin("Deposit", "Withdrawal"))
        .select("event_id", "branch_id", "service_type", "amount"), "event_id")
    flows = (events.groupBy(branch_key("branch_id").alias("bkey"), "service_type")
             .agg(F.sum("amount").cast("decimal(22,2)").alias("total_amount")))
    b = branches.select("branch_id", "branch_name", branch_key("branch_id").alias("bkey"))
    return (flows.join(b, "bkey")
            .select("branch_id", "branch_name", "service_type", "total_amount")
            .orderBy("branch_name"))


def open_tickets(customers: DataFrame, accounts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per customer with unresolved tickets: accounts holding one and the ticket count.

    A ticket counts when its status is ``Open`` or ``In Progress``; account status
    is ignored, as in the bank's report.
    """
    counted = (tickets.filter(F.col("status").isin("Open", "In Progress"))
               .groupBy("account_id").agg(F.count(F.lit(1)).alias("tickets")))
    per_customer = (counted.join(accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("active_accounts"),
                         F.sum("tickets").cast("bigint").alias("open_tickets")))
    return (per_customer.join(customers.select("customer_id", full_name().alias("customer_name")),
                              "customer_id")
            .select("customer_id", "customer_name", "active_accounts", "open_tickets"))


def high_card_debt(cards: DataFrame, customers: DataFrame, threshold: str = "5000.00") -> DataFrame:
    """Per customer, the debt of cards owing strictly more than ``threshold``.

    Any card status counts; largest total first.
    """
    kept = (cards.filter(F.col("outstanding") > F.lit(threshold).cast("decimal(10,2)"))
            .groupBy("customer_id")
            .agg(F.sum("outstanding").cast("decimal(20,2)").alias("total_debt"),
                 F.count(F.lit(1)).alias("card_count")))
    return (kept.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
            .select("customer_id", "first_name", "last_name", "total_debt", "card_count")
            .orderBy(F.col("total_debt").desc()))


def deposit_account_pairs(customers: DataFrame, deposits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every fixed deposit paired with each active savings or checking account of its owner.

    Deposit status is ignored, as in the bank's report. The result has
    ``deposits x accounts`` rows per customer by definition.
    """
    acc = accounts.filter(F.col("account_type").isin("Savings", "Checking")
                          & (F.col("status") == "Active")).select(
        "account_id", "customer_id", "account_type", "balance")
    dep = deposits.select("deposit_id", "customer_id", F.col("amount").alias("deposit_amount"), "matures_on")
    cust = customers.select("customer_id", full_name().alias("customer_name"), "email")
    return (dep.join(cust, "customer_id").join(acc, "customer_id")
            .select("customer_id", "customer_name", "email", "deposit_id", "deposit_amount",
                    "matures_on", "account_id", "account_type", "balance"))


def _deposit_sums(deposits: DataFrame) -> DataFrame:
    return deposits.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(25,2)").alias("dep_sum"), F.count(F.lit(1)).alias("dep_rows"))


def deposits_by_beneficiary(accounts: DataFrame, beneficiaries: DataFrame, customers: DataFrame,
                            deposits: DataFrame, corrected: bool = False) -> DataFrame:
    """Per customer and beneficiary name, the customer's deposit total.

    Names are one name when they compare equal ignoring case and accents; the
    group shows its smallest spelling in binary order. The bank's report repeats
    the deposit total once per beneficiary row of the name, so the default is
    ``n x D``; ``corrected=True`` gives ``D`` and ``beneficiary_rows = n``.
    """
    names = (beneficiaries.select("account_id", "name")
             .join(accounts.select("account_id", "customer_id"), "account_id")
             .groupBy("customer_id", casefold_key("name").alias("name_key"))
             .agg(F.min("name").alias("beneficiary_name"), F.count(F.lit(1)).alias("n")))
    out = (names.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
           .join(_deposit_sums(deposits), "customer_id", "left"))
    if corrected:
        return (out.select("customer_id", "first_name", "last_name", "beneficiary_name",
                           F.col("n").alias("beneficiary_rows"),
                           F.col("dep_sum").alias("total_deposits"))
                .orderBy(F.col("total_deposits").desc_nulls_last()))
    return (out.select("customer_id", "first_name", "last_name", "beneficiary_name",
                       (F.col("dep_sum") * F.col("n")).cast("decimal(38,2)").alias("total_deposits"))
            .orderBy(F.col("total_deposits").desc_nulls_last()))


def customer_total_holdings(customers: DataFrame, accounts: DataFrame, deposits: DataFrame,
                            corrected: bool = False) -> DataFrame:
    """Each customer's account balances plus deposit amounts, largest first.

    The bank joins accounts and deposits side by side, which counts the account
    sum ``A`` once per deposit and the deposit sum ``D`` once per account; the
    default reproduces ``A x max(1, d) + D x max(1, a)``. ``corrected=True`` gives
    ``A + D``. Missing parts are 0.
    """
    acc = accounts.groupBy("customer_id").agg(
        F.sum("balance").alias("acc_sum"), F.count(F.lit(1)).alias("acc_rows"))
    out = (customers.select("customer_id", full_name().alias("customer_name"))
           .join(acc, "customer_id", "left").join(_deposit_sums(deposits), "customer_id", "left")
           .select("customer_id", "customer_name",
                   F.coalesce("acc_sum", F.lit(0).cast("decimal(22,2)")).alias("acc_sum"),
                   F.coalesce("acc_rows", F.lit(0).cast("bigint")).alias("acc_rows"),
                   F.coalesce("dep_sum", F.lit(0).cast("decimal(25,2)")).alias("dep_sum"),
                   F.coalesce("dep_rows", F.lit(0).cast("bigint")).alias("dep_rows")))
    if corrected:
        total = (F.col("acc_sum") + F.col("dep_sum")).cast("decimal(26,2)")
    else:
        total = (F.col("acc_sum") * F.greatest("dep_rows", F.lit(1))
                 + F.col("dep_sum") * F.greatest("acc_rows", F.lit(1))).cast("decimal(38,2)")
    return (out.select("customer_id", "customer_name", total.alias("total_balance"))
            .orderBy(F.col("total_balance").desc()))


def loan_review_inputs(applications: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """What a loan decision reads: applicant, credit score, amount and total balance.

    Applicants without an account row drop out; all accounts count, closed and
    frozen ones included.
    """
    acc = accounts.groupBy("customer_id").agg(F.sum("balance").cast("decimal(22,2)").alias("total_balance"))
    return (applications.select("application_id", "customer_id", "amount")
            .join(customers.select("customer_id", full_name().alias("customer_name"), "credit_score"),
                  "customer_id")
            .join(acc, "customer_id")
            .select("customer_id", "customer_name", "credit_score", "application_id", "amount",
                    "total_balance"))


def payment_candidates(cards: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every (card, account) pair of one existing customer, with both balances."""
    c = cards.select("card_id", "customer_id", "outstanding").join(
        customers.select("customer_id"), "customer_id", "left_semi")
    return (c.join(accounts.select("account_id", "customer_id", "balance"), "customer_id")
            .select("customer_id", "card_id", "outstanding", "account_id", "balance"))


def cash_events_with_holdings(cash_events: DataFrame, branches: DataFrame) -> DataFrame:
    """Each cash event beside each vault of its branch (matched ignoring case).

    Replayed copies count once; events of unknown branches or of branches
    without a vault give no row.
    """
    vaults = (branches.select(F.col("branch_id").alias("holdings_branch_id"),
                              branch_key("branch_id").alias("bkey"), F.explode("vaults").alias("v"))
              .select("holdings_branch_id", "bkey", F.col("v.vault_id").alias("vault_id"),
                      F.col("v.amount").alias("holdings")))
    events = dedupe_by_key(cash_events, "event_id")
    return (events.withColumn("bkey", branch_key("branch_id")).join(vaults, "bkey")
            .select("event_id", "channel", "branch_id", "service_type", "service_at", "amount",
                    "holdings_branch_id", "vault_id", "holdings"))


def live_deposits(deposits: DataFrame, as_of: str) -> DataFrame:
    """Deposits that are ``Active`` and mature strictly after ``as_of``."""
    return deposits.filter((F.col("status") == "Active")
                           & (F.col("matures_on") > F.lit(as_of).cast("date")))


def deletion_blockers(customers: DataFrame, applications: DataFrame, deposits: DataFrame,
                      as_of: str = "2025-04-15") -> DataFrame:
    """Pairs of a loan application and a live deposit of one existing customer."""
    apps = applications.select("application_id", "customer_id").join(
        customers.select("customer_id"), "customer_id", "left_semi")
    live = live_deposits(deposits, as_of).select(
        "deposit_id", "customer_id", F.col("status").alias("deposit_status"), "matures_on")
    return (apps.join(live, "customer_id")
            .select("customer_id", "application_id", "deposit_id", "deposit_status", "matures_on"))


def low_balance_accounts(accounts: DataFrame, limit: str = "1000.00") -> DataFrame:
    """Accounts whose balance is strictly below ``limit``, of any type or status."""
    return accounts.filter(F.col("balance") < F.lit(limit).cast("decimal(12,2)")).select(
        "account_id", "customer_id", "account_type", "balance", "status")


def interest_schedule_summary(deposits: DataFrame) -> DataFrame:
    """Scheduled and paid deposit interest per due month, by deposit status.

    Schedule entries without a due date form their own month (NULL); NULL
    interest counts as an entry but adds nothing to the total.
    """
    entries = deposits.select(F.col("status").alias("deposit_status"), F.explode("schedule").alias("s"))
    return (entries.groupBy("deposit_status", F.col("s.status").alias("schedule_status"),
                            F.trunc(F.col("s.due_on"), "month").alias("due_month"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("s.interest").cast("decimal(20,2)").alias("total_interest")))


def ticket_feedback_summary(tickets: DataFrame) -> DataFrame:
    """Tickets and their feedback per category, categories compared ignoring case
    and trailing blanks.

    The category shown is the group's smallest spelling. Ratings outside 1-5 are
    counted apart and left out of the average.
    """
    rating = F.col("feedback.rating")
    valid = rating.between(1, 5)
    return (tickets.groupBy(F.lower(F.rtrim("category")).alias("category_key"))
            .agg(F.min("category").alias("category"),
                 F.count(F.lit(1)).alias("tickets"),
                 F.count("feedback").alias("with_feedback"),
                 F.avg(F.when(valid, rating)).alias("average_rating"),
                 F.count_if(rating.isNotNull() & ~valid).alias("out_of_range_ratings"))
            .drop("category_key"))
