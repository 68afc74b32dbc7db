"""Change rules of the bank, run over whole batches of changes.

Each rule takes the batch as a DataFrame and returns the rows it lets through
and the audit rows it writes. ``accepted`` and ``refused`` outputs always
partition the input: conditions are made NULL-safe before splitting on them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultframe.functions.columns import dedupe_by_key, money_text, utc_instant
from vaultframe.operators.reports import live_deposits

DEFAULT_AS_OF = "2025-04-15 00:00:00"


def audit_new_customers(customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One new-customer audit row per inserted customer, keyed by the customer id."""
    return customers.select("customer_id", "first_name", "last_name", "email", "phone",
                            F.lit(as_of).cast("timestamp_ntz").alias("created_at"))


def failed_login_audit_rows(logins: DataFrame, logged_at: F.Column) -> DataFrame:
    """Audit rows of ``Failed`` logins, naming the address and the customer."""
    return logins.filter(F.col("status") == "Failed").select(
        "login_id",
        F.lit("Online_Banking_Logins").alias("table_name"),
        F.lit("LOGIN_FAIL").alias("action_type"),
        F.concat(F.lit("Failed login from IP "), F.col("ip_address"),
                 F.lit(" for Customer ID: "), F.col("customer_id").cast("string")).alias("description"),
        logged_at.alias("logged_at"))


def audit_failed_logins(logins: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One audit row per failed login; replayed copies of a login count once."""
    failed = dedupe_by_key(logins.filter(F.col("status") == "Failed"), "login_id")
    return failed_login_audit_rows(failed, F.lit(as_of).cast("timestamp_ntz"))


class CardBlocks(NamedTuple):
    cards: DataFrame   # the card snapshot with over-limit cards blocked
    audit: DataFrame   # one row per card blocked by this run


def over_limit(outstanding: F.Column, credit_limit: F.Column, status: F.Column) -> F.Column:
    """A card is blocked when it owes strictly more than its limit and its status is
    neither ``Blocked`` nor NULL; expired cards qualify too. NULL-safe: never NULL."""
    return F.coalesce((outstanding > credit_limit) & status.isNotNull() & (status != "Blocked"),
                      F.lit(False))


def block_over_limit_cards(cards: DataFrame, as_of: str = DEFAULT_AS_OF) -> CardBlocks:
    """Block every over-limit card that is not already blocked, and log each block."""
    flagged = cards.withColumn("_block", over_limit(F.col("outstanding"), F.col("credit_limit"),
                                                    F.col("status")))
    audit = flagged.filter("_block").select(
        "card_id", "customer_id",
        F.concat(F.lit("Outstanding Balance ("), money_text("outstanding"),
                 F.lit(") exceeded Credit Limit ("), money_text("credit_limit"), F.lit(")")).alias("reason"),
        F.col("status").alias("old_status"), F.lit("Blocked").alias("new_status"),
        F.lit(utc_instant(as_of)).alias("blocked_at"))
    snapshot = flagged.withColumn(
        "status", F.when(F.col("_block"), F.lit("Blocked")).otherwise(F.col("status"))).drop("_block")
    return CardBlocks(snapshot, audit)


class Screening(NamedTuple):
    outcomes: DataFrame  # one row per account: accepted, audit_amount, description
    accepted: DataFrame  # accounts that may be opened, columns as stored
    audit: DataFrame     # refusal audit rows, kept although the insert is refused


def _opens_too_low(minimum: str) -> F.Column:
    return F.coalesce(F.col("account_type").isin("Checking", "Savings")
                      & (F.col("balance") < F.lit(minimum).cast("decimal(12,2)")), F.lit(False))


def screening_outcomes(accounts: DataFrame, minimum: str = "5000.00") -> DataFrame:
    """Per account opening: refused when a checking or savings account opens below
    ``minimum``; a NULL balance and exactly the minimum pass."""
    refused = _opens_too_low(minimum)
    message = f"Initial deposit must be at least ${int(float(minimum))} per account."
    return accounts.select(
        "account_id", "customer_id", (~refused).alias("accepted"),
        F.when(refused, F.round(F.col("balance"), 0).cast("int")).alias("audit_amount"),
        F.when(refused, F.lit(message)).alias("description"))


def screen_new_accounts(accounts: DataFrame, minimum: str = "5000.00") -> Screening:
    """Screen a batch of account openings against the minimum opening deposit."""
    outcomes = screening_outcomes(accounts, minimum)
    accepted = accounts.filter(~_opens_too_low(minimum))
    audit = outcomes.filter(~F.col("accepted")).select(
        "customer_id", F.col("audit_amount").alias("amount"), "description", "account_id")
    return Screening(outcomes, accepted, audit)


def _flag(df: DataFrame, rank: int) -> DataFrame:
    """Distinct customer ids of a blocking table with the blocking reason's rank.

    ``distinct`` is a partial aggregate, so a customer with millions of rows
    (a login storm) costs one row per task before the shuffle.
    """
    return df.select("customer_id").distinct().withColumn("rank", F.lit(rank))


# Reasons a customer delete is refused, in the order they are tested.
DELETE_REASONS = ("has_loan_application", "has_live_deposit", "has_account", "has_login", "has_deposit",
                  "has_new_customer_audit", "has_blocked_card_audit", "has_payment_audit")


def _first_reason(customers: DataFrame, blockers: list[DataFrame]) -> DataFrame:
    ranked = blockers[0]
    for other in blockers[1:]:
        ranked = ranked.unionByName(other)
    first = ranked.groupBy("customer_id").agg(F.min("rank").alias("rank"))
    reason = F.element_at(F.array(*[F.lit(r) for r in DELETE_REASONS]), F.col("rank"))
    return (customers.select("customer_id").join(first, "customer_id", "left")
            .select("customer_id", F.when(F.col("rank").isNotNull(), reason).alias("reason")))


def guard_customer_deletes(customers: DataFrame, applications: DataFrame, deposits: DataFrame,
                           as_of: str = "2025-04-15") -> DataFrame:
    """Every customer as a delete request: refused with a loan application, then with
    an ``Active`` deposit maturing strictly after ``as_of``."""
    reasons = _first_reason(customers, [_flag(applications, 1), _flag(live_deposits(deposits, as_of), 2)])
    return reasons.select("customer_id", F.col("reason").isNull().alias("allowed"), "reason")


class CustomerDeletes(NamedTuple):
    outcomes: DataFrame   # customer_id, deleted, reason, cards_removed
    customers: DataFrame  # the customers snapshot without deleted customers
    cards: DataFrame      # the cards snapshot without the deleted customers' cards
    refused: DataFrame    # refused requests with their reason


def delete_customers(customers: DataFrame, applications: DataFrame, deposits: DataFrame,
                     accounts: DataFrame, logins: DataFrame, cards: DataFrame,
                     as_of: str = "2025-04-15", new_customer_audit: DataFrame | None = None,
                     card_block_audit: DataFrame | None = None,
                     payment_audit: DataFrame | None = None) -> CustomerDeletes:
    """Delete every customer the guard and the foreign keys allow, cascading to cards.

    After the guard, any account, login or deposit row of the customer blocks the
    delete. So do audit rows, where those tables are given: the new-customer audit
    by its customer, the card-block and payment audits by the customer who holds the
    card they name, so no audit names a removed card. Cards go with their customer. All blockers are reduced to distinct customer ids and merged in
    one aggregation.
    """
    blockers = [_flag(applications, 1), _flag(live_deposits(deposits, as_of), 2),
                _flag(accounts, 3), _flag(logins, 4), _flag(deposits, 5)]
    if new_customer_audit is not None:
        blockers.append(_flag(new_customer_audit, 6))
    for rank, audit in ((7, card_block_audit), (8, payment_audit)):
        if audit is not None:
            blockers.append(_flag(cards.join(audit.select("card_id"), "card_id", "left_semi"), rank))
    reasons = _first_reason(customers, blockers)
    card_counts = cards.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_cards"))
    outcomes = (reasons.join(card_counts, "customer_id", "left")
                .select("customer_id", F.col("reason").isNull().alias("deleted"), "reason",
                        F.when(F.col("reason").isNull(), F.coalesce("n_cards", F.lit(0)))
                        .otherwise(F.lit(0)).cast("bigint").alias("cards_removed")))
    deleted = outcomes.filter("deleted").select("customer_id")
    return CustomerDeletes(
        outcomes,
        customers.join(deleted, "customer_id", "left_anti"),
        cards.join(deleted, "customer_id", "left_anti"),
        outcomes.filter(~F.col("deleted")).select("customer_id", "reason"))


class AccountChange(NamedTuple):
    accounts: DataFrame  # the new account snapshot with a flag of changed rows
    changed: DataFrame   # a one-row count of the changed accounts


def freeze_accounts(accounts: DataFrame, limit: str = "1000.00") -> AccountChange:
    """Freeze ``Active`` business and investment accounts strictly below ``limit``."""
    frozen = F.coalesce(F.col("account_type").isin("Business", "Investment")
                        & (F.col("status") == "Active")
                        & (F.col("balance") < F.lit(limit).cast("decimal(12,2)")), F.lit(False))
    out = accounts.select("account_id", "customer_id", "account_type", "balance",
                          F.when(frozen, F.lit("Account Frozen")).otherwise(F.col("status")).alias("status"),
                          frozen.alias("frozen"))
    return AccountChange(out, out.agg(F.count_if(F.col("frozen")).alias("frozen_accounts")))


def unfreeze_accounts(accounts: DataFrame) -> AccountChange:
    """Return every ``Account Frozen`` account to ``Active``, whatever its balance."""
    thawed = F.coalesce(F.col("status") == "Account Frozen", F.lit(False))
    out = accounts.select("account_id", "customer_id", "account_type", "balance",
                          F.when(thawed, F.lit("Active")).otherwise(F.col("status")).alias("status"),
                          thawed.alias("unfrozen"))
    return AccountChange(out, out.agg(F.count_if(F.col("unfrozen")).alias("unfrozen_accounts")))


def apply_card_updates(cards: DataFrame, updates: DataFrame) -> CardBlocks:
    """Apply a batch of card updates in time order, blocking each card at its first breach.

    ``updates`` holds ``update_id``, ``card_id``, ``changed_at``, ``outstanding``,
    ``credit_limit`` and ``status``; a NULL value leaves the card's as it was, and
    copies of an update count once. Updates apply per card by ``(changed_at,
    update_id)``. The first update that leaves a card strictly over its limit, while
    the status before it is neither ``Blocked`` nor NULL, blocks and logs the card,
    whatever status it sets itself. Later updates never block the card again, and a
    status they set stands. Updates of unknown cards do nothing.

    Window functions carry each card's latest values through its updates, so a busy
    card is one window partition, never the whole batch.
    """
    known = cards.select("card_id", "customer_id", F.col("outstanding").alias("stored_outstanding"),
                         F.col("credit_limit").alias("stored_limit"), F.col("status").alias("stored_status"))
    card = Window.partitionBy("card_id")
    in_turn = card.orderBy("changed_at", "update_id")
    upto = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    steps = (dedupe_by_key(updates, "update_id").join(known, "card_id")
             .withColumn("turn", F.struct("changed_at", "update_id"))
             .withColumn("now_outstanding", F.coalesce(F.last("outstanding", True).over(upto), "stored_outstanding"))
             .withColumn("now_limit", F.coalesce(F.last("credit_limit", True).over(upto), "stored_limit"))
             .withColumn("old_status", F.coalesce(F.last("status", True).over(before), "stored_status"))
             .withColumn("breach", over_limit(F.col("now_outstanding"), F.col("now_limit"), F.col("old_status")))
             .withColumn("blocked_in", F.min(F.when(F.col("breach"), F.col("turn"))).over(card)))
    audit = steps.filter(F.col("turn") == F.col("blocked_in")).select(
        "card_id", "customer_id", "update_id",
        F.concat(F.lit("Outstanding Balance ("), money_text("now_outstanding"),
                 F.lit(") exceeded Credit Limit ("), money_text("now_limit"), F.lit(")")).alias("reason"),
        "old_status", F.lit("Blocked").alias("new_status"), F.col("changed_at").alias("blocked_at"))
    stands = F.col("status").isNotNull() & (F.col("blocked_in").isNull() | (F.col("turn") > F.col("blocked_in")))
    final = steps.groupBy("card_id").agg(
        F.max_by(F.struct("now_outstanding", "now_limit"), "turn").alias("now"),
        F.max_by("status", F.when(stands, F.col("turn"))).alias("set_status"),
        F.max(F.col("blocked_in").isNotNull()).alias("was_blocked"))
    updated = F.col("now").isNotNull()
    new_values = {
        "outstanding": F.when(updated, F.col("now.now_outstanding")).otherwise(F.col("outstanding")),
        "credit_limit": F.when(updated, F.col("now.now_limit")).otherwise(F.col("credit_limit")),
        "status": F.coalesce("set_status", F.when(F.col("was_blocked"), F.lit("Blocked")), "status")}
    snapshot = cards.join(final, "card_id", "left").select(
        *[new_values[c].alias(c) if c in new_values else F.col(c) for c in cards.columns])
    return CardBlocks(snapshot, audit)
