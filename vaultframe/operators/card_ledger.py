"""Card payments: a payment debits the customer's account and credits their card.

Requests apply in order of ``(requested_at, payment_id)``. Checks that do not
depend on balances (amount, ownership, NULL balances) are Column expressions.
The balance checks (insufficient funds, overpayment) and the over-limit block
make outcomes depend on earlier payments, so they are folded in order. After the
ownership check, an accepted payment only touches accounts and cards of the
requesting customer, so the fold is keyed by customer. Up to a customer's first
request that could be refused, window sums give the exact balances; only the
rest is hash-partitioned by customer, sorted within partitions and folded with
``mapInPandas``; state lives only while one customer's rows stream past.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultframe.functions.columns import cents, dedupe_by_key, from_cents, money_text
from vaultframe.session import checkpoint_dir, ship_package
from vaultframe.sources.schemas import MAX_POSTING_AMOUNT

# Outcomes of a card payment request, in the order they are tested.
PAYMENT_OUTCOMES = ("invalid_amount", "amount_out_of_range", "not_owner", "unknown_balance",
                    "insufficient_funds", "overpayment", "accepted")

PAYMENT_FOLD_SCHEMA = ("payment_id bigint, customer_id bigint, account_id bigint, card_id bigint, "
                       "amount decimal(12,2), outcome string, account_cents bigint, card_cents bigint, "
                       "card_blocked boolean")


def classify_payments(payments: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Attach opening balances to requests and set balance-free outcomes."""
    acc = accounts.select("account_id", F.col("customer_id").alias("account_owner"),
                          cents("balance").alias("account_open_cents"))
    crd = cards.select("card_id", F.col("customer_id").alias("card_owner"),
                       cents("outstanding").alias("card_open_cents"),
                       cents("credit_limit").alias("limit_cents"), F.col("status").alias("card_status"))
    joined = payments.join(acc, "account_id", "left").join(crd, "card_id", "left")
    not_owner = (F.col("account_owner").isNull() | F.col("card_owner").isNull()
                 | (F.col("account_owner") != F.col("customer_id"))
                 | (F.col("card_owner") != F.col("customer_id")))
    static = (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), "invalid_amount")
              .when(F.col("amount") > F.lit(MAX_POSTING_AMOUNT).cast("decimal(12,2)"), "amount_out_of_range")
              .when(F.coalesce(not_owner, F.lit(True)), "not_owner")
              .when(F.col("account_open_cents").isNull() | F.col("card_open_cents").isNull(),
                    "unknown_balance"))
    return joined.select("payment_id", "customer_id", "account_id", "card_id", "amount", "requested_at",
                         static.alias("static_outcome"), cents("amount").alias("amount_cents"),
                         "account_open_cents", "card_open_cents", "limit_cents", "card_status")


def fold_payments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply one partition's requests, sorted by (customer, time, id), in order."""
    customer = None
    account_bal: dict[int, int | None] = {}
    card_bal: dict[int, int | None] = {}
    card_status: dict[int, object] = {}
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        outcome = pdf["static_outcome"].to_numpy(dtype=object).copy()
        acc_after = np.full(n, None, dtype=object)
        card_after = np.full(n, None, dtype=object)
        blocked = np.zeros(n, dtype=bool)
        cust = pdf["customer_id"].to_numpy()
        acct = pdf["account_id"].to_numpy()
        card = pdf["card_id"].to_numpy()
        amt = pdf["amount_cents"].to_numpy()
        a_open = pdf["account_open_cents"].to_numpy()
        c_open = pdf["card_open_cents"].to_numpy()
        limit = pdf["limit_cents"].to_numpy()
        status = pdf["card_status"].to_numpy(dtype=object)
        for i in range(n):
            if cust[i] != customer:
                customer = cust[i]
                account_bal.clear(), card_bal.clear(), card_status.clear()
            a, c = acct[i], card[i]
            if a not in account_bal:
                account_bal[a] = None if pd.isna(a_open[i]) else int(a_open[i])
            if c not in card_bal:
                card_bal[c] = None if pd.isna(c_open[i]) else int(c_open[i])
                card_status[c] = status[i]
            ab, cb = account_bal[a], card_bal[c]
            if outcome[i] is None or (isinstance(outcome[i], float) and np.isnan(outcome[i])):
                m = int(amt[i])
                if ab < m:
                    outcome[i] = "insufficient_funds"
                elif cb < m:
                    outcome[i] = "overpayment"
                else:
                    ab, cb = ab - m, cb - m
                    account_bal[a], card_bal[c] = ab, cb
                    outcome[i] = "accepted"
                    st = card_status[c]
                    if not pd.isna(limit[i]) and cb > int(limit[i]) and st is not None and not pd.isna(st) and st != "Blocked":
                        card_status[c] = "Blocked"
                        blocked[i] = True
            acc_after[i], card_after[i] = ab, cb
        yield pd.DataFrame({
            "payment_id": pdf["payment_id"], "customer_id": pdf["customer_id"],
            "account_id": pdf["account_id"], "card_id": pdf["card_id"], "amount": pdf["amount"],
            "outcome": outcome, "account_cents": pd.array(acc_after, dtype="Int64"),
            "card_cents": pd.array(card_after, dtype="Int64"), "card_blocked": blocked})


def _first_refusals(rows: DataFrame) -> DataFrame:
    """Per customer, the position of the first request that could be refused.

    With every earlier balance-checked request accepted, the running debits per
    account and credits per card (window sums, partitioned by account and by
    card) give each request's balances exactly; the first request whose account
    or card would go below zero is the first possible refusal. Positions are
    ``(requested_at, payment_id)`` structs; customers without one give no row.
    """
    return (rows.filter(F.col("account_open_cents") - F.col("account_prefix") < 0)
            .unionByName(rows.filter(F.col("card_open_cents") - F.col("card_prefix") < 0))
            .groupBy("customer_id").agg(F.min("position").alias("first_refusal")))


def apply_card_payments(payments: DataFrame, accounts: DataFrame, cards: DataFrame,
                        partitions: int | None = None) -> DataFrame:
    """One row per distinct request with its outcome and the balances after it.

    ``account_balance_after`` and ``card_outstanding_after`` are NULL for
    invalid amounts, out-of-range amounts and wrong owners. ``card_blocked`` is
    true on the accepted payment that leaves an unblocked card over its limit.
    ``partitions`` fixes the number of fold partitions; by default adaptive
    execution sizes them.

    Plan: until a customer's first request that could be refused, every request
    is accepted, so balances are running sums (window functions partitioned by
    account and by card, JVM side) and blocks are the first over-limit payment
    per card. From that request on, the customer's requests are folded in order,
    starting from the balances and statuses the earlier requests left; customers
    who never run short never reach the fold.
    """
    spark = payments.sparkSession
    checkpoint_dir(spark)
    # read by both the fold and the statically refused rows: computed once, from files
    classified = classify_payments(dedupe_by_key(payments, "payment_id"), accounts, cards).checkpoint(eager=True)
    in_fold = F.col("static_outcome").isNull() | (F.col("static_outcome") == "unknown_balance")
    movable = F.col("static_outcome").isNull()
    order = ["requested_at", "payment_id"]
    upto = Window.unboundedPreceding, Window.currentRow
    by_account = Window.partitionBy("account_id").orderBy(*order).rowsBetween(*upto)
    by_card = Window.partitionBy("card_id").orderBy(*order).rowsBetween(*upto)
    paid = F.when(movable, F.col("amount_cents")).otherwise(F.lit(0))
    rows = (classified.filter(in_fold)
            .withColumn("position", F.struct(*order))
            .withColumn("paid_cents", paid)
            .withColumn("account_prefix", F.sum("paid_cents").over(by_account))
            .withColumn("card_prefix", F.sum("paid_cents").over(by_card))
            .checkpoint(eager=True))
    placed = rows.join(_first_refusals(rows), "customer_id", "left")
    clean = F.col("first_refusal").isNull() | (F.col("position") < F.col("first_refusal"))

    card_after = F.col("card_open_cents") - F.col("card_prefix")
    over = (movable & (card_after > F.col("limit_cents")) & F.col("card_status").isNotNull()
            & (F.col("card_status") != "Blocked"))
    first_over = F.min(F.when(over, F.col("position"))).over(Window.partitionBy("card_id"))
    early = placed.filter(clean)
    from_sums = early.select(
        "payment_id", "customer_id", "account_id", "card_id", "amount",
        F.coalesce("static_outcome", F.lit("accepted")).alias("outcome"),
        from_cents(F.col("account_open_cents") - F.col("account_prefix"), 12).alias("account_balance_after"),
        from_cents(card_after, 10).alias("card_outstanding_after"),
        F.coalesce(over & (F.col("position") == first_over), F.lit(False)).alias("card_blocked"))

    # balances and statuses the early requests leave for the fold
    acct_left = early.groupBy("account_id").agg(F.sum("paid_cents").alias("acct_paid"))
    card_left = early.groupBy("card_id").agg(
        F.sum("paid_cents").alias("card_paid"), F.max(over.cast("int")).alias("was_blocked"))
    late = (placed.filter(~clean)
            .join(acct_left, "account_id", "left").join(card_left, "card_id", "left")
            .withColumn("account_open_cents", F.col("account_open_cents") - F.coalesce("acct_paid", F.lit(0)))
            .withColumn("card_open_cents", F.col("card_open_cents") - F.coalesce("card_paid", F.lit(0)))
            .withColumn("card_status", F.when(F.col("was_blocked") == 1, F.lit("Blocked"))
                        .otherwise(F.col("card_status"))))
    ship_package(spark)
    folded = (late.select("payment_id", "customer_id", "account_id", "card_id", "amount", "requested_at",
                          "static_outcome", "amount_cents", "account_open_cents", "card_open_cents",
                          "limit_cents", "card_status")
              .transform(lambda df: df.repartition(partitions, "customer_id") if partitions
                         else df.repartition("customer_id"))
              .sortWithinPartitions("customer_id", "requested_at", "payment_id")
              .mapInPandas(fold_payments, PAYMENT_FOLD_SCHEMA)
              .select("payment_id", "customer_id", "account_id", "card_id", "amount", "outcome",
                      from_cents("account_cents", 12).alias("account_balance_after"),
                      from_cents("card_cents", 10).alias("card_outstanding_after"), "card_blocked"))
    unfolded = classified.filter(~in_fold).select(
        "payment_id", "customer_id", "account_id", "card_id", "amount",
        F.col("static_outcome").alias("outcome"),
        F.lit(None).cast("decimal(12,2)").alias("account_balance_after"),
        F.lit(None).cast("decimal(10,2)").alias("card_outstanding_after"),
        F.lit(False).alias("card_blocked"))
    return from_sums.unionByName(folded).unionByName(unfolded)


def accounts_after_payments(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The account snapshot after debiting every accepted payment; ``paid_out`` is the total."""
    paid = (outcomes.filter(F.col("outcome") == "accepted").groupBy("account_id")
            .agg(F.sum("amount").alias("paid")))
    return (accounts.join(paid, "account_id", "left")
            .select("account_id", "customer_id", "account_type",
                    F.when(F.col("paid").isNull(), F.col("balance"))
                    .otherwise(F.col("balance") - F.col("paid")).cast("decimal(12,2)").alias("balance"),
                    "status", F.coalesce("paid", F.lit(0)).cast("decimal(22,2)").alias("paid_out")))


def cards_after_payments(cards: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The card snapshot after crediting accepted payments and blocking over-limit cards."""
    paid = (outcomes.filter(F.col("outcome") == "accepted").groupBy("card_id")
            .agg(F.sum("amount").alias("paid"), F.max(F.col("card_blocked").cast("int")).alias("blocked")))
    return (cards.join(paid, "card_id", "left")
            .select("card_id", "customer_id", "credit_limit",
                    F.when(F.col("paid").isNull(), F.col("outstanding"))
                    .otherwise(F.col("outstanding") - F.col("paid")).cast("decimal(10,2)").alias("outstanding"),
                    F.when(F.col("blocked") == 1, F.lit("Blocked")).otherwise(F.col("status")).alias("status"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid_in")))


class PaymentPosting(NamedTuple):
    outcomes: DataFrame       # one row per request
    audit: DataFrame          # accepted payments
    refused: DataFrame        # refused requests with the reason
    card_blocks: DataFrame    # blocked-card audit rows
    accounts: DataFrame       # the new account snapshot
    cards: DataFrame          # the new card snapshot


def payment_outputs(outcomes: DataFrame, payments: DataFrame, accounts: DataFrame,
                    cards: DataFrame) -> PaymentPosting:
    """Audits, refusals and new snapshots from payment outcomes."""
    times = dedupe_by_key(payments.select("payment_id", "requested_at"), "payment_id")
    audit = (outcomes.filter(F.col("outcome") == "accepted")
             .join(times, "payment_id")
             .select("payment_id", "customer_id", "amount", "account_id", "card_id",
                     F.col("requested_at").alias("paid_at")))
    refused = outcomes.filter(F.col("outcome") != "accepted").select(
        "payment_id", "customer_id", "account_id", "card_id", "amount", F.col("outcome").alias("reason"))
    blocks = (outcomes.filter("card_blocked").join(times, "payment_id")
              .join(cards.select("card_id", "credit_limit", F.col("status").alias("old_status")), "card_id")
              .select("card_id", "customer_id",
                      F.concat(F.lit("Outstanding Balance ("), money_text("card_outstanding_after"),
                               F.lit(") exceeded Credit Limit ("), money_text("credit_limit"),
                               F.lit(")")).alias("reason"),
                      "old_status", F.lit("Blocked").alias("new_status"),
                      F.col("requested_at").alias("blocked_at")))
    return PaymentPosting(outcomes, audit, refused, blocks,
                          accounts_after_payments(accounts, outcomes), cards_after_payments(cards, outcomes))
