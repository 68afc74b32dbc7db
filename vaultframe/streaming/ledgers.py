"""The cash ledger and card payments as streams, in event-time order.

Outcomes depend on order, so events are held until no earlier one can come. Card payments are then
posted customer by customer with the fold of the batch ledger. Cash events of all branches are posted
with the batch ledger itself, from the balances that earlier micro-batches left.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.functions.columns import cents, from_cents
from vaultframe.operators.card_ledger import apply_card_payments, classify_payments, fold_payments, payment_outputs
from vaultframe.operators.cash_ledger import classify_cash_events, post_cash, posted_audit, vault_openings
from vaultframe.sources.tables import read_table, stream_table
from vaultframe.streaming.ordered import FINAL, LATENESS, InTimeOrder, part_of, run_in_time_order
from vaultframe.streaming.runner import stream_run_dir


#: Each branch's balance after the last event that a micro-batch posted, and that event's place in the order.
_BALANCES = "canonical_branch string, balance decimal(12,2), position struct<service_at: timestamp, event_id: bigint>"


class CashInTimeOrder(InTimeOrder):
    """Cash events, handed on as they are once no earlier one can come.

    A busy branch has too many events for one part, so parts don't follow branches.
    """

    key = "event_id"
    held_schema = ("event_id bigint, channel string, branch_id string, service_type string, micros bigint, "
                   "amount_cents bigint")
    output_schema = held_schema + ", outcome string"

    def post(self, events: pd.DataFrame, moved: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        return events, moved


class PaymentsInTimeOrder(InTimeOrder):
    """Requests of customers; ``moved`` has what each account paid and each card received."""

    key = "payment_id"
    held_schema = ("payment_id bigint, customer_id bigint, account_id bigint, card_id bigint, "
                   "micros bigint, static_outcome string, amount_cents bigint, account_open_cents bigint, "
                   "card_open_cents bigint, limit_cents bigint, card_status string")
    output_schema = ("payment_id bigint, customer_id bigint, account_id bigint, card_id bigint, amount_cents bigint, "
                     "outcome string, account_cents bigint, card_cents bigint, card_blocked boolean, requested_micros bigint")

    def post(self, events: pd.DataFrame, moved: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        events = events.sort_values("customer_id", kind="stable", ignore_index=True)
        accounts, cards = (moved[moved["kind"] == kind].set_index("id") for kind in ("account", "card"))
        blocked = events["card_id"].isin(cards.index[cards["blocked"].astype(bool)])
        outcomes = next(fold_payments(iter([events.assign(
            amount=events["amount_cents"], card_status=events["card_status"].mask(blocked, "Blocked"),
            account_open_cents=events["account_open_cents"] - events["account_id"].map(accounts["cents"]).fillna(0).astype("Int64"),
            card_open_cents=events["card_open_cents"] - events["card_id"].map(cards["cents"]).fillna(0).astype("Int64"))])))
        accepted = outcomes[outcomes["outcome"] == "accepted"]
        paid = [pd.DataFrame({"kind": kind, "id": accepted[f"{kind}_id"], "cents": accepted["amount"],
                              "blocked": accepted["card_blocked"] & (kind == "card")}) for kind in ("account", "card")]
        return (outcomes.assign(amount_cents=events["amount_cents"], requested_micros=events["micros"]),
                pd.concat([moved, *paid]).groupby(["kind", "id"], as_index=False).agg({"cents": "sum", "blocked": "max"}))


def _cash_events(rows: DataFrame) -> DataFrame:
    return rows.select("event_id", "channel", "branch_id", "service_type", F.timestamp_micros("micros").alias("service_at"),
                       from_cents("amount_cents").alias("amount"))


def stream_cash_ledger(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                       out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Post cash events arriving as a stream against branch vault balances.

    Opening balances come from the branches table. Returns one outcome row per
    event id, equal to the batch posting whenever no event is late.
    """
    run = stream_run_dir(spark, "stream_cash_ledger", run_dir, out_dir)
    branches = read_table(spark, source_dir, "branches")
    openings = vault_openings(branches)
    events = stream_table(spark, source_dir, "cash_events", max_files_per_trigger).withWatermark("service_at", LATENESS)
    classified = events.select(
        part_of("event_id"), "event_id", "channel", "branch_id", "service_type", F.unix_micros("service_at").alias("micros"),
        cents("amount").alias("amount_cents"), F.lit(None).cast("string").alias("static_outcome"),
        F.col("service_at").isNotNull().alias("waits"))
    balances = f"{run}/audit/vault_balances"
    spark.createDataFrame([], _BALANCES).write.mode("overwrite").parquet(f"{balances}/batch=0")

    def post(rows: DataFrame, name: str) -> DataFrame:
        """Post events that follow all those of earlier micro-batches."""
        last = (spark.read.schema(_BALANCES + ", batch string").parquet(balances).where(F.col("batch") < name)
                .groupBy("canonical_branch").agg(F.max_by("balance", "position").alias("balance")))
        now = (openings.join(last, "canonical_branch", "left")
               .withColumn("opening", F.coalesce("balance", "opening")).drop("balance"))
        return post_cash(_cash_events(rows), branches, openings=now)

    def finish(rows: DataFrame, name: str) -> DataFrame:
        path = f"{run}/released/batch={name}"
        rows.write.mode("overwrite").parquet(path)
        rows = spark.read.schema(CashInTimeOrder.output_schema).parquet(path)
        late = classify_cash_events(_cash_events(rows.where("outcome = 'late'")), openings).select(
            "event_id", "branch_id", "channel", "service_type", "service_at", "amount", F.lit("late").alias("outcome"),
            F.lit(None).cast("decimal(12,2)").alias("balance_after"))
        on_time = rows.where("outcome is null")
        return late if on_time.isEmpty() else post(on_time, name).unionByName(late)

    def audits(outcomes: DataFrame) -> dict[str, DataFrame]:
        position = F.struct("service_at", "event_id")
        after = outcomes.where("balance_after is not null").groupBy(F.col("branch_id").alias("canonical_branch")).agg(
            F.max_by("balance_after", position).alias("balance"), F.max(position).alias("position"))
        return {"posted_cash": posted_audit(outcomes), "vault_balances": after}

    return run_in_time_order(spark, run, classified, CashInTimeOrder(), finish, lambda held, moved: post(held, FINAL), audits)


def stream_card_payments(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply card payment requests arriving as a stream, in request-time order.

    Opening balances and card statuses come from the accounts and card tables.
    Returns one outcome row per payment id, equal to the batch job whenever no
    request is late.
    """
    run = stream_run_dir(spark, "stream_card_payments", run_dir, out_dir)
    accounts, cards = (read_table(spark, source_dir, name) for name in ("accounts", "credit_cards"))
    requests = (stream_table(spark, source_dir, "card_payments", max_files_per_trigger)
                .withWatermark("requested_at", LATENESS))
    waits = F.col("static_outcome").isNull() | (F.col("static_outcome") == "unknown_balance")
    classified = classify_payments(requests, accounts, cards).select(
        part_of("customer_id"), "payment_id", "customer_id", "account_id", "card_id",
        F.unix_micros("requested_at").alias("micros"), F.unix_micros("requested_at").alias("requested_micros"),
        "static_outcome", "amount_cents", "account_open_cents", "card_open_cents", "limit_cents", "card_status",
        waits.alias("waits"))

    def finish(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("payment_id", "customer_id", "account_id", "card_id", from_cents("amount_cents").alias("amount"), "outcome",
                           from_cents("account_cents", 12).alias("account_balance_after"),
                           from_cents("card_cents", 10).alias("card_outstanding_after"),
                           F.coalesce("card_blocked", F.lit(False)).alias("card_blocked"),
                           F.timestamp_micros("requested_micros").alias("requested_at"))

    def drain(held: DataFrame, moved: DataFrame) -> DataFrame:
        left = moved.select("kind", "id", from_cents("cents", 22).alias("paid"), "blocked")
        debited = left.filter("kind = 'account'").select(F.col("id").alias("account_id"), "paid")
        credited = left.filter("kind = 'card'").select(F.col("id").alias("card_id"), "paid", "blocked")
        now_accounts = accounts.join(debited, "account_id", "left").withColumn(
            "balance", (F.col("balance") - F.coalesce("paid", F.lit(0))).cast("decimal(12,2)"))
        now_cards = (cards.join(credited, "card_id", "left")
                     .withColumn("outstanding", (F.col("outstanding") - F.coalesce("paid", F.lit(0))).cast("decimal(10,2)"))
                     .withColumn("status", F.when(F.col("blocked"), F.lit("Blocked")).otherwise(F.col("status"))))
        requests = held.select("payment_id", "customer_id", "account_id", "card_id", from_cents("amount_cents").alias("amount"),
                               F.timestamp_micros("micros").alias("requested_at"))
        return apply_card_payments(requests, now_accounts, now_cards).join(
            requests.select("payment_id", "requested_at").dropDuplicates(["payment_id"]), "payment_id")

    def audits(outcomes: DataFrame) -> dict[str, DataFrame]:
        made = payment_outputs(outcomes.drop("requested_at"), outcomes, accounts, cards)
        return {"card_payments": made.audit, "card_blocks": made.card_blocks}

    return run_in_time_order(spark, run, classified, PaymentsInTimeOrder(), finish, drain, audits).drop("requested_at")
