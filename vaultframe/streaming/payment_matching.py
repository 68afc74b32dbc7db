"""Audited card payments matched with falls of account balances, while both arrive as streams.

Each table is a stream of its own, since one may run days ahead of the other. Payments need
no order. A balance falls against the one before it, so snapshots are held per account until
no earlier one can come. Both sides are then totalled per account and day.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultframe.functions.columns import cents, from_cents, utc_date
from vaultframe.sources.tables import stream_table
from vaultframe.streaming.ordered import LATENESS, InTimeOrder, part_of, run_in_time_order
from vaultframe.streaming.runner import stream_run_dir

_AMOUNTS = "{} bigint, account_id bigint, micros bigint, outcome string, amount_cents bigint"


class Payments(InTimeOrder):
    """Payments settle at once; only late ones are told apart."""

    key = "transaction_id"
    held_schema = "transaction_id bigint, micros bigint"
    output_schema = _AMOUNTS.format("transaction_id")


class BalanceFalls(InTimeOrder):
    """Snapshots of accounts; ``moved`` has the last known balance of each."""

    key = "snapshot_id"
    held_schema = "snapshot_id bigint, account_id bigint, micros bigint, balance_cents bigint"
    output_schema = _AMOUNTS.format("snapshot_id")

    def post(self, events: pd.DataFrame, moved: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        known = moved.rename(columns={"id": "account_id", "cents": "balance_cents"})
        balances = pd.concat([known, events], ignore_index=True)
        before = balances.groupby("account_id", dropna=False)["balance_cents"].shift().iloc[len(known):].reset_index(drop=True)
        fall = (before - events["balance_cents"]).fillna(0).clip(lower=0)
        last = balances.drop_duplicates("account_id", keep="last")
        return (events.assign(outcome="counted", amount_cents=fall),
                pd.DataFrame({"kind": "balance", "id": last["account_id"], "cents": last["balance_cents"], "blocked": False}))


def _falls_of_held(held: DataFrame, moved: DataFrame) -> DataFrame:
    """The falls of snapshots that were still held when the input ended."""
    last = moved.select(F.lit(None).cast("bigint").alias("snapshot_id"), F.col("id").alias("account_id"),
                        F.lit(None).cast("bigint").alias("micros"), F.col("cents").alias("balance_cents"))
    in_order = Window.partitionBy("account_id").orderBy(F.asc_nulls_first("micros"), "snapshot_id")
    fall = F.lag("balance_cents").over(in_order) - F.col("balance_cents")
    return (held.select("snapshot_id", "account_id", "micros", "balance_cents").unionByName(last)
            .withColumn("amount_cents", F.greatest(F.coalesce(fall, F.lit(0)), F.lit(0)))
            .where("micros is not null")
            .select("snapshot_id", "account_id", "micros", F.lit("counted").alias("outcome"), "amount_cents"))


def _late(outcomes: DataFrame) -> dict[str, DataFrame]:
    return {"late": outcomes.where("outcome = 'late'")}


def stream_payment_matching(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                            out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per account and UTC day, audited payments beside the falls of its balance, and whether they are equal.

    A row more than 72 hours older than the latest one of its table from earlier micro-batches is
    written to that table's ``audit/late`` folder and not counted. Snapshots without a balance are left out.
    """
    run = stream_run_dir(spark, "stream_payment_matching", run_dir, out_dir)
    payments = (stream_table(spark, source_dir, "payment_audit", max_files_per_trigger)
                .withWatermark("paid_at", LATENESS)
                .select(part_of("account_id"), "transaction_id", "account_id",
                        F.unix_micros("paid_at").alias("micros"), F.lit("counted").alias("static_outcome"),
                        F.coalesce(cents("amount"), F.lit(0)).alias("amount_cents"), F.lit(False).alias("waits")))
    day_start = F.timestamp_seconds(F.unix_date("snapshot_on").cast("bigint") * F.lit(86400))
    snapshots = (stream_table(spark, source_dir, "account_snapshots", max_files_per_trigger)
                 .withColumn("day_start", day_start).withWatermark("day_start", LATENESS)
                 .select(part_of("account_id"), "snapshot_id", "account_id",
                         F.unix_micros("day_start").alias("micros"),
                         F.when(F.col("balance").isNull(), F.lit("no_balance")).alias("static_outcome"),
                         cents("balance").alias("balance_cents"), F.col("balance").isNotNull().alias("waits")))
    paid = run_in_time_order(
        spark, f"{run}/payments", payments, Payments(), lambda rows, name: rows,
        lambda held, moved: spark.createDataFrame([], Payments.output_schema), _late)
    debited = run_in_time_order(
        spark, f"{run}/snapshots", snapshots, BalanceFalls(), lambda rows, name: rows, _falls_of_held, _late)

    def side(rows: DataFrame, amount: str, other: str) -> DataFrame:
        return rows.where("outcome = 'counted'").select(
            "account_id", utc_date(F.timestamp_micros("micros")).alias("payment_day"),
            F.col("amount_cents").alias(amount), F.lit(0).cast("bigint").alias(other))

    total = {name: from_cents(F.sum(name), 22).alias(name) for name in ("audited_amount", "debited_amount")}
    return (side(paid, "audited_amount", "debited_amount")
            .unionByName(side(debited, "debited_amount", "audited_amount").where("debited_amount > 0"))
            .groupBy("account_id", "payment_day").agg(*total.values())
            .withColumn("matched", F.col("audited_amount") == F.col("debited_amount")))
