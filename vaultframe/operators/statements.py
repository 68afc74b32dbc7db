"""Monthly account statements from daily closing balances and audited payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultframe.functions.columns import utc_date


def account_statements(snapshots: DataFrame, payments: DataFrame, year: int = 2023) -> DataFrame:
    """Twelve rows for each account with a snapshot or a payment: balances, payments and other movement.

    A month opens with the last balance known before it, however old, and closes with the last one
    known before the next. Both tables are reduced to one row per account and month first, so the
    months are laid out over at most thirteen rows an account.
    """
    def month_of(day: Column) -> Column:
        """1 to 12 within the year, 0 before it and null after it."""
        return F.when(F.year(day) < year, F.lit(0)).when(F.year(day) == year, F.month(day))

    def empty(kind: str) -> Column:
        return F.lit(None).cast(kind)

    balance = F.when(F.col("balance").isNotNull(), F.struct("snapshot_on", "snapshot_id", "balance"))
    seen = snapshots.select("account_id", month_of(F.col("snapshot_on")).alias("n"), balance.alias("last"),
                            empty("decimal(12,2)").alias("paid"), F.lit(0).alias("payment"))
    made = payments.select("account_id", month_of(utc_date("paid_at")).alias("n"),
                           empty("struct<snapshot_on:date,snapshot_id:bigint,balance:decimal(12,2)>").alias("last"),
                           F.col("amount").cast("decimal(12,2)").alias("paid"), F.lit(1).alias("payment"))
    months = (seen.unionByName(made).groupBy("account_id", "n")
              .agg(F.max("last").alias("last"), F.sum("payment").alias("payments"), F.sum("paid").alias("paid")))
    by_month = Window.partitionBy("account_id").orderBy("n")
    no_payment = F.lit(0).cast("decimal(22,2)")
    return (months.groupBy("account_id")
            .agg(F.map_from_entries(F.collect_list(F.when(F.col("n").isNotNull(), F.struct(
                "n", F.struct("last.balance", "payments", "paid"))))).alias("found"))
            .select("account_id", "found", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("n"))
            .withColumn("of_month", F.col("found")[F.col("n")])
            .withColumn("closing_balance", F.last("of_month.balance", ignorenulls=True).over(by_month))
            .withColumn("opening_balance", F.lag("closing_balance").over(by_month))
            .where("n > 0")
            .select("account_id", F.make_date(F.lit(year), "n", F.lit(1)).alias("month"), "opening_balance", "closing_balance",
                    F.coalesce("of_month.payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("of_month.paid", no_payment).cast("decimal(22,2)").alias("payment_total"))
            .withColumn("other_movement", (F.col("closing_balance") - F.col("opening_balance") + F.col("payment_total"))
                        .cast("decimal(22,2)")))
