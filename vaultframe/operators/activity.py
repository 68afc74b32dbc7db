"""Activity analytics over the event tables: failed-login patterns, address
counts and balance distributions, including approximate versions for the
largest tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultframe.functions.columns import dedupe_by_key

# Rank accuracy of the quantile sketch: relative rank error is 1 / this.
QUANTILE_ACCURACY = 10_000


def failed_logins_by_customer_day(logins: DataFrame) -> DataFrame:
    """Failed logins per customer and calendar day, with distinct addresses used.

    Replayed copies count once. The distinct count is split by Spark into an
    aggregation over (customer, day, address) and then per (customer, day), so a
    password storm from many addresses spreads over tasks.
    """
    failed = dedupe_by_key(logins.filter(F.col("status") == "Failed"), "login_id")
    return failed.groupBy("customer_id", F.to_date("login_at").alias("login_date")).agg(
        F.count(F.lit(1)).alias("failed_logins"),
        F.count_distinct("ip_address").alias("distinct_ips"),
        F.min("login_at").alias("first_failed_at"),
        F.max("login_at").alias("last_failed_at"))


def login_distinct_ips_approx(logins: DataFrame) -> DataFrame:
    """Estimated distinct addresses per customer, from 64-bit address fingerprints.

    Each address is reduced to its 64-bit xxHash, pairs of (customer,
    fingerprint) are deduplicated map-side and shuffled by the pair, and the
    pairs are counted per customer with partial aggregation. The shuffle carries
    8-byte fingerprints instead of address text, a storm of addresses for one
    customer spreads over all tasks, and the estimate is wrong only when two
    addresses of one customer share a fingerprint (probability about n^2 / 2^65).
    A register sketch (HyperLogLog) would cost a fixed buffer per customer and
    per task, far more than the pairs when most customers use a few addresses,
    and it cannot keep small counts exact.
    """
    fingerprint = F.when(F.col("ip_address").isNotNull(), F.xxhash64("ip_address"))
    pairs = logins.select("customer_id", fingerprint.alias("fingerprint")).distinct()
    # a NULL address keeps its customer in the result without adding to the count
    return pairs.groupBy("customer_id").agg(
        F.count("fingerprint").cast("double").alias("distinct_ips_estimate"))


def account_balance_quantiles_approx(accounts: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of balances per account type.

    Every type present gets a row; ``n`` counts its non-NULL balances, and a
    type whose balances are all NULL has NULL quantiles. The quantile sketch is
    merged from per-task partial sketches, so a large type costs no shuffle of
    its balances.
    """
    q = F.percentile_approx("balance", [0.5, 0.99], QUANTILE_ACCURACY)
    return (accounts.groupBy("account_type")
            .agg(F.count("balance").alias("n"), q.alias("q"))
            .select("account_type", "n", F.col("q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(12,2)").alias("p99")))


def login_break_ins(logins: DataFrame, failures: int = 3) -> DataFrame:
    """Successful logins that directly follow at least ``failures`` failed ones of the same customer.

    A run of failed logins and the login that ends it have the same predecessor: the customer's
    last login before them that did not fail. It is looked up within the customer's hour and, where
    the hour has none, among the last such logins of earlier hours. So not even a customer with a
    third of all logins is sorted in one task; runs are then counted by partial aggregation.
    """
    known = dedupe_by_key(logins, "login_id").where("login_at is not null")
    at = F.struct("login_at", "login_id")
    placed = known.select(
        "customer_id", "login_id", "login_at", "ip_address", F.date_trunc("hour", "login_at").alias("hour"),
        (F.col("status") == "Failed").alias("failed"), (F.col("status") == "Success").alias("success"),
        F.when(F.col("status") != "Failed", at).alias("passed"))
    by_hour = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (placed.groupBy("customer_id", "hour").agg(F.max("passed").alias("last"))
               .select("customer_id", "hour", F.max("last").over(by_hour).alias("passed_earlier")))
    in_hour = (Window.partitionBy("customer_id", "hour").orderBy("login_at", "login_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    runs = (placed.withColumn("passed_in_hour", F.max("passed").over(in_hour))
            .join(earlier, ["customer_id", "hour"])
            .groupBy("customer_id", F.coalesce("passed_in_hour", "passed_earlier").alias("after"))
            .agg(F.count_if("failed").alias("failed_logins"),
                 F.count_distinct(F.when(F.col("failed"), F.col("ip_address"))).alias("failed_ips"),
                 F.min(F.when(F.col("failed"), F.col("login_at"))).alias("first_failed_at"),
                 F.max(F.when(F.col("success"), F.struct("login_id", "login_at", "ip_address"))).alias("end")))
    return (runs.where(F.col("end").isNotNull() & (F.col("failed_logins") >= failures))
            .select("end.login_id", "customer_id", "end.login_at", "end.ip_address",
                    "failed_logins", "failed_ips", "first_failed_at"))
