"""Branch and customer totals that a batch of account changes brings up to date.

Every total is a sum over accounts, so an account that is opened adds to it, one that is closed takes
away, and a changed one does both. A batch thus costs its own accounts and their beneficiaries; all other
accounts stay unread. Stored totals keep the number of accounts and of known balances, which tell whether
a customer still has accounts and whether a total is 0 or unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.columns import branch_key

_SUMS = ("accounts", "items", "balances", "total")


def account_totals(accounts: DataFrame, branches: DataFrame, customers: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Totals by ``level`` (``branch`` or ``customer``) and ``id`` over ``accounts``.

    ``accounts`` may carry a ``sign``: rows with -1 are taken away. ``items`` counts accounts for a branch and
    beneficiaries for a customer, whose balances count once for each beneficiary of the account, at least once.
    """
    if "sign" not in accounts.columns:
        accounts = accounts.withColumn("sign", F.lit(1))
    payees = (beneficiaries.join(accounts.select("account_id").distinct(), "account_id", "left_semi")
              .groupBy("account_id").agg(F.count("*").alias("payees")))
    payees_or_none = F.coalesce("payees", F.lit(0))
    per_customer = accounts.join(payees, "account_id", "left").groupBy("customer_id").agg(
        F.sum("sign").alias("accounts"), F.sum(F.col("sign") * payees_or_none).alias("payees"),
        F.sum(F.when(F.col("balance").isNotNull(), F.col("sign")).otherwise(0)).alias("balances"),
        F.coalesce(F.sum(F.col("sign") * F.col("balance")), F.lit(0)).cast("decimal(38,2)").alias("plain"),
        F.coalesce(F.sum(F.col("sign") * F.col("balance") * F.greatest(payees_or_none, F.lit(1))), F.lit(0))
        .cast("decimal(38,2)").alias("inflated"))
    known = customers.select("customer_id", branch_key("branch_id").alias("_branch")).join(per_customer, "customer_id")
    of_customers = known.select(F.lit("customer").alias("level"), F.col("customer_id").cast("string").alias("id"), "accounts",
                                F.col("payees").alias("items"), "balances", F.col("inflated").alias("total"))
    of_branches = (known.groupBy("_branch").agg(*(F.sum(c).alias(c) for c in ("accounts", "balances", "plain")))
                   .join(branches.select("branch_id", branch_key("branch_id").alias("_branch")), "_branch")
                   .select(F.lit("branch").alias("level"), F.col("branch_id").alias("id"), "accounts",
                           F.col("accounts").alias("items"), "balances", F.col("plain").cast("decimal(38,2)").alias("total")))
    return of_branches.unionAll(of_customers)


def signed_changes(changes: DataFrame) -> DataFrame:
    """The accounts of a batch found by ``compare_snapshots``: as they were with sign -1, as they are with sign 1."""
    both = F.filter(F.array(F.struct("before", F.lit(-1).alias("sign")), F.struct(F.col("row").alias("before"), F.lit(1).alias("sign"))),
                    lambda x: x["before"].isNotNull())
    return changes.select(F.explode(both).alias("side")).select("side.before.*", "side.sign")


def refresh_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the totals of a batch to stored ones; what no account is left of goes."""
    added = stored.unionByName(batch).groupBy("level", "id").agg(*(F.sum(c).alias(c) for c in _SUMS))
    return added.where("accounts != 0").select("level", "id", "accounts", "items", "balances", F.col("total").cast("decimal(38,2)").alias("total"))


def show_totals(totals: DataFrame, branches: DataFrame) -> DataFrame:
    """``level``, ``id``, ``item_count`` and ``total_balance`` as in the reports, branches without accounts included."""
    shown = totals.select("level", "id", F.col("items").cast("bigint").alias("item_count"),
                          F.when(F.col("balances") != 0, F.col("total")).alias("total_balance"))
    empty = (branches.select(F.lit("branch").alias("level"), F.col("branch_id").alias("id"))
             .join(shown.where("level = 'branch'"), ["level", "id"], "left_anti"))
    return shown.unionByName(empty.select("level", "id", F.lit(0).cast("bigint").alias("item_count"),
                                          F.lit(None).cast("decimal(38,2)").alias("total_balance")))
