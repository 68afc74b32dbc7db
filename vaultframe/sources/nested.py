"""Flattening of the nested columns into the bank's own flat tables.

Branches carry their vaults, deposits their interest schedules and tickets
their feedback. Jobs that need the flat tables of the original schema get them
here with ``explode`` / ``inline``, which run inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def branch_holdings(branches: DataFrame) -> DataFrame:
    """One row per vault: vault_id, branch_id, amount. A branch without vaults gives none."""
    return branches.select("branch_id", F.explode("vaults").alias("v")).select(
        F.col("v.vault_id").alias("vault_id"), "branch_id", F.col("v.amount").alias("amount"))


def interest_schedule(deposits: DataFrame) -> DataFrame:
    """One row per scheduled interest payment of every deposit, NULL fields kept."""
    return deposits.select("deposit_id", F.explode("schedule").alias("s")).select(
        F.col("s.schedule_id").alias("schedule_id"), "deposit_id", F.col("s.interest").alias("interest"),
        F.col("s.due_on").alias("due_on"), F.col("s.status").alias("status"))


def service_feedback(tickets: DataFrame) -> DataFrame:
    """One row per ticket with feedback; out-of-range ratings are kept as stored."""
    return tickets.filter(F.col("feedback").isNotNull()).select(
        F.col("feedback.feedback_id").alias("feedback_id"), "ticket_id",
        F.col("feedback.rating").alias("rating"), F.col("feedback.comments").alias("comments"),
        F.col("feedback.submitted_at").alias("submitted_at"))
