"""Audited payments against balances, cash closes over an earlier close, and the cash a vault needed."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rows import D, branch, cash, table
from vaultframe.operators import cash_ledger
from vaultframe.sources.tables import read_tables


def test_no_refusal_at_the_needed_opening_but_one_a_cent_below(spark, small_dir):
    t = read_tables(spark, small_dir, "cash_events", "branches")
    needed = cash_ledger.vault_cash_needed(t["cash_events"], t["branches"]).cache()
    short = {r.branch_id for r in needed.filter("shortfall > 0").collect()}
    tight = {r.branch_id for r in needed.filter("needed_opening > 10000").collect()}
    openings = cash_ledger.vault_openings(t["branches"]).join(
        needed.select(F.col("branch_id").alias("canonical_branch"), "needed_opening"), "canonical_branch", "left")

    def refused(opening):
        given = openings.withColumn("opening", opening.cast("decimal(12,2)")).drop("needed_opening")
        out = cash_ledger.post_cash(t["cash_events"], t["branches"], openings=given)
        return {r.branch_id for r in out.filter("outcome = 'below_floor'").select("branch_id").distinct().collect()}

    # a vault that opens below the floor is short even where nothing is withdrawn from it
    assert refused(F.col("opening")) == short & tight
    assert refused(F.col("needed_opening")) == set()
    assert refused(F.col("needed_opening") - F.lit(D("0.01"))) >= tight


def test_repeated_autumn_hour_keeps_its_instant(spark):
    branches = table(spark, "branches", [branch("B001", "10000.00")])
    events = table(spark, "cash_events", [cash(1, "B001", "Withdrawal", "1.00", "2024-11-03 05:30:00"),
                                          cash(2, "B001", "Deposit", "1.00", "2024-11-03 06:30:00")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = cash_ledger.post_cash(events, branches).select("event_id", F.unix_seconds("service_at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {tuple(r) for r in out} == {(1, 1730611800), (2, 1730615400)}
