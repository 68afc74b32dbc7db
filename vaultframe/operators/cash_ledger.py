"""The branch cash ledger: ATM and counter events posted against vault cash.

Every branch keeps one vault balance. Events apply per branch in order of
``(service_at, event_id)``; a deposit adds, a withdrawal subtracts unless it
would leave the vault below the floor, and a refused event changes nothing.
Because a refusal changes which later withdrawals pass, a running sum is not
enough and the balance is folded in order.

Plan: every check that does not depend on the balance is a Column expression
(JVM side). A refusal can only happen where the balance nears the floor, so
each branch's events are cut into hourly segments whose running sums come from
window functions; up to a branch's first segment that could touch the floor,
balances are those sums. Only from there on are a branch's events folded in
order: hash-partitioned by branch, sorted within partitions and folded batch by
batch with ``mapInPandas``, so memory is bounded by a batch, not by a branch.
Inside a batch the fold is vectorised: it takes the running sum of a block and
only steps event by event at a refusal.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultframe.functions.columns import (
    branch_key, cents, dedupe_by_key, from_cents, utc_date,
)
from vaultframe.session import checkpoint_dir, ship_package
from vaultframe.sources.schemas import MAX_POSTING_AMOUNT, VAULT_FLOOR

FLOOR_CENTS = int(round(float(VAULT_FLOOR) * 100))

# Outcomes of a cash event, in the order they are tested.
CASH_OUTCOMES = ("unknown_branch", "no_single_vault", "missing_time", "unsupported_service",
                 "invalid_amount", "amount_out_of_range", "below_floor", "posted")

# Posted-cash audit method of each channel.
CHANNEL_METHOD = {"ATM": "ATM", "In-Store": "In-Store"}

CASH_FOLD_SCHEMA = ("event_id bigint, branch_id string, channel string, service_type string, "
                    "service_micros bigint, amount decimal(12,2), outcome string, balance_cents bigint")


def vault_openings(branches: DataFrame) -> DataFrame:
    """Per branch: canonical id, case-folded key, vault count and the single vault."""
    return branches.select(
        F.col("branch_id").alias("canonical_branch"), branch_key("branch_id").alias("bkey"),
        F.size("vaults").alias("n_vaults"),
        F.when(F.size("vaults") == 1, F.col("vaults")[0]["vault_id"]).alias("vault_id"),
        F.when(F.size("vaults") == 1, F.col("vaults")[0]["amount"]).alias("opening"))


def classify_cash_events(events: DataFrame, openings: DataFrame) -> DataFrame:
    """Attach the branch to each event and set every balance-free outcome.

    ``openings`` has one row per branch.
    """
    joined = events.withColumn("bkey", branch_key("branch_id")).join(openings, "bkey", "left")
    static = (F.when(F.col("canonical_branch").isNull(), "unknown_branch")
              .when(F.col("n_vaults") != 1, "no_single_vault")
              .when(F.col("service_at").isNull(), "missing_time")
              .when(~F.coalesce(F.col("service_type").isin("Deposit", "Withdrawal"), F.lit(False)),
                    "unsupported_service")
              .when(F.col("amount").isNull() | (F.col("amount") < 0), "invalid_amount")
              .when(F.col("amount") > F.lit(MAX_POSTING_AMOUNT).cast("decimal(12,2)"), "amount_out_of_range"))
    return joined.select("event_id", F.col("canonical_branch").alias("branch_id"), "channel",
                         "service_type", "service_at", "amount", static.alias("static_outcome"),
                         cents("opening").alias("opening_cents"))


def _fold_block(bal: int, delta: np.ndarray, movable: np.ndarray, withdrawal: np.ndarray,
                out: np.ndarray, posted: np.ndarray) -> int:
    """Fold one branch's run of events starting at ``bal`` cents; returns the end balance.

    Takes running sums a block at a time; at the first withdrawal that breaks the
    floor, the prefix before it is kept, the withdrawal is refused and the scan
    resumes after it. Blocks grow while clean and shrink after a refusal.
    """
    n = len(delta)
    i, block = 0, 256
    while i < n:
        j = min(n, i + block)
        step = np.where(movable[i:j], delta[i:j], 0)
        run = bal + np.cumsum(step)
        bad = movable[i:j] & withdrawal[i:j] & (run < FLOOR_CENTS)
        if not bad.any():
            out[i:j] = run
            posted[i:j] = movable[i:j]
            bal = int(run[-1])
            i = j
            block = min(block * 2, 1 << 16)
            continue
        k = int(np.argmax(bad))
        out[i:i + k] = run[:k]
        posted[i:i + k] = movable[i:i + k]
        bal = int(run[k - 1]) if k else bal
        out[i + k] = bal
        posted[i + k] = False
        i += k + 1
        block = max(64, block // 2)
    return bal


def fold_cash(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold a partition sorted by (branch, time, id); state carries across batches."""
    branch, bal = None, 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        b = pdf["branch_id"].to_numpy()
        static = pdf["static_outcome"]
        movable = static.isna().to_numpy()
        withdrawal = (pdf["service_type"] == "Withdrawal").to_numpy()
        delta = pdf["delta_cents"].fillna(0).to_numpy(dtype=np.int64)
        out = np.zeros(n, dtype=np.int64)
        posted = np.zeros(n, dtype=bool)
        starts = np.flatnonzero(np.r_[True, b[1:] != b[:-1]])
        ends = np.r_[starts[1:], n]
        for s, e in zip(starts, ends):
            if b[s] != branch:
                opening = pdf["opening_cents"].iat[s]
                branch, bal = b[s], (0 if pd.isna(opening) else int(opening))
            bal = _fold_block(bal, delta[s:e], movable[s:e], withdrawal[s:e], out[s:e], posted[s:e])
        outcome = np.where(movable, np.where(posted, "posted", "below_floor"), static.to_numpy())
        yield pd.DataFrame({
            "event_id": pdf["event_id"], "branch_id": pdf["branch_id"], "channel": pdf["channel"],
            "service_type": pdf["service_type"], "service_micros": pdf["service_micros"],
            "amount": pdf["amount"], "outcome": outcome, "balance_cents": out})


# Events are cut into segments of one branch and one hour of service time.
SEGMENT_SECONDS = 3600


def _running_in_segments(classified: DataFrame) -> DataFrame:
    """Each event's effect in cents and the running sum up to it within its segment, as if
    nothing were refused at the floor; ``withdrawal_prefix`` is that sum at withdrawals only."""
    movable = F.col("static_outcome").isNull()
    signed = F.when(F.col("service_type") == "Deposit", cents("amount")).otherwise(-cents("amount"))
    in_segment = Window.partitionBy("branch_id", "segment").orderBy("service_at", "event_id")
    return (classified
            .withColumn("delta_cents", F.when(movable, signed).otherwise(F.lit(0).cast("bigint")))
            .withColumn("segment", F.floor(F.unix_seconds("service_at") / F.lit(SEGMENT_SECONDS)))
            .withColumn("prefix", F.sum("delta_cents").over(
                in_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("withdrawal_prefix",
                        F.when(movable & (F.col("service_type") == "Withdrawal"), F.col("prefix"))))


def _segment_starts(to_fold: DataFrame, openings: DataFrame) -> DataFrame:
    """Per (branch, hour) segment: the balance it starts from if every earlier
    segment of the branch posts without a refusal, and whether it is clean.

    A segment is clean when its start is at least the lowest start from which
    none of its withdrawals breaks the floor: start plus its lowest running sum
    at a withdrawal stays at or above the floor. ``fold_from`` is the start of the
    branch's first unclean segment (NULL when there is none): from there on,
    refusals may occur and the events are folded in order.
    """
    seg = (to_fold.groupBy("branch_id", "segment")
           .agg(F.sum("delta_cents").alias("net"), F.min("withdrawal_prefix").alias("low")))
    by_branch = Window.partitionBy("branch_id").orderBy("segment")
    earlier = by_branch.rowsBetween(Window.unboundedPreceding, -1)
    seg = (seg.join(openings.select(F.col("canonical_branch").alias("branch_id"),
                                    F.coalesce(cents("opening"), F.lit(0)).alias("opening_cents")),
                    "branch_id")
           .withColumn("start", F.col("opening_cents") + F.coalesce(F.sum("net").over(earlier), F.lit(0)))
           .withColumn("unclean", F.coalesce(F.col("start") + F.col("low") < FLOOR_CENTS, F.lit(False))))
    whole_branch = Window.partitionBy("branch_id")
    first = F.min(F.when(F.col("unclean"), F.struct("segment", "start"))).over(whole_branch)
    return seg.select("branch_id", "segment", "start", first["segment"].alias("first_unclean"),
                      first["start"].alias("fold_from"))


def post_cash(events: DataFrame, branches: DataFrame, channel: str | None = None,
              openings: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Post cash events against each branch's vault balance.

    ``channel`` limits posting to ``ATM`` or ``In-Store`` events (the other channel
    is not read and does not move the balance). ``openings`` overrides the opening
    balances (columns of :func:`vault_openings`), which lets a stream continue
    from its last balances. Returns one row per distinct event: the canonical
    branch id (NULL when unknown), the event's columns, ``outcome`` and
    ``balance_after`` (NULL for unknown branch, no single vault and missing time).
    ``partitions`` fixes the number of fold partitions; by default adaptive
    execution sizes them.

    Plan: the deduplicated, classified events and then the events with their
    in-segment running sums are checkpointed, since several branches of the
    result read them. Segments of one branch and one hour get their running sums
    from window functions, shuffled by (branch, hour), so a busy branch spreads
    over many tasks. Segments before a branch's first possible refusal are posted from
    those sums alone. From that segment on, the branch's events go through the
    ordered fold, hash-partitioned by branch; branches that keep well above the
    floor never reach it.
    """
    if channel is not None:
        events = events.filter(F.col("channel") == channel)
    if openings is None:
        openings = vault_openings(branches)
    spark = events.sparkSession
    checkpoint_dir(spark)
    # each is read by several branches of the result: computed once, from files
    classified = classify_cash_events(dedupe_by_key(events, "event_id"), openings).checkpoint(eager=True)
    in_fold = F.col("static_outcome").isNull() | F.col("static_outcome").isin(
        "unsupported_service", "invalid_amount", "amount_out_of_range")
    to_fold = _running_in_segments(classified.filter(in_fold)).checkpoint(eager=True)
    placed = to_fold.join(_segment_starts(to_fold, openings), ["branch_id", "segment"])
    clean = F.col("first_unclean").isNull() | (F.col("segment") < F.col("first_unclean"))
    posted_from_sums = placed.filter(clean).select(
        "event_id", "branch_id", "channel", "service_type", "service_at", "amount",
        F.coalesce("static_outcome", F.lit("posted")).alias("outcome"),
        from_cents(F.col("start") + F.col("prefix")).alias("balance_after"))

    ship_package(spark)
    # times cross into Python as whole microseconds, which no session time zone can shift
    folded = (placed.filter(~clean)
              .select("event_id", "branch_id", "channel", "service_type",
                      F.unix_micros("service_at").alias("service_micros"), "amount", "static_outcome", "delta_cents", F.col("fold_from").alias("opening_cents"))
              .transform(lambda df: df.repartition(partitions, "branch_id") if partitions
                         else df.repartition("branch_id"))
              .sortWithinPartitions("branch_id", "service_micros", "event_id")
              .mapInPandas(fold_cash, CASH_FOLD_SCHEMA)
              .select("event_id", "branch_id", "channel", "service_type",
                      F.timestamp_micros("service_micros").alias("service_at"), "amount",
                      "outcome", from_cents("balance_cents").alias("balance_after")))
    unfolded = classified.filter(~in_fold).select(
        "event_id", "branch_id", "channel", "service_type", "service_at", "amount",
        F.col("static_outcome").alias("outcome"), F.lit(None).cast("decimal(12,2)").alias("balance_after"))
    return posted_from_sums.unionByName(folded).unionByName(unfolded)


class CashPosting(NamedTuple):
    outcomes: DataFrame   # one row per event with outcome and balance_after
    audit: DataFrame      # posted events: branch, method, type, amount, event id, time
    refused: DataFrame    # events that did not post, with the reason
    holdings: DataFrame   # the new holdings table: one row per vault


def posted_audit(outcomes: DataFrame) -> DataFrame:
    """The posted-cash audit rows of posting outcomes."""
    return outcomes.filter(F.col("outcome") == "posted").select(
        "event_id", "branch_id", F.col("channel").alias("method"), "service_type", "amount",
        F.col("service_at").alias("posted_at"))


def posting_outputs(outcomes: DataFrame, branches: DataFrame) -> CashPosting:
    """Audit, refusals and the new holdings snapshot from posting outcomes."""
    refused = outcomes.filter(F.col("outcome") != "posted").select(
        "event_id", "branch_id", "channel", "service_type", "service_at", "amount",
        F.col("outcome").alias("reason"))
    closing = branch_positions(outcomes, branches).select("vault_id", "closing_balance")
    holdings = (branches.select("branch_id", F.explode("vaults").alias("v"))
                .select(F.col("v.vault_id").alias("vault_id"), "branch_id", F.col("v.amount").alias("amount"))
                .join(closing, "vault_id", "left")
                .select("vault_id", "branch_id", F.coalesce("closing_balance", "amount").alias("amount")))
    return CashPosting(outcomes, posted_audit(outcomes), refused, holdings)


def branch_positions(outcomes: DataFrame, branches: DataFrame) -> DataFrame:
    """Opening and closing vault cash per single-vault branch, with posted and refused counts.

    Closing is the balance after the branch's last event in posting order, or
    the opening when it has none; so closing = opening + posted deposits - posted
    withdrawals.
    """
    per_branch = (outcomes.filter(F.col("branch_id").isNotNull())
                  .groupBy("branch_id")
                  .agg(F.max_by("balance_after", F.when(F.col("balance_after").isNotNull(),
                                                        F.struct("service_at", "event_id"))).alias("closing"),
                       F.count_if((F.col("outcome") == "posted") & (F.col("service_type") == "Deposit"))
                       .alias("posted_deposits"),
                       F.count_if((F.col("outcome") == "posted") & (F.col("service_type") == "Withdrawal"))
                       .alias("posted_withdrawals"),
                       F.count_if(F.col("outcome") != "posted").alias("refused")))
    single = vault_openings(branches).filter(F.col("n_vaults") == 1).select(
        F.col("canonical_branch").alias("branch_id"), "vault_id", F.col("opening").alias("opening_balance"))
    zero = F.lit(0).cast("bigint")
    return (single.join(per_branch, "branch_id", "left")
            .select("branch_id", "vault_id", "opening_balance",
                    F.coalesce("closing", "opening_balance").cast("decimal(12,2)").alias("closing_balance"),
                    F.coalesce("posted_deposits", zero).alias("posted_deposits"),
                    F.coalesce("posted_withdrawals", zero).alias("posted_withdrawals"),
                    F.coalesce("refused", zero).alias("refused")))


def daily_positions(outcomes: DataFrame, branches: DataFrame) -> DataFrame:
    """End-of-day vault cash per single-vault branch and UTC day, with the day's counts."""
    single = vault_openings(branches).filter(F.col("n_vaults") == 1).select(
        F.col("canonical_branch").alias("branch_id"))
    return (outcomes.filter(F.col("service_at").isNotNull())
            .join(single, "branch_id", "left_semi")
            .groupBy("branch_id", utc_date("service_at").alias("service_date"))
            .agg(F.max_by("balance_after", F.struct("service_at", "event_id"))
                 .cast("decimal(12,2)").alias("closing_balance"),
                 F.count_if(F.col("outcome") == "posted").alias("posted"),
                 F.count_if(F.col("outcome") != "posted").alias("refused")))


def floor_refusals(outcomes: DataFrame) -> DataFrame:
    """Withdrawals refused at the vault floor, per branch and UTC day.

    For each day with at least one refusal: how many withdrawals were refused,
    the cash they asked for, and the lowest balance the vault showed that day
    (the balance the refused withdrawals met).
    """
    return (outcomes.filter(F.col("outcome") == "below_floor")
            .groupBy("branch_id", utc_date("service_at").alias("service_date"))
            .agg(F.count(F.lit(1)).alias("refused_withdrawals"),
                 F.sum("amount").cast("decimal(22,2)").alias("refused_amount"),
                 F.min("balance_after").alias("lowest_balance")))


def with_holdings(branches: DataFrame, holdings: DataFrame) -> DataFrame:
    """The branches with the vault amounts of a holdings snapshot, where it has the vault."""
    now = holdings.groupBy("branch_id").agg(
        F.map_from_entries(F.collect_list(F.struct("vault_id", "amount"))).alias("_now"))
    vaults = F.transform("vaults", lambda v: v.withField(
        "amount", F.coalesce(F.col("_now")[v["vault_id"]], v["amount"])))
    return branches.join(now, "branch_id", "left").withColumn("vaults", vaults).select(*branches.columns)


def already_posted(events: DataFrame, audit: DataFrame) -> DataFrame:
    """Outcome rows of the events that the posted-cash audit holds already."""
    return audit.join(events.select("event_id"), "event_id", "left_semi").select(
        "event_id", "branch_id", F.col("method").alias("channel"), "service_type",
        F.col("posted_at").alias("service_at"), "amount", F.lit("already_posted").alias("outcome"),
        F.lit(None).cast("decimal(12,2)").alias("balance_after"))


def vault_cash_needed(events: DataFrame, branches: DataFrame) -> DataFrame:
    """The least cash each single-vault branch had to open with for no refusal at the floor.

    With no refusal, balances are the opening plus a running sum, so the opening must
    lift the lowest running sum at a withdrawal to the floor. The sums are taken per
    branch and hour first, then over a branch's hours, so a busy branch spreads over
    many tasks.
    """
    openings = vault_openings(branches)
    movable = classify_cash_events(dedupe_by_key(events, "event_id"), openings).filter(F.col("static_outcome").isNull())
    hours = (_running_in_segments(movable).groupBy("branch_id", "segment")
             .agg(F.sum("delta_cents").alias("net"), F.min("withdrawal_prefix").alias("low")))
    earlier = Window.partitionBy("branch_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    lowest = (hours.withColumn("low", F.coalesce(F.sum("net").over(earlier), F.lit(0)) + F.col("low"))
              .groupBy("branch_id").agg(F.min("low").alias("low")))
    needed = from_cents(F.lit(FLOOR_CENTS) - F.least(F.coalesce("low", F.lit(0)), F.lit(0)), 22)
    return (openings.filter(F.col("n_vaults") == 1)
            .select(F.col("canonical_branch").alias("branch_id"), F.col("opening").alias("opening_balance"))
            .join(lowest, "branch_id", "left")
            .select("branch_id", "opening_balance", needed.alias("needed_opening"))
            .withColumn("shortfall", F.when(F.col("opening_balance").isNotNull(), F.greatest(
                F.col("needed_opening") - F.col("opening_balance"), F.lit(0))).cast("decimal(22,2)")))
