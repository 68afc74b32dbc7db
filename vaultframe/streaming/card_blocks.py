"""Card blocks from a stream of card updates, the same as the batch job finds them.

Updates may arrive out of order. The state holds each card's values and the updates of its last days,
for many cards together, since a call for every card would take most of the time. When an update arrives,
its card's updates are applied again in time order. If that moves the card's first breach, a new revision of
its block is written, and readers take each card's last revision. So nothing waits for late updates, and the
result equals ``apply_card_updates`` over all updates read so far.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultframe.functions.columns import cents, from_cents, money_text
from vaultframe.session import ship_package
from vaultframe.sources.tables import read_table, stream_table
from vaultframe.streaming.ordered import part_of
from vaultframe.streaming.runner import read_output, run_until_caught_up, stream_run_dir

#: An update that is this much older than the card's latest one comes too late and changes nothing.
LATENESS_MICROS = 72 * 3600 * 1_000_000

#: The cards of a part by id, as JSON: a card's values before its recent updates, these updates, and its last revision.
_STATE = "cards string"
_REVISIONS = ("card_id bigint, customer_id bigint, revision int, update_id bigint, outstanding_cents bigint, "
              "limit_cents bigint, old_status string, changed_micros bigint")
_REVISION_TYPE = dict(column.split() for column in _REVISIONS.split(", "))


class Card(NamedTuple):
    """A card's values, and the update that first took it over its limit, with the values then."""

    outstanding: int | None
    limit: int | None
    status: str | None
    breach: list | None = None


def apply_in_order(card: Card, updates: list[list]) -> Card:
    """Apply ``[changed_micros, update_id, outstanding, limit, status]`` rows by time; None leaves a value as it is."""
    for changed, update_id, outstanding, limit, status in sorted(updates, key=lambda x: x[:2]):
        outstanding = card.outstanding if outstanding is None else outstanding
        limit = card.limit if limit is None else limit
        over = outstanding is not None and limit is not None and outstanding > limit
        if over and card.breach is None and card.status not in (None, "Blocked"):
            card = Card(outstanding, limit, "Blocked", [update_id, outstanding, limit, card.status, changed])
        else:
            card = Card(outstanding, limit, card.status if status is None else status, card.breach)
    return card


def _revise(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Take in new updates of a part's cards and write a revision for each card whose first breach has moved."""
    rows = pd.concat(list(batches)).astype(object)
    updates = defaultdict(list)
    for row in rows.where(rows.notna(), None).itertuples(index=False):
        updates[int(row.card_id)].append(row)
    cards = json.loads(state.get[0]) if state.exists else {}
    revisions = []
    for card_id, new in updates.items():
        cards[str(card_id)], moved = _revise_card(cards.get(str(card_id)), new)
        if moved:
            revisions.append((card_id, new[0].customer_id, *moved))
    state.update((json.dumps(cards),))
    if revisions:
        found = pd.DataFrame(revisions, columns=_REVISION_TYPE, dtype=object)
        yield found.astype({name: "Int64" for name, kind in _REVISION_TYPE.items() if kind != "string"})


def _revise_card(card: str | None, rows: list) -> tuple[str, list | None]:
    """A card's new state, and its next revision if its first breach has moved."""
    if card:
        base, recent, revision = json.loads(card)
        base = Card(*base)
    else:
        base, recent, revision = Card(*(x if x is None or isinstance(x, str) else int(x) for x in (
            rows[0].stored_outstanding, rows[0].stored_limit, rows[0].stored_status))), [], 0
    before = apply_in_order(base, recent).breach
    latest = max((update[0] for update in recent), default=None)
    known = {update[1] for update in recent}
    for row in rows:
        update = [None if x is None else int(x) for x in (row.changed_micros, row.update_id, row.outstanding_cents, row.limit_cents)]
        if update[1] not in known and (latest is None or update[0] >= latest - LATENESS_MICROS):
            known.add(update[1])
            recent.append([*update, row.status])
    after = apply_in_order(base, recent).breach
    settled = max((update[0] for update in recent), default=0) - LATENESS_MICROS
    base = apply_in_order(base, [update for update in recent if update[0] < settled])
    recent = [update for update in recent if update[0] >= settled]
    revision += after != before
    return json.dumps([base, recent, revision]), [revision, *(after or [None] * 5)] if after != before else None


def stream_card_blocks(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                       out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``card_updates`` as a stream and block each card at its first breach of the limit.

    ``credit_cards`` holds the cards before the first update. Returns the columns of ``apply_card_updates``'
    audit. An update more than 72 hours older than the latest one of its card from earlier micro-batches
    changes nothing, nor do copies of an update and updates of unknown cards.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    ship_package(spark)
    run = stream_run_dir(spark, "stream_card_blocks", run_dir, out_dir)
    stored = read_table(spark, source_dir, "credit_cards").select(
        "card_id", "customer_id", cents("outstanding").alias("stored_outstanding"),
        cents("credit_limit").alias("stored_limit"), F.col("status").alias("stored_status"))
    updates = (stream_table(spark, source_dir, "card_updates", max_files_per_trigger)
               .select(part_of("card_id"), "card_id", "update_id", F.unix_micros("changed_at").alias("changed_micros"),
                       cents("outstanding").alias("outstanding_cents"), cents("credit_limit").alias("limit_cents"), "status")
               .join(stored, "card_id"))
    revisions = updates.groupBy("part").applyInPandasWithState(
        _revise, _REVISIONS, _STATE, "append", GroupStateTimeout.NoTimeout)
    run_until_caught_up(revisions.writeStream.format("parquet").outputMode("append"), f"{run}/_checkpoint", f"{run}/revisions")
    last = F.row_number().over(Window.partitionBy("card_id").orderBy(F.desc("revision")))
    return (read_output(spark, f"{run}/revisions", _REVISIONS).withColumn("_last", last).where("_last = 1 and update_id is not null")
            .select("card_id", "customer_id", "update_id",
                    F.concat(F.lit("Outstanding Balance ("), money_text(from_cents("outstanding_cents", 10)),
                             F.lit(") exceeded Credit Limit ("), money_text(from_cents("limit_cents", 10)), F.lit(")")).alias("reason"),
                    "old_status", F.lit("Blocked").alias("new_status"), F.timestamp_micros("changed_micros").alias("blocked_at")))
