"""Snapshot differences, stored loan reviews and past balances. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

from tests.rows import  table
from vaultframe.operators import snapshots


def customer(cid: int, **values) -> dict:
    return {"customer_id": cid, "first_name": "Ann", "last_name": "Li", "credit_score": 700, "address": "", "branch_id": "B001", **values}


def test_changes_rebuild_the_newer_snapshot(spark):
    draw = random.Random(4)
    older, newer = ([customer(i, credit_score=draw.choice([None, 700]), address=draw.choice([None, "", "x"]), phone=draw.choice(["", None, "x"]))
                     for i in range(80) if draw.random() < 0.8] for _ in range(2))
    before, after = table(spark, "customers", older), table(spark, "customers", newer)
    changes = snapshots.compare_snapshots(before, after, "customer_id")
    assert Counter(snapshots.apply_changes(before, changes, "customer_id").collect()) == Counter(after.collect())
    old, new = ({row["customer_id"]: row for row in rows} for rows in (older, newer))
    expected = {}
    for cid in old.keys() | new.keys():
        if old.get(cid) != new.get(cid):
            both = cid in old and cid in new
            expected[cid] = ("update" if both else "insert" if cid in new else "delete",
                             [c for c in before.columns if old[cid].get(c) != new[cid].get(c)] if both else None)
    assert {row.customer_id: (row.change, row.changed_columns) for row in changes.collect()} == expected
    assert {kind for kind, _ in expected.values()} == {"insert", "update", "delete"}
    assert snapshots.compare_snapshots(after, after, "customer_id").count() == 0
