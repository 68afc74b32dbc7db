"""Small hand-built tables for worked cases. All names, ids and amounts are made
up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal as D

from vaultframe.sources.schemas import schema_of


def table(spark, name: str, rows: list[dict]):
    """A bank table from dicts; absent columns are NULL."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def branch(bid: str, *vault_amounts: str, name: str = "Main") -> dict:
    return {"branch_id": bid, "branch_name": name, "address": "1 Test Street", "phone": f"555-{bid}",
            "vaults": [(i + 1 + 100 * int(bid[1:]), D(a)) for i, a in enumerate(vault_amounts)]}


def cash(eid: int, bid: str, kind: str, amount: str | None, at: str | None, channel: str = "ATM") -> dict:
    return {"event_id": eid, "channel": channel, "branch_id": bid, "service_type": kind,
            "service_at": ts(at) if at else None, "amount": D(amount) if amount is not None else None}


__all__ = ["D", "date", "datetime", "table", "ts", "branch", "cash"]
