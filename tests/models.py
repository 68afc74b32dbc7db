"""Plain sequential models of the ledgers, written directly from the rules.

The tests compare the Spark jobs with these one-event-at-a-time loops over
pandas copies of small inputs.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd

FLOOR = Decimal("10000.00")
MAX_AMOUNT = Decimal("9999.99")


def cash_model(events: pd.DataFrame, branches: pd.DataFrame, channel: str | None = None) -> dict:
    """event_id -> (branch_id, outcome, balance_after) by posting events one by one."""
    if channel is not None:
        events = events[events["channel"] == channel]
    events = events.drop_duplicates("event_id")
    by_key = {b.lower(): (b, list(v) if v is not None else []) for b, v in zip(branches["branch_id"], branches["vaults"])}
    balance = {}
    result = {}
    pending = []
    for row in events.itertuples(index=False):
        hit = by_key.get(str(row.branch_id).lower())
        if hit is None:
            result[row.event_id] = (None, "unknown_branch", None)
            continue
        branch, vaults = hit
        if len(vaults) != 1:
            result[row.event_id] = (branch, "no_single_vault", None)
            continue
        if pd.isna(row.service_at):
            result[row.event_id] = (branch, "missing_time", None)
            continue
        balance.setdefault(branch, vaults[0]["amount"])
        pending.append(row)
    pending.sort(key=lambda r: (r.branch_id.lower(), r.service_at, r.event_id))
    for row in pending:
        branch = by_key[row.branch_id.lower()][0]
        bal = balance[branch]
        amount = row.amount if not pd.isna(row.amount) else None
        if row.service_type not in ("Deposit", "Withdrawal"):
            outcome = "unsupported_service"
        elif amount is None or amount < 0:
            outcome = "invalid_amount"
        elif amount > MAX_AMOUNT:
            outcome = "amount_out_of_range"
        elif row.service_type == "Withdrawal" and bal - amount < FLOOR:
            outcome = "below_floor"
        else:
            outcome = "posted"
            bal = bal + amount if row.service_type == "Deposit" else bal - amount
        balance[branch] = bal
        result[row.event_id] = (branch, outcome, bal)
    return result


def payment_model(payments: pd.DataFrame, accounts: pd.DataFrame, cards: pd.DataFrame) -> dict:
    """payment_id -> (outcome, account_after, card_after, blocked) applying requests in order."""
    payments = payments.drop_duplicates("payment_id").sort_values(["requested_at", "payment_id"])
    acc = {r.account_id: [r.customer_id, None if pd.isna(r.balance) else r.balance]
           for r in accounts.itertuples(index=False)}
    crd = {r.card_id: [r.customer_id, None if pd.isna(r.outstanding) else r.outstanding, r.credit_limit,
                       None if pd.isna(r.status) else r.status]
           for r in cards.itertuples(index=False)}
    out = {}
    for p in payments.itertuples(index=False):
        m = None if pd.isna(p.amount) else p.amount
        a, c = acc.get(p.account_id), crd.get(p.card_id)
        if m is None or m <= 0:
            out[p.payment_id] = ("invalid_amount", None, None, False)
        elif m > MAX_AMOUNT:
            out[p.payment_id] = ("amount_out_of_range", None, None, False)
        elif a is None or c is None or a[0] != p.customer_id or c[0] != p.customer_id:
            out[p.payment_id] = ("not_owner", None, None, False)
        elif a[1] is None or c[1] is None:
            out[p.payment_id] = ("unknown_balance", a[1], c[1], False)
        elif a[1] < m:
            out[p.payment_id] = ("insufficient_funds", a[1], c[1], False)
        elif c[1] < m:
            out[p.payment_id] = ("overpayment", a[1], c[1], False)
        else:
            a[1] -= m
            c[1] -= m
            blocked = c[1] > c[2] and c[3] is not None and c[3] != "Blocked"
            if blocked:
                c[3] = "Blocked"
            out[p.payment_id] = ("accepted", a[1], c[1], blocked)
    return out


def card_update_model(cards: pd.DataFrame, updates: pd.DataFrame) -> tuple[dict, dict]:
    """(blocks, snapshot) applying partial card updates in time order, one by one.

    blocks: card_id -> (old_status, outstanding, limit) of the first block;
    snapshot: card_id -> (outstanding, limit, status) after all updates.
    """
    state = {r.card_id: [None if pd.isna(r.outstanding) else r.outstanding, r.credit_limit,
                         None if pd.isna(r.status) else r.status] for r in cards.itertuples(index=False)}
    blocks = {}
    for u in updates.sort_values(["changed_at", "update_id"]).itertuples(index=False):
        if u.card_id not in state:
            continue
        s = state[u.card_id]
        old_status = s[2]
        if not pd.isna(u.outstanding):
            s[0] = u.outstanding
        if not pd.isna(u.credit_limit):
            s[1] = u.credit_limit
        if u.status is not None and not pd.isna(u.status):
            s[2] = u.status
        if (u.card_id not in blocks and s[0] is not None and s[0] > s[1]
                and old_status is not None and old_status != "Blocked"):
            blocks[u.card_id] = (old_status, s[0], s[1])
            s[2] = "Blocked"
    snapshot = {k: (v[0], v[1], v[2]) for k, v in state.items()}
    return blocks, snapshot
