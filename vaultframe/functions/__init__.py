"""Reusable Column expressions; all run inside the JVM and whole-stage codegen."""

from vaultframe.functions.columns import (
    branch_key, cents, dedupe_by_key, from_cents, full_name, money_text,
    utc_date, whole_years_between, casefold_key,
)

__all__ = [
    "branch_key", "cents", "dedupe_by_key", "from_cents", "full_name", "money_text",
    "utc_date", "whole_years_between", "casefold_key",
]
