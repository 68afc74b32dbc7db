"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays in the JVM and
inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text keys of the bank compare ignoring case and accents (Unicode root collation).
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def utc_instant(text: str) -> datetime:
    """An ISO date-time read as UTC, so the instant does not depend on the session time zone."""
    value = datetime.fromisoformat(text)
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name (NULL when either part is NULL)."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def branch_key(col: str | Column) -> Column:
    """Branch ids compare ignoring letter case, so ``b007`` names ``B007``."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def casefold_key(col: str | Column) -> Column:
    """The value under a case- and accent-insensitive collation, for grouping text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c.cast("string"), CASE_ACCENT_INSENSITIVE)


def money_text(col: str | Column) -> Column:
    """A decimal written with its exact scale, e.g. ``41732.27`` or ``-5.00``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def cents(col: str | Column) -> Column:
    """A ``decimal(p,2)`` amount as a whole number of cents (``bigint``)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(100)).cast("bigint")


def from_cents(col: str | Column, precision: int = 12) -> Column:
    """Whole cents back to an exact ``decimal(precision,2)`` amount."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def utc_date(col: str | Column) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def whole_years_between(birth: str | Column, as_of: Column) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    The age goes up on the first date whose month and day are at or past the
    birth's, so a 29 February birth turns a year older on 1 March in common years.
    """
    b = F.col(birth) if isinstance(birth, str) else birth
    not_yet = (F.month(as_of) < F.month(b)) | (
        (F.month(as_of) == F.month(b)) & (F.dayofmonth(as_of) < F.dayofmonth(b)))
    return (F.year(as_of) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``; the event tables replay exact copies of rows.

    Copies are identical, so which one survives does not matter. This is one
    shuffle on the key, whose values spread evenly even when a customer or branch
    is hot.
    """
    return df.dropDuplicates([key])
