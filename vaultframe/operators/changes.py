"""Write-path operators: insert defaults, keyed appends, keyed updates and the
protection of national identifiers.

Parquet tables are immutable, so every change produces the next snapshot of a
table rather than editing it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from vaultframe.functions.columns import utc_instant
from vaultframe.session import checkpoint_dir
from vaultframe.sources.schemas import schema_of

# Values a column takes when an insert omits it, per table; "now" is the load time.
INSERT_DEFAULTS: dict[str, dict[str, object]] = {
    "branches": {"branch_name": "", "address": ""},
    "employees": {"first_name": "", "last_name": "", "job_title": ""},
    "customers": {"first_name": "", "last_name": "", "address": "", "status": "Active"},
    "accounts": {"balance": "0.00", "status": "Active"},
    "credit_cards": {"outstanding": "0.00", "status": "Active"},
    "tickets": {"created_at": "now", "status": "Open"},
    "cash_events": {"service_at": "now", "amount": "0.00"},
    "logins": {"login_at": "now"},
    "fixed_deposits": {},
    "loan_applications": {},
    "beneficiaries": {},
    "card_payments": {},
}


def apply_defaults(batch: DataFrame, table: str, as_of: str) -> DataFrame:
    """Complete an insert batch to the table's full schema.

    Columns the batch omits take the table's default (empty text, zero money, a
    default status, or ``as_of`` for times); omitted columns without a default are
    NULL. Columns the batch carries are kept as given, so an explicit NULL stays
    NULL.
    """
    schema = schema_of(table)
    cols = []
    for field in schema.fields:
        if field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = INSERT_DEFAULTS.get(table, {}).get(field.name)
        if default != "now":
            value = F.lit(default)
        elif isinstance(field.dataType, TimestampType):
            value = F.lit(utc_instant(as_of))
        else:
            value = F.lit(as_of)
        cols.append(value.cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def append_with_keys(table: DataFrame, batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Append ``batch`` to ``table``, keeping supplied keys and numbering the rest.

    Rows without a key are numbered ``max + 1, max + 2, ...`` in ``order``, where
    ``max`` is the largest key of the table and of the batch's supplied keys, as
    an auto-increment counter does. Numbering is distributed: the keyless rows are
    range-sorted and written to the checkpoint folder, which fixes each row's
    partition and place, and a partition's rows count on from the sizes of the
    partitions before it. Only one number per partition reaches the driver.
    """
    spark = table.sparkSession
    checkpoint_dir(spark)
    top = table.select(key).unionByName(batch.select(key)).agg(F.max(key)).first()[0]
    keyless = batch.filter(F.col(key).isNull()).sort(*order, *[c for c in batch.columns if c not in order])
    # the row id holds the partition above its lowest 33 bits and the row's place within it in them
    placed = keyless.checkpoint(eager=True).withColumn("_row_id", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_row_id", 33))
    offsets, running = [], (top or 0) + 1
    for part, rows in sorted(placed.groupBy("_part").count().collect()):
        offsets.append((part, running))
        running += rows
    starts = F.broadcast(spark.createDataFrame(offsets, "_part bigint, _start bigint"))  # a row per partition
    place = F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = (placed.join(starts, "_part")
                .withColumn(key, (F.col("_start") + place).cast(table.schema[key].dataType))
                .select(*batch.columns))
    return table.unionByName(batch.filter(F.col(key).isNotNull())).unionByName(numbered)


def apply_updates(table: DataFrame, changes: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """Apply keyed column changes and return the next snapshot of ``table``.

    ``changes`` holds the key and the columns to set; a row sets those columns of
    the table row with its key, NULLs included, as an UPDATE does. When several
    changes name one key, the last by ``order`` wins. Keys that match no row
    change nothing. One join on the key; both sides shuffle once.
    """
    changed = [c for c in changes.columns if c not in (key, order)]
    if order is not None:
        latest = changes.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in changed])
    else:
        latest = changes.dropDuplicates([key])
    latest = latest.select(key, *[F.col(c).alias(f"_new_{c}") for c in changed]).withColumn("_hit", F.lit(True))
    joined = table.join(latest, key, "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}").cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in changed else F.col(c) for c in table.columns])


def protect_identifiers(customers: DataFrame, key: bytes) -> DataFrame:
    """Replace each national identifier with its AES-256-GCM ciphertext.

    Spark's ``aes_encrypt`` draws a fresh nonce per value and stores it with the
    tag in the output, so ``aes_decrypt`` with the same key restores the
    identifier. A NULL identifier stays NULL. ``key`` must be 32 bytes and comes
    from the caller. It enters the plan as a one-row subquery, not as a literal,
    so neither ``explain`` nor the event log shows it.
    """
    if len(key) != 32:
        raise ValueError("the key must be 32 bytes for AES-256")
    secret = customers.sparkSession.createDataFrame([(bytearray(key),)], "secret binary").scalar()
    return customers.withColumn("ssn", F.aes_encrypt(F.col("ssn").cast("binary"), secret, F.lit("GCM")))
