"""Typed bulk load of the raw bank tables, with quarantine of untypeable rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DataType, DateType, DecimalType, NumericType, StringType, StructType, TimestampNTZType,
)

from vaultframe.session import run_concurrently, write_parquet
from vaultframe.sources.schemas import BANK_TABLES, key_column, schema_of
from vaultframe.sources.tables import read_table, table_path


class TypedRead(NamedTuple):
    loaded: DataFrame       # rows that type cleanly, with the declared schema
    quarantined: DataFrame  # the other rows as stored (as text), with a reason


def _typed(value: Column, stored: DataType, declared: DataType) -> Column:
    """``value`` in its declared type; NULL where it has none. Nested fields match by name."""
    if isinstance(declared, StructType) and isinstance(stored, StructType):
        fields = [_typed(value[f.name], stored[f.name].dataType, f.dataType).alias(f.name) for f in declared]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(declared, ArrayType) and isinstance(stored, ArrayType):
        return F.transform(value, lambda v: _typed(v, stored.elementType, declared.elementType))
    return value.try_cast(declared)


def _is_lost(value: Column, stored: DataType, declared: DataType) -> Column:
    """Whether ``value`` or a value nested in it cannot be held in its declared type.

    A value is held when casting it back gives the stored one again. Text may be
    written in many ways, so text is compared as the widest number or time instead.
    """
    if isinstance(declared, StructType) and isinstance(stored, StructType):
        lost = F.lit(False)
        for f in declared:
            lost = lost | _is_lost(value[f.name], stored[f.name].dataType, f.dataType)
        return lost
    if isinstance(declared, ArrayType) and isinstance(stored, ArrayType):
        return F.coalesce(F.exists(value, lambda v: _is_lost(v, stored.elementType, declared.elementType)),
                          F.lit(False))
    if stored == declared:
        return F.lit(False)
    typed = value.try_cast(declared)
    widest = stored
    if isinstance(stored, StringType):
        widest = (DecimalType(38, 10) if isinstance(declared, NumericType)
                  else TimestampNTZType() if isinstance(declared, DateType) else declared)
    return value.isNotNull() & ~typed.try_cast(widest).eqNullSafe(value.try_cast(widest)) | (
        value.isNotNull() & typed.isNull())


def type_table(raw: DataFrame, table: str) -> TypedRead:
    """Cast a raw table to its declared schema, separating rows that cannot be typed.

    A row is quarantined when a stored value, nested ones included, cannot be held
    unchanged in its declared type, or when its key is NULL. Raises when a declared
    column is absent.
    """
    schema = schema_of(table)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"table {table} lacks columns {missing}")
    stored = {f.name: raw.schema[f.name].dataType for f in schema.fields}
    lost = F.array_compact(F.array(*[
        F.when(_is_lost(F.col(f.name), stored[f.name], f.dataType), F.lit(f.name))
        for f in schema.fields if stored[f.name] != f.dataType]).cast("array<string>"))
    reason = F.when(F.col(key_column(table)).isNull(), F.lit("missing_key")).when(
        F.size(lost) > 0, F.concat(F.lit("cannot_type:"), F.array_join(lost, ",")))
    loaded = raw.filter(reason.isNull()).select(
        *[_typed(F.col(f.name), stored[f.name], f.dataType).alias(f.name)
          if stored[f.name] != f.dataType else F.col(f.name) for f in schema.fields])
    quarantined = raw.filter(reason.isNotNull()).select(
        F.lit(table).alias("table_name"), reason.alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row"))
    return TypedRead(loaded, quarantined)


def load_bank_tables(spark: SparkSession, data_dir: str, run_dir: str,
                     tables: tuple[str, ...] = BANK_TABLES) -> DataFrame:
    """Read every raw table, write typed tables and quarantined rows, report counts.

    Files that hold the declared types are read with the declared schema, without a
    cast; then only a missing key can quarantine a row, and that filter reaches the
    scan. Other files are read as stored and cast. Typed tables go to
    ``<run_dir>/tables/<name>``, untypeable rows with a reason to
    ``<run_dir>/quarantine/<name>``. Fails when a table is missing. Counts come from
    the written files, so rows_read = loaded + quarantined. Tables load side by side
    from a few driver threads.
    """
    def load(name: str) -> tuple[str, int, int, int]:
        raw = spark.read.parquet(table_path(data_dir, name))
        declared = schema_of(name)
        if {f.name: f.dataType for f in raw.schema} == {f.name: f.dataType for f in declared}:
            raw = read_table(spark, data_dir, name)
        typed = type_table(raw, name)
        loaded = write_parquet(typed.loaded, f"{run_dir}/tables/{name}").count()
        quarantined = write_parquet(typed.quarantined, f"{run_dir}/quarantine/{name}").count()
        return name, loaded + quarantined, loaded, quarantined

    report = list(run_concurrently({name: (lambda n=name: load(n)) for name in tables}).values())
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")
