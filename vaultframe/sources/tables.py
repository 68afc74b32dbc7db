"""Typed reads of bank tables from a folder of Parquet files.

A table ``name`` lives at ``<folder>/<name>.parquet``, either one file or a folder
of part files. Reads always pass the declared schema so no type is inferred and
Parquet can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultframe.sources.schemas import schema_of


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one bank table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several bank tables; returns ``{name: DataFrame}``."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a bank table as a file stream.

    ``source`` is a folder that holds ``<name>.parquet``. A folder of part files is
    streamed file by file as files land; a single-file table is addressed through a
    one-file glob because the file source lists folders or globs, not bare files.
    """
    path = table_path(source, name)
    if "://" not in path and os.path.isfile(path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
