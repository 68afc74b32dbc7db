"""Reading corpus tables, storing steps, and running Python over texts in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultframe.session import new_run_dir, ship_package, write_parquet

#: Rows that a Python worker turns into Python objects at a time.
SLICE_ROWS = 500


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, so that no other column can clash; a null text is empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def row_key(docs: DataFrame) -> Column:
    """What names a row: a hash of its id and text, so that only exact copies of a document share it."""
    return F.xxhash64(docs["doc_id"].cast("long"), F.coalesce(docs["text"], F.lit("")))


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return the written table.

    Later steps then read files that every executor reaches, and a lost executor
    costs a file read instead of the whole computation.
    """
    return write_parquet(df, new_run_dir(df.sparkSession, f"corpus-{step}"))


def map_slices(df: DataFrame, start: Callable[[], Callable[[dict[str, list]], dict]],
               schema: str | StructType) -> DataFrame:
    """Apply a Python function to slices of at most ``SLICE_ROWS`` rows.

    ``start`` runs once per task and returns the function, which gets the columns by name
    (lists as numpy arrays) and returns new ones; columns it leaves out pass through.
    """
    ship_package(df.sparkSession)
    types = to_arrow_schema(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS)
                new = work({name: _values(rows.column(name)) for name in rows.schema.names})
                arrays = [_array(new[f.name], f.type) if f.name in new else rows.column(f.name) for f in types]
                yield pa.RecordBatch.from_arrays(arrays, schema=types)

    return df.mapInArrow(run, schema)


def _values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.split(column.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)[:-1])


def _array(values: list, kind: pa.DataType) -> pa.Array:
    if not pa.types.is_list(kind):
        return pa.array(values, kind)
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values), kind.value_type))
