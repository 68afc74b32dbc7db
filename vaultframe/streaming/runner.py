"""Running streams to the end of the available input, and run folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vaultframe.session import new_run_dir


def stream_run_dir(spark: SparkSession, job: str, run_dir: str | None, out_dir: str | None) -> str:
    """The run folder of a stream: the given one to resume, else a fresh one."""
    return run_dir or new_run_dir(spark, job, out_dir)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Start the stream with an available-now trigger and wait for it to finish.

    The trigger processes everything present when the query starts, in as many
    micro-batches as the source's rate limits give, then stops; the checkpoint
    records what was done, so the next start resumes after it.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start streams with the state store that lists, maps and timers need; other streams keep their own.

    In every micro-batch each partition of the state starts a Python worker and opens and saves a store, which
    takes longer than its rows. So a new stream gets no more partitions than run at the same time; a resumed
    one keeps those of its checkpoint.
    """
    partitions = "spark.sql.shuffle.partitions"
    settings = {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                partitions: str(min(int(spark.conf.get(partitions)), spark.sparkContext.defaultParallelism))}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_state(spark: SparkSession, checkpoint: str, variable: str) -> DataFrame:
    """The present values of a state variable of a stopped stream, with their grouping ``key``."""
    return spark.read.format("statestore").option("stateVarName", variable).load(checkpoint)


def read_output(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a stream's output folder as a batch table."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)
