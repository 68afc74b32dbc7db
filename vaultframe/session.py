"""Session settings and the locations jobs write to.

Jobs write every output of a run under a fresh run folder and never touch a path
they did not create. The output root is, in order: an explicit argument, the
``spark.vaultframe.outputDir`` setting, or a ``vaultframe`` folder beside the
session's checkpoint directory. Lineage is cut with ``DataFrame.checkpoint`` into
the folder named by ``spark.checkpoint.dir``; on a local master without one, a
private folder is created for the process.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.vaultframe.outputDir"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vaultframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, ANSI arithmetic and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_SCRATCH: dict[str, str] = {}


def _local_scratch(kind: str) -> str:
    if kind not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[kind] = tempfile.mkdtemp(prefix=f"vaultframe-{kind}-")
    return _LOCAL_SCRATCH[kind]


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up on first use.

    The cluster's ``spark.checkpoint.dir`` wins. Only a local master without one
    gets a private folder; a cluster without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = _local_scratch("checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder under which jobs create their run folders."""
    if out_dir:
        return out_dir
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/vaultframe"
    if _is_local(spark):
        return _local_scratch("output")
    raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh, unique folder for one run of ``job``; nothing is ever reused."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark, out_dir).rstrip('/')}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def audit_path(spark: SparkSession, audit: str, run_dir: str, out_dir: str | None = None) -> str:
    """Where a run appends to an audit table: ``<root>/audit/<audit>/run=<run id>``.

    Each audit table is one Parquet table partitioned by run, so every run
    appends a partition and ``spark.read.parquet(<root>/audit/<audit>)`` reads
    the whole history with a ``run`` column.
    """
    run_id = run_dir.rstrip("/").rsplit("/", 1)[-1]
    return f"{output_root(spark, out_dir).rstrip('/')}/audit/{audit}/run={run_id}"


def finish_audit(spark: SparkSession, audit: str, run_dir: str, out_dir: str | None = None) -> None:
    """Note that a run has written all of its rows to an audit table."""
    path = audit_path(spark, audit, run_dir, out_dir).replace(f"/audit/{audit}/", f"/audit/{audit}_finished/")
    spark.range(1).coalesce(1).selectExpr("true as finished").write.parquet(path)


def read_audit(spark: SparkSession, audit: str, out_dir: str | None = None) -> DataFrame:
    """The rows of an audit table with their ``run``, without those of unfinished runs."""
    folder = f"{output_root(spark, out_dir).rstrip('/')}/audit"
    finished = spark.read.parquet(f"{folder}/{audit}_finished").select("run")
    return spark.read.parquet(f"{folder}/{audit}").join(F.broadcast(finished), "run", "left_semi")  # a row for each run


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    Reading back cuts the lineage: later steps scan the written files instead of
    recomputing the plan, and a lost executor costs a file read, not a replay.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write an empty ``_COMPLETE`` marker once every output of a run is written."""
    spark.createDataFrame([], "done boolean").coalesce(1).write.mode("overwrite").parquet(
        folder.rstrip("/") + "/_COMPLETE")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``vaultframe`` importable by Python workers of this context.

    Jobs that fold rows with ``mapInPandas`` run library functions inside Python
    workers. Where the package is installed on every executor this is a no-op in
    effect; otherwise the package is zipped once per process and distributed
    with ``SparkContext.addPyFile``.
    """
    import zipfile

    import vaultframe

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(vaultframe.__file__))
    target = os.path.join(_local_scratch("pyfiles"), "vaultframe.zip")
    if not os.path.exists(target):
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions from a few driver threads; returns their results.

    Spark schedules jobs submitted from different threads side by side, so many
    small per-table jobs fill the cluster instead of queueing one by one. The
    first failure is raised once all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}
