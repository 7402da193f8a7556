"""Where jobs keep what they store, and how they store it safely.

Stored tables are never updated in place and never overwritten:

* A *snapshot* (a new products catalogue, a report) goes to a fresh folder
  ``<table>/run=<run id>``; the newest committed run is the current one, so a rerun
  replaces what readers see without deleting the earlier folder.
* A *batch* (one month of orders, one streaming micro-batch) goes to
  ``<table>/batch=<id>/attempt=<id>``; a batch with a committed attempt is skipped,
  so a job that restarts after a stop never appends it twice, and readers take only
  the first committed attempt of each batch.

A folder is committed once Spark's ``_SUCCESS`` marker is in it.

Jobs keep their output under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, jpath = _fs_and_path(spark, path)
    return fs.getContentSummary(jpath).getLength()


def is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh scratch folder is made and set as the
    checkpoint folder; on a cluster the setting is required, because a folder local to
    one machine is not visible to the executors."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    scratch = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, target: str | None = None) -> str:
    """``target`` if given, else a folder of its own for one run of ``job`` under the shared
    work folder."""
    return target.rstrip("/") if target else f"{shared_work_dir(spark)}/tillroll/{job}/{new_run_id()}"


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, run_id: str | None = None) -> str:
    """Store ``df`` as the newest snapshot of the table at ``table_dir``; returns its folder.

    With ``partition_by``, readers that filter on those columns' copies skip other folders."""
    folder = f"{table_dir.rstrip('/')}/run={run_id or new_run_id()}"
    _write_new(df, folder, partition_by)
    return folder


def _write_new(df: DataFrame, folder: str, partition_by: list[str] | None) -> None:
    """Write ``df`` to the new folder ``folder``. Its subfolders are named after copies
    (``by_<column>``) of the partition columns, since a folder name cannot tell an empty string
    from null; the columns themselves stay in the files."""
    copies = {f"by_{c}": F.col(c) for c in partition_by or []}
    if copies:
        df.withColumns(copies).write.mode("errorifexists").partitionBy(*copies).parquet(folder)
    else:
        df.write.mode("errorifexists").parquet(folder)


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed snapshot, or None."""
    runs = [c for c in list_children(spark, table_dir) if c.startswith("run=")]
    for name in reversed(runs):
        folder = f"{table_dir.rstrip('/')}/{name}"
        if is_committed(spark, folder):
            return folder
    return None


def read_snapshot(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    folder = current_snapshot(spark, table_dir)
    if folder is None:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def batch_folder(table_dir: str, batch_id: int | str) -> str:
    label = f"{batch_id:012d}" if isinstance(batch_id, int) else str(batch_id)
    return f"{table_dir.rstrip('/')}/batch={label}"


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed attempt folder of one batch, or None."""
    for name in list_children(spark, folder):
        attempt = f"{folder}/{name}"
        if name.startswith("attempt=") and is_committed(spark, attempt):
            return attempt
    return None


def append_batch(df: DataFrame, table_dir: str, batch_id: int | str, partition_by: list[str] | None = None) -> bool:
    """Append ``df`` as batch ``batch_id`` unless that batch is already committed.

    Each attempt writes to its own folder inside the batch folder and only the first
    committed attempt is ever read, so an attempt that died half-way (even during
    the final commit) is never read alongside its retry. Returns True when it wrote."""
    spark = df.sparkSession
    folder = batch_folder(table_dir, batch_id)
    if committed_attempt(spark, folder) is not None:
        return False
    _write_new(df, f"{folder}/attempt={new_run_id()}", partition_by)
    return True


def committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed attempt folders of all batches of a table, in batch order."""
    out = []
    for name in list_children(spark, table_dir):
        if name.startswith("batch="):
            attempt = committed_attempt(spark, f"{table_dir.rstrip('/')}/{name}")
            if attempt is not None:
                out.append(attempt)
    return out


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All committed batches of a table as one DataFrame (empty if there are none),
    with the declared columns only."""
    folders = committed_batches(spark, table_dir)
    names = [f.name for f in schema.fields]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*folders).select(*names)


def read_batch_before(spark: SparkSession, table_dir: str, batch_id: int, schema) -> DataFrame:
    """The last committed batch before ``batch_id``, for tables of which each batch holds the
    whole state (empty if there is none)."""
    end = os.path.basename(batch_folder(table_dir, batch_id))
    for name in sorted((n for n in list_children(spark, table_dir) if n.startswith("batch=") and n < end), reverse=True):
        attempt = committed_attempt(spark, f"{table_dir.rstrip('/')}/{name}")
        if attempt is not None:
            return spark.read.schema(schema).parquet(attempt)
    return spark.createDataFrame([], schema)
