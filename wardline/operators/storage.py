"""Where jobs keep intermediate and written data.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``; written tables go under a folder the caller passes.
A local session with no such setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="wardline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's written tables, next to the session's checkpoints."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/wardline-{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reads."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def committed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Attempt folders matching ``pattern`` (``.../attempt-*``) whose write completed, oldest first.

    Candidates come from listing the visible data files (paths only); each candidate
    is then confirmed by its ``_SUCCESS`` marker, so a write stopped half-way never counts.
    """
    from pyspark.errors import AnalysisException
    from pyspark.sql import functions as F

    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern).select("path")
        folders = [r[0] for r in files.select(
            F.regexp_extract("path", r"^(.*/attempt-[^/]+)/", 1).alias("f")).distinct().collect()]
    except AnalysisException:
        return []
    return sorted(f for f in folders if f and path_exists(spark, f"{f}/_SUCCESS"))


def new_attempt(path: str, run: str = "") -> str:
    """A new, never-used folder for one attempt of ``run`` at writing the table at ``path`` (time-sortable)."""
    import time

    name = f"{run}-" if run else ""
    return f"{path.rstrip('/')}/attempt-{int(time.time() * 1000):013d}-{name}{uuid.uuid4().hex[:8]}"


def completed_runs(spark: SparkSession, pattern: str) -> list[tuple[str, str, str, str]]:
    """Start, table, run and folder of the first completed attempt of every run at every table, oldest first.

    Each epoch of a stream (``{table}/epoch=N/attempt-*``) is a run of its own.
    """
    first: dict[tuple[str, str], tuple[str, str, str, str]] = {}
    for folder in committed_attempts(spark, pattern):
        path, attempt = folder.rsplit("/", 1)
        _, start, *run = attempt.split("-")
        path, table = path.rsplit("/", 1)
        key = (path.rsplit("/", 1)[1], table) if table.startswith("epoch=") else (table, "-".join(run[:-1]))
        first[key] = min(first.get(key, (start, *key, folder)), (start, *key, folder))
    return sorted(first.values())


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None, run: str = "") -> str:
    """Write ``df`` as the table at ``path`` unless ``run`` has already completed it.

    ``run`` names the job and batch that writes, so jobs that share a folder never take each
    other's tables for their own. Every attempt writes into a new folder of its own and nothing is ever overwritten or
    removed: an attempt stopped half-way stays where it is and readers ignore it. Returns
    the folder holding the table.
    """
    done = [folder for _, _, by, folder in completed_runs(df.sparkSession, f"{path.rstrip('/')}/attempt-*") if by == run]
    if done:
        return done[0]
    target = new_attempt(path, run)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """The table written at ``path`` by the latest run of ``write_once`` (the run's first completed attempt)."""
    done = completed_runs(spark, f"{path.rstrip('/')}/attempt-*")
    if not done:
        raise FileNotFoundError(f"no completed write at {path}")
    return spark.read.parquet(done[-1][-1])


def read_run(spark: SparkSession, path: str, run: str) -> DataFrame:
    """The table that ``run`` wrote at ``path``, whatever other runs wrote there since."""
    done = [folder for _, _, by, folder in completed_runs(spark, f"{path.rstrip('/')}/attempt-*")
            if by == run or by.startswith(f"{run}.")]
    if not done:
        raise FileNotFoundError(f"no completed write of {run} at {path}")
    return spark.read.parquet(done[0])


def named_run(spark: SparkSession, out: str, job: str, run: str | None, batch: DataFrame) -> str:
    """The name of a job's run over ``batch``: ``run``, or the job's name, and a fingerprint of the rows.

    The same batch gives the same name, so it is written once however often the job is repeated, and another
    batch is never taken for it. A ``run`` that has been completed with other rows is refused.
    """
    from pyspark.sql import functions as F

    rows, mark = batch.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))).first()
    name = f"{run or job}.{rows}.{int(mark or 0) % 2**64:016x}"
    if run and any(by.startswith(f"{run}.") and by != name
                   for _, _, by, _ in completed_runs(spark, f"{out.rstrip('/')}/*/attempt-*")):
        raise ValueError(f"run {run!r} was completed with other rows; give this batch a name of its own")
    return name


def read_epochs(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the epoch tables ``{path}/epoch=N`` (one completed attempt each), optionally
    only epochs before ``before``; None when there are none."""
    from pyspark.sql import functions as F

    done = committed_attempts(spark, f"{path.rstrip('/')}/epoch=*/attempt-*")
    first: dict[str, str] = {}
    for folder in done:
        first.setdefault(folder.rsplit("/", 1)[0], folder)
    chosen = [f for e, f in first.items() if before is None or int(e.rsplit("=", 1)[1]) < before]
    if not chosen:
        return None
    df = spark.read.parquet(*chosen)
    return df if before is None else df.filter(F.col("epoch") < before)
