"""Reading the hospital tables.

A table lives at ``{root}/{name}.parquet`` (a file or a directory of parts) and
is always read with its declared schema. ``Tables`` is the handle every job
takes: it reads lazily, so only the columns and rows a plan uses reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.storage import completed_runs
from wardline.sources.schema import SCHEMAS

# Dimension tables are broadcast only while their row count stays below this bound;
# beyond it joins fall back to shuffled joins chosen by the planner.
BROADCAST_ROW_LIMIT = 500_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def create_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> None:
    """Create empty tables with their declared schemas under ``root`` (existing ones are kept)."""
    import os

    for name in names or list(SCHEMAS):
        path = table_path(root, name)
        if "://" in path or not os.path.exists(path):
            spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder, in the file system that Spark reads it from."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(location) and files.getFileStatus(location).isFile()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    """Read a table as a file stream: new part files that land in its folder are new rows.

    A table stored as one file ``{name}.parquet`` is picked up through a glob filter on
    its parent folder; a directory table is streamed as is.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if not is_file(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


class Tables:
    """Lazy access to the hospital tables under one root folder.

    ``t.admissions`` is the raw table; ``t.stays`` and ``t.treats`` are the
    admissions and treatments with exact repeated rows removed. Repeats of a row
    share its key, so they are removed by key: the result stays hash-partitioned
    on that key and the joins on it that follow need no second shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._counts: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def continued(self, out: str, run: str = "") -> Tables:
        """The tables as the runs that wrote under ``out`` left them.

        Each table is its latest snapshot with all rows that were appended to it since, by jobs or by streams. A
        ``run`` that has begun sees what it saw at first, so repeating it changes nothing; finish a stopped
        run before beginning the next.
        """
        runs = sorted(r for p in ("*/attempt-*", "*_appends/epoch=*/attempt-*")
                      for r in completed_runs(self.spark, f"{out.rstrip('/')}/{p}"))
        begun = min((start for start, _, by, _ in runs if run and by == run), default=None)
        frames: dict[str, DataFrame] = dict(self._frames)
        appends: dict[str, list[str]] = {}
        for start, name, _, folder in runs:
            table = name.removesuffix("_appends")
            if begun is not None and start >= begun:
                break
            if table not in SCHEMAS:
                continue
            if table == name:
                frames[name] = self.spark.read.parquet(folder).select(*SCHEMAS[name].fieldNames())
                appends[name] = []
            else:
                appends.setdefault(table, []).append(folder)
        for table, folders in appends.items():
            if folders:
                frames[table] = frames.get(table, self[table]).unionByName(
                    self.spark.read.parquet(*folders).select(*SCHEMAS[table].fieldNames()))
        return Tables(self.spark, self.root, frames)

    def rows(self, name: str) -> int:
        """Row count of a table (parquet footers only, no data scan)."""
        if name not in self._counts:
            self._counts[name] = self[name].count()
        return self._counts[name]

    def dim(self, name: str) -> DataFrame:
        """A dimension table, marked for broadcast when its checked size allows."""
        df = self[name]
        return F.broadcast(df) if self.rows(name) <= BROADCAST_ROW_LIMIT else df

    def has_few(self, name: str, column: str) -> bool:
        """Whether so few different values are in a column that figures per value can be broadcast (scans that column)."""
        key = f"{name}.{column}"
        if key not in self._counts:
            self._counts[key] = self[name].select(column).distinct().count()
        return self._counts[key] <= BROADCAST_ROW_LIMIT

    @cached_property
    def stays(self) -> DataFrame:
        return self["admissions"].dropDuplicates(["admission_id"])

    def stays_where(self, condition) -> DataFrame:
        """Stays matching ``condition``, filtered before repeats are removed.

        Repeats are exact copies, so filtering first gives the same rows; it lets the
        condition reach the Parquet scan and shrinks the de-duplicating shuffle.
        """
        return self["admissions"].filter(condition).dropDuplicates(["admission_id"])

    @cached_property
    def treats(self) -> DataFrame:
        return self["treatments"].dropDuplicates(["treatment_id"])

    @cached_property
    def feed(self) -> DataFrame:
        return self["status_feed"].dropDuplicates(["event_id"])
