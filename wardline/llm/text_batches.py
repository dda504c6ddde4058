"""Helpers shared by the operations on texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardline.operators.storage import scratch_dir

#: The six characters that separate words, as bytes; all other characters belong to words.
SPACES = b" \t\n\v\f\r"
#: Texts held in Python at once.
SLICE = 1000


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` read back from Parquet in a new folder beside the session's checkpoints.

    Takes a third of a checkpoint's space for tables of many small rows. The folder stays, since
    results may be read at any later time; it can be removed when they are no longer needed.
    """
    path = scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variation of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def per_batch(prepare: Callable[[], Callable[[list[bytes]], list[tuple]]], schema: str) -> Callable[[Column], Column]:
    """A struct column computed from whole texts in UTF-8 (null counts as empty), many at a time.

    ``prepare`` runs once per task and returns the function from a list of texts to their structs'
    values, so tables and caches live at least as long as the task.
    """
    kind = StructType.fromDDL(schema)
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = prepare()
        for batch in batches:
            done = [pa.array([], arrow)]
            for start in range(0, len(batch), SLICE):
                rows = measure([x or b"" for x in batch[start:start + SLICE].to_pylist()])
                done.append(pa.StructArray.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), arrow, strict=True)], fields=list(arrow)))
            yield pa.concat_arrays(done)
        pa.default_memory_pool().release_unused()  # workers may wait for their next task while others need the memory

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Marked as nondeterministic so that Spark computes it once, however many fields are used.
    udf = F.arrow_udf(run, kind).asNondeterministic()
    return lambda text: udf(text.cast("binary"))


def per_text(prepare: Callable[[], Callable[[bytes], tuple]], schema: str) -> Callable[[Column], Column]:
    """``per_batch`` for a function of one text."""
    def prepare_batch() -> Callable[[list[bytes]], list[tuple]]:
        measure = prepare()
        return lambda texts: [measure(t) for t in texts]
    return per_batch(prepare_batch, schema)


def measured(df: DataFrame, keys: str | list[str], text: str, column: Callable[[Column], Column]) -> DataFrame:
    """``keys`` and the fields of a ``per_text`` column, one row per row of ``df``."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.select(*keys, column(F.col(text)).alias("measured")).select(*keys, "measured.*")
