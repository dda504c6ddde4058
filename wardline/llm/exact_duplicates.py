"""Exact de-duplication by recipes of content-defined chunks, in DataFrame functions only.

White space is normalised and each text is cut where its own content says so: after a sentence
end that follows certain letters. Equal chunks are brought together once, pre-aggregated on the
map side, which verifies that an identifier stands for one chunk text. From then on a document is
its recipe, the ordered list of its chunks' identifiers, and only recipes are compared and moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.shared_segments import keep_places, with_places
from wardline.llm.text_batches import read_documents
from wardline.operators.storage import materialize

#: A cut comes after the first such sentence end past 2,048 characters, or after 16,384.
CHUNK = r"(?s).{2048,16383}?[a-m][.!?] |.{1,16384}"
#: Tasks over which the copies of one text are spread when they learn which row stays.
SALTS = 16


def normalised(text: Column) -> Column:
    """The text (null: empty) with every run of white space turned into one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunk_identifier(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def verify_identifiers(chunks: DataFrame) -> None:
    """Raise if two different texts in column ``chunk`` share an identifier."""
    distinct = chunks.select("chunk").distinct().select(chunk_identifier(F.col("chunk")).alias("identifier"))
    clash = distinct.groupBy("identifier").count().filter("count > 1").limit(1).collect()
    if clash:
        raise ValueError(f"different chunks share the identifier {bytes(clash[0][0]).hex()}")


def _grouped(docs: DataFrame, key: str, text: str) -> DataFrame:
    clean = with_places(docs, key, text).withColumn("t", normalised(F.col("text").cast("string")))
    chunks = F.regexp_extract_all("t", F.lit(CHUNK), F.lit(0))
    verify_identifiers(clean.select(F.explode(chunks).alias("chunk")))
    recipes = materialize(clean.select(
        "id", "doc", "mark", F.monotonically_increasing_id().alias("row"), F.sha2("t", 256).alias("text_sha256"),
        F.transform(chunks, chunk_identifier).alias("recipe")))
    groups = recipes.groupBy("recipe").agg(
        F.count("*").alias("n"), F.min("id").alias("keep"), F.min_by("row", "doc").alias("stays"))
    spread = groups.filter("n > 1").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = recipes.withColumn("salt", (F.col("row") % SALTS).cast("int"))
    return rows.join(spread, ["recipe", "salt"], "left").select(
        "id", "doc", "mark", F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("stays") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are after normalising white space; null counts as empty. Of equal
    texts exactly one row stays, one with the smallest key; among repeated keys it is any one of
    them, and a null key stays only if its group has no other. Other columns are ignored.
    """
    return _grouped(docs, key, text).select(F.col("id").alias(key), "keep_id", "group_size", "kept", "text_sha256")


def keep_first_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, that stay according to ``group_copies``."""
    return keep_places(docs, _grouped(docs, key, text).filter("kept"), key, text)


def group_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return group_copies(read_documents(spark, root))
