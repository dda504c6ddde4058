"""Near-duplicate vectors: tiles compared along principal components, most telling dimensions first.

Unit vectors are turned onto the principal components of the whole table, so most of a product lies in
its leading dimensions. Within each label they are dealt into tiles of neighbours along these dimensions. Two
tiles meet only if the boxes around them come near enough. There, products are added up a few dimensions at a
time; the norms of what is left bound the rest, and a pair is given up as soon as it can't reach the
threshold. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from wardline.llm.text_batches import written
from wardline.operators.links import components

SIMILAR = 0.93
#: Vectors in a tile; a power of two.
TILE = 8192
#: Vectors of two tiles whose products are held at once.
BLOCK = 512
#: Dimensions that are added up before products are bounded, each time.
STEPS = (4, 12, 32)
#: Leading dimensions that decide a vector's tile, and the width of the cells along them.
CELLS, WIDTH = 3, 0.2
ROUNDING = 1e-9


def _unit(vectors: pa.Array) -> pa.Array:
    """Vectors at length 1, in double precision; null where they are null, zero or not wholly finite."""
    found, lengths = [], []
    for vector in vectors:
        values = np.array(vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else [], float)
        largest = np.abs(values).max(initial=0)
        if 0 < largest < np.inf:  # neither true if a component is null or NaN
            values = values / largest
            found.append(values / np.sqrt(values @ values))
            lengths.append(len(values))
        else:
            lengths.append(None)
    ends = np.cumsum([0, *[n or 0 for n in lengths]]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found or [np.empty(0)])),
                                    mask=pa.array([n is None for n in lengths], pa.bool_()))


_unit.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
# Marked as nondeterministic so that Spark computes it once for filter and result.
unit = F.arrow_udf(_unit, ArrayType(DoubleType())).asNondeterministic()


def on_principal_components(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``vector`` turned so that its leading dimensions hold most of the table's variance.

    Shorter vectors are filled up with zeros. A rotation changes no product, so results don't depend on it.
    """
    width, n = nodes.agg(F.max(F.size("vector")), F.count("*")).first()
    if n < 2:
        return nodes
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    dense = nodes.withColumn("vector", array_to_vector(filled))
    turned = PCA(k=width, inputCol="vector", outputCol="turned").fit(dense).transform(dense)
    return turned.withColumn("vector", vector_to_array("turned")).drop("turned")


class Groups:
    """Union-find over numbered nodes, many links at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            np.minimum.at(self.root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def linked_pairs(a: np.ndarray, b: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose product is at least ``similar``."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    product, start = np.zeros((len(a), len(b))), 0
    for end in (*[s for s in STEPS if s < a.shape[1]], a.shape[1]):
        product += a[rows, start:end] @ b[columns, start:end].T
        if end == a.shape[1]:
            break
        rest = np.linalg.norm(a[rows, end:], axis=1)[:, None] * np.linalg.norm(b[columns, end:], axis=1)
        possible = product + rest >= similar - ROUNDING
        by_row, by_column = possible.any(axis=1), possible.any(axis=0)
        rows, columns, start = rows[by_row], columns[by_column], end
        if not len(rows):
            return rows, columns
        product = product[by_row][:, by_column]
    i, j = np.nonzero(product >= similar)
    return rows[i], columns[j]


def _compare_tiles(similar: float) -> Callable[[pa.Table], pa.Table]:
    """Links within two tiles: for each linked node, how many vectors it links to and a node of its group."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, second = (table[c].to_numpy() for c in ("node", "copies", "second"))
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        order = np.lexsort((vectors[:, 0], second))
        node, copies, second, vectors = node[order], copies[order], second[order], vectors[order]
        split = int(np.searchsorted(second, True)) % len(node)
        groups, links = Groups(len(node)), np.zeros(len(node), np.int64)
        for i in range(0, split or len(node), BLOCK):
            for j in range(split or i, len(node), BLOCK):
                a, b = linked_pairs(vectors[i:min(i + BLOCK, split or len(node))], vectors[j:j + BLOCK], similar)
                a, b = a + i, b + j
                if i == j:
                    a, b = a[a < b], b[a < b]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                groups.join(a, b)
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "leader": node[groups.root[some]]})
    return compare


def tile_links(nodes: DataFrame, similar: float) -> DataFrame:
    """``node``, ``links`` and ``leader`` of nodes with links, once for each pair of tiles that has some."""
    dims = len(nodes.select("vector").first()[0])
    cells = [F.floor(F.col("vector")[i] / WIDTH).alias(f"cell{i}") for i in range(min(CELLS, dims))]
    order = ["kind", "size", *[f"cell{i}" for i in range(len(cells))], "node"]
    n_parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled = written(nodes.select("*", *cells).repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                    .withColumn("tile", F.shiftright(F.monotonically_increasing_id(), TILE.bit_length() - 1))
                    .select("kind", "size", "tile", "node", "copies", "vector"))
    leading = range(min(STEPS[1], dims))
    boxes = tiled.groupBy("kind", "size", "tile").agg(
        F.array(*[F.min(F.col("vector")[i]) for i in leading]).alias("low"),
        F.array(*[F.max(F.col("vector")[i]) for i in leading]).alias("high"))
    a, b = (boxes.select("kind", "size", *[F.col(c).alias(f"{c}_{n}") for c in ("tile", "low", "high")]) for n in "ab")
    gap = F.aggregate(F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y),
                                 F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0))),
                      F.lit(0.0), lambda total, x: total + x * x)
    # Unit vectors with product p lie sqrt(2 - 2p) apart.
    near = (a.join(b, ["kind", "size"]).filter("tile_a <= tile_b").filter(gap <= 2 - 2 * similar + ROUNDING)
            .select("kind", "size", F.explode(F.array_distinct(F.array(
                F.struct(F.col("tile_a").alias("tile"), F.lit(False).alias("second")),
                F.struct(F.col("tile_b").alias("tile"), (F.col("tile_a") < F.col("tile_b")).alias("second"))))).alias("one"),
                "tile_a", "tile_b")
            .select("kind", "size", "one.*", "tile_a", "tile_b"))
    return (tiled.join(near, ["kind", "size", "tile"]).groupBy("kind", "size", "tile_a", "tile_b")
            .applyInArrow(_compare_tiles(similar), "node long, links long, leader long"))


def similar_vectors(vectors: DataFrame, similar: float = SIMILAR, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same label and dimensions and their cosine is ``similar`` or more.
    ``n_links`` counts a row's links, ``component_id`` is the smallest key that links lead to, and rows
    with that key are kept. Rows without a label or with a vector that is null, zero or not wholly finite have no
    links. Equal rows are linked to each other. A null key counts as the largest. Other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("kind"), F.col(vector).alias("raw"))
    # Two 64-bit hashes tell different vectors apart.
    rows = rows.withColumns({"one": F.xxhash64("raw"), "two": F.xxhash64(F.lit(1), "raw"), "size": F.size("raw")})
    content = ["kind", "size", "one", "two"]
    usable = rows.withColumn("vector", unit(F.col("raw").cast("array<double>"))).filter(F.col("vector").isNotNull() & F.col("kind").isNotNull())
    nodes = written(usable.groupBy(*content).agg(F.count("*").alias("copies"), F.min("key").alias("least"),
                                                 F.first("vector").alias("vector"))
                    .withColumn("node", F.monotonically_increasing_id()))
    if nodes.isEmpty():
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = written(tile_links(on_principal_components(nodes.select("kind", "size", "node", "copies", "vector")), similar))
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    placed = (nodes.drop("vector").join(degrees, "node", "left").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    facts = placed.join(smallest, "component").select(
        *content, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.join(facts, content, "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def similar_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
