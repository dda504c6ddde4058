"""Turn shared buckets into verified links and connected components, without enumerating pairs.

Two nodes' outlines show how many features their sets differ in at least, which rules out most pairs before
they are compared. The nodes of a bucket first meet one leader and a few others in a random cell; nodes that
these connect need no further comparison. Where a bucket still holds several components, nodes of different
ones meet in new cells. Cells are small at first, when most nodes still find a link in them, and grow
with every round, until the few nodes left without a link have met their whole bucket. Large buckets would
still have too many pairs to look at, so their nodes are first dealt to smaller buckets by their rarest features:
two sets as similar as a link asks for have one of these in common, whereas nodes that only share a common
passage part ways. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.text_batches import SLICE, written
from wardline.operators.links import components

#: Nodes of a bucket that meet in one cell in the first round, and how many times more do in each later one.
CELL = 8
GROWTH = 4
#: Nodes in a bucket whose components are told apart by outlines alone, at most.
SMALL = 2_000
#: Columns of 64 bits in an outline.
OUTLINE = 16
_BITS = [f"bits{i}" for i in range(OUTLINE)]
OUTLINE_SCHEMA = ", ".join(["node long", "n_features long", *(f"{c} long" for c in _BITS)])


def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of each node's different ``features`` and, for every value of a short hash, whether an odd number has it.

    A bit that differs between two nodes takes a feature that only one of them has.
    """
    size = OUTLINE * 64
    for whole in batches:
        for start in range(0, whole.num_rows, SLICE):
            batch = whole.slice(start, SLICE)
            features = batch["features"]
            n = features.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            hashes = features.flatten().to_numpy(zero_copy_only=False).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            places = np.repeat(np.arange(len(n)) * size, n) + ((hashes >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            odd = (np.bincount(places, minlength=len(n) * size) & 1).astype(bool).reshape(-1, size)
            columns = np.packbits(odd, axis=1).view(np.int64).T
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(n), *(pa.array(np.ascontiguousarray(c)) for c in columns)],
                                             ["node", "n_features", *_BITS])


def narrowed(members: DataFrame, features: Callable[[DataFrame], DataFrame], similar: float) -> DataFrame:
    """``members`` in smaller buckets, in which nodes of a bucket with Jaccard similarity ``similar`` still meet.

    If two sets are that similar, then in any common order of features one of the first
    ``n - ceil(similar * n) + 1`` of each is in both. Taking the rarest first leaves few nodes together.
    Adds ``n`` and the number of features from the bucket's own on, ``ahead``.
    """
    owned = written(features(members.select("node").distinct()).select("node", F.explode("features").alias("feature")))
    frequent = owned.groupBy("feature").agg(F.count("*").alias("n")).filter("n > 1")
    rarest = (owned.join(frequent, "feature", "left")
              .groupBy("node").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "feature"))).alias("f"))
              .select("node", F.size("f").alias("n"), F.posexplode(
                  F.slice("f", F.lit(1), F.size("f") + 1 - F.ceil(F.size("f") * similar - 1e-6).cast("int"))).alias("at", "f"))
              .filter("f.n > 1").select("node", "n", (F.col("n") - F.col("at")).alias("ahead"), "f.feature"))
    dealt = written(members.join(rarest, "node").withColumn("bucket", F.xxhash64("bucket", "feature")).drop("feature"))
    return dealt.join(dealt.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket"), "bucket", "left_semi")


def linked(members: DataFrame, verify: Callable[[DataFrame], DataFrame], features: Callable[[DataFrame], DataFrame],
           similar: float, drawn: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Verified links (``a`` < ``b``) and the components of their nodes.

    ``members`` has a ``bucket`` and a ``node`` per row. ``features`` adds to distinct nodes the array of their
    different ``features``, and ``drawn`` has the ``outlines`` of all nodes, if they are at hand. ``verify`` adds to
    distinct pairs ``a``, ``b`` whether they are ``similar``, which is true only for a Jaccard similarity of at least
    ``similar`` of their features.
    """
    def may_link(a: str, b: str) -> Column:
        """False if more features differ than a link allows."""
        differ = reduce(add, [F.bit_count(F.col(f"{c}{a}").bitwiseXOR(F.col(f"{c}{b}"))) for c in _BITS])
        return differ <= (1 - similar) / (1 + similar) * (F.col(f"n_features{a}") + F.col(f"n_features{b}")) + 1e-6

    def in_reach(a: str, b: str) -> Column:
        """False if the bucket's feature can't be the first that both have, as too few are left from there on."""
        return F.least(f"ahead{a}", f"ahead{b}") >= similar / (1 + similar) * (F.col(f"n{a}") + F.col(f"n{b}")) - 1e-6

    def possible(pairs: DataFrame) -> DataFrame:
        """``pairs`` that may be linked by their outlines."""
        a, b = (drawn.withColumnsRenamed({c: f"{c}_{x}" for c in drawn.columns}).withColumnRenamed(f"node_{x}", x) for x in "ab")
        return pairs.join(a, "a").join(b, "b").filter(may_link("_a", "_b")).select("a", "b")

    def placed(shared: DataFrame, groups: DataFrame) -> DataFrame:
        return shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def still_open(nodes: DataFrame, done: int) -> DataFrame:
        """Nodes of buckets with several components and more than ``done`` nodes, with the largest component, ``main``."""
        buckets = (nodes.groupBy("bucket", "component").agg(F.count("*").alias("n"))
                   .groupBy("bucket").agg(F.sum("n").alias("size"), F.count("*").alias("parts"),
                                          F.max(F.struct("n", "component"))["component"].alias("main"))
                   .filter((F.col("parts") > 1) & (F.col("size") > done)))
        return written(nodes.join(buckets.select("bucket", "size", "main"), "bucket"))

    def in_cells(nodes: DataFrame, cell: int, everywhere: Column | None = None) -> DataFrame:
        """``nodes`` with a random ``cell`` of their bucket, of about ``cell`` nodes each; those ``everywhere`` are in all cells."""
        halvings = F.greatest(F.lit(0), F.ceil(F.log2(F.col("size") / cell))).cast("int")
        last = F.pow(F.lit(2), halvings).cast("long") - 1
        # Nodes that share a cell of one bucket also do so in others as large, so that few different pairs arise.
        own = F.xxhash64("node", F.lit(cell)).bitwiseAND(last)
        if everywhere is None:
            return nodes.withColumn("cell", own)
        return nodes.withColumn("cell", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), last)).otherwise(F.array(own))))

    def met(rest: DataFrame, cell: int, measures: list[str], near: Callable[[str, str], Column]) -> DataFrame:
        """Pairs of different components that are ``near`` by their ``measures``, in cells; each has a node outside ``main``."""
        dealt = in_cells(rest, cell)
        a, b = (dealt.select("bucket", "cell", "main", F.col("node").alias(n), F.col("component").alias(f"of_{n}"),
                             *[F.col(c).alias(f"{c}_{n}") for c in measures]) for n in "ab")
        return (a.filter("of_a <> main").join(b.drop("main"), ["bucket", "cell"])
                .filter("of_a <> of_b AND (of_b = main OR a < b)").filter(near("_a", "_b"))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    def alike(shared: DataFrame) -> DataFrame:
        """Pairs that may be linked, of nodes in the smallest cells and of each bucket's leader with all others."""
        a, b = (in_cells(shared, CELL, F.col("node") == F.col("leader")).join(drawn, "node").select(
            "bucket", "cell", F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in outline]) for x in "ab")
        return a.join(b, ["bucket", "cell"]).filter("a < b").filter(may_link("_a", "_b")).select("a", "b").distinct()

    def apart(pairs: DataFrame) -> DataFrame:
        """``pairs`` of different components that haven't been compared."""
        a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
        return (pairs.join(tested, ["a", "b"], "left_anti").join(a, "a", "left").join(b, "b", "left")
                .filter("coalesce(of_a, a) <> coalesce(of_b, b)").select("a", "b"))

    def compare(new: DataFrame) -> None:
        nonlocal tested, links, groups
        if new.isEmpty():
            return
        found = written(verify(new)).filter("similar").select("a", "b")
        tested = tested.unionAll(new)
        if not found.isEmpty():
            links = links.unionAll(found)
            known = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
            groups = components(known.unionAll(found))

    outline = ["n_features", *_BITS]
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("leader")).filter("size > 1")
    shared = written(members.join(sizes, "bucket"))
    if drawn is None:
        drawn = features(shared.select("node").distinct()).select("node", "features").mapInArrow(outlines, OUTLINE_SCHEMA)
    drawn = written(drawn)
    small, large = shared.filter(F.col("size") <= SMALL), shared.filter(F.col("size") > SMALL)
    pairs = written(alike(small))
    n_pairs, n_nodes = pairs.count(), drawn.count()
    if n_pairs > n_nodes:  # each node's smallest partner and as many other pairs
        some = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b").unionAll(
            pairs.filter(F.pmod(F.xxhash64("a", "b"), F.lit(n_pairs)) < n_nodes)).distinct()
    else:
        some = pairs
    tested = written(some)
    links = written(verify(tested)).filter("similar").select("a", "b")
    groups = components(links)
    if n_pairs > n_nodes:
        compare(written(apart(pairs)))
    done, cell = CELL, CELL * GROWTH
    while not (rest := still_open(placed(small.select("bucket", "node"), groups), done)).isEmpty():
        compare(written(met(rest.join(drawn, "node"), cell, outline, may_link).join(tested, ["a", "b"], "left_anti")))
        done, cell = cell, cell * GROWTH
    if large.isEmpty():
        return links, groups
    compare(written(apart(possible(large.filter("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()))))
    large = still_open(placed(large.select("bucket", "node"), groups), SMALL).select("bucket", "node")
    if large.isEmpty():
        return links, groups
    shared = written(narrowed(large, features, similar))
    done, cell = 0, CELL
    while not (rest := still_open(placed(shared, groups), done)).isEmpty():
        compare(written(possible(met(rest, cell, ["n", "ahead"], in_reach).join(tested, ["a", "b"], "left_anti"))))
        done, cell = cell, cell * GROWTH
    return links, groups
