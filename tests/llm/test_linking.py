"""Linked classes are those that comparing all pairs would give."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from wardline.llm import linking
from wardline.llm.linking import linked

SIMILAR = 0.8


def jaccard(a: set[int], b: set[int]) -> float:
    return len(a & b) / len(a | b)


def classes(sets: dict[int, set[int]]) -> dict[int, int]:
    smallest = {n: n for n in sets}
    links = [p for p in combinations(sets, 2) if jaccard(sets[p[0]], sets[p[1]]) >= SIMILAR]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(smallest[a], smallest[b])
            changed |= smallest[a] != smallest[b]
            smallest[a] = smallest[b] = least
    return smallest


def test_classes_of_one_crowded_bucket_equal_those_of_all_pairs(spark):
    """Variants of one set that are often too far from each other to link, beside sets that share just a part of it."""
    pick, common = random.Random(5), range(100)
    sets = {}
    for n in range(160):
        changed = pick.choice([4, 8, 11, 13, 60])
        sets[n] = set(pick.sample(common, 100 - changed)) | {1_000 * (n + 1) + i for i in range(changed)}
    expected = classes(sets)
    assert 5 < len(set(expected.values())) < 150
    owned = spark.createDataFrame([(n, sorted(s)) for n, s in sets.items()], "node long, features array<long>")
    members = owned.select(F.lit(7).cast("long").alias("bucket"), "node")
    compared = []

    def verify(pairs):
        compared.append(pairs.count())
        a, b = (owned.select(F.col("node").alias(n), F.col("features").alias(f"f_{n}")) for n in "ab")
        alike = F.size(F.array_intersect("f_a", "f_b")) / F.size(F.array_union("f_a", "f_b"))
        return pairs.join(a, "a").join(b, "b").select("a", "b", (1 - alike).alias("apart"), (alike >= SIMILAR).alias("similar"))

    links, groups = linked(members, verify, lambda some: owned.join(some, "node", "left_semi"), SIMILAR)
    found = {r.node: r.component for r in groups.collect()}
    assert {n: found.get(n, n) for n in sets} == expected
    assert all(jaccard(sets[r.a], sets[r.b]) >= SIMILAR for r in links.collect())
    assert sum(compared) < 160 * 159 / 4


def test_sets_that_are_far_apart_are_not_compared(spark):
    """Outlines tell most of them apart, and never two sets that are similar."""
    pick, sets = random.Random(6), {}
    for n in range(60):
        base = set(pick.sample(range(100_000), 200))
        sets |= {3 * n: base, 3 * n + 1: base - set(sorted(base)[:30]), 3 * n + 2: set(sorted(base)[:60]) | {-n * 1000 - i for i in range(1, 140)}}
    owned = spark.createDataFrame([(n, sorted(s)) for n, s in sets.items()], "node long, features array<long>")
    members = owned.select((F.col("node") % 4).alias("bucket"), "node").unionAll(
        owned.select((F.floor(F.col("node") / 3) + 10).alias("bucket"), "node"))
    compared = []

    def verify(pairs):
        compared.extend((r.a, r.b) for r in pairs.collect())
        return pairs.withColumn("similar", F.col("b") == F.col("a") + 1)

    links, _ = linked(members, verify, lambda some: owned.join(some, "node", "left_semi"), SIMILAR)
    similar = {(3 * n, 3 * n + 1) for n in range(60)}
    assert similar <= set(compared) and len(compared) < 70
    assert {(r.a, r.b) for r in links.collect()} >= similar


def test_pairs_of_many_near_copies_follow_their_number(spark, monkeypatch):
    """Each of 200 sets lacks one of 100 common features, so all of their 19,900 pairs are similar."""
    owned = spark.createDataFrame([(n, sorted(set(range(100)) - {n % 100}) + [1_000 + n]) for n in range(200)],
                                  "node long, features array<long>")
    members = owned.select(F.lit(7).cast("long").alias("bucket"), "node")
    paired = []

    def counted(df, write=linking.written):
        out = write(df)
        if out.columns == ["a", "b"]:
            paired.append(out.count())
        return out

    monkeypatch.setattr(linking, "written", counted)
    _, groups = linked(members, lambda pairs: pairs.withColumn("similar", F.lit(True)),
                       lambda some: owned.join(some, "node", "left_semi"), SIMILAR)
    assert {(r.node, r.component) for r in groups.collect()} == {(n, 0) for n in range(200)}
    assert sum(paired) < 200 * 15
