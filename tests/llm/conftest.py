"""Made-up rows with odd cases, shared by the tests of the corpus operations."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "sur", "vel") for b in ("ra", "do", "nix", "pe", "tum", "zil", "os")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and very long texts, repeated rows and keys, near copies and shared passages."""
    base, passage = prose(1, 300), prose(2, 70)
    near = base.split()
    near[150] = "changed"
    return [
        (1, base), (2, " ".join(near)), (3, base.replace(" ", "  \n", 5)), (4, base), (4, base), (5, None), (6, ""),
        (None, prose(3, 80)), (None, None), (7, f"{prose(4, 90)} {passage} {prose(5, 40)}"), (7, prose(6, 60)),
        (8, f"{passage}\n{prose(7, 120)}\n{passage}"), (9, " \t\n"), (10, prose(8, 30_000)), (11, "ünï €😀 " * 80),
        (12, "short"), (13, f"{passage} {passage}"),
    ]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with columns whose names clash with those the operations use inside."""
    wide = [(k, t, i, "x", 0.5) for i, (k, t) in enumerate(rows)]
    return spark.createDataFrame(wide, "doc_id long, text string, row int, key string, measured double").repartition(3)
