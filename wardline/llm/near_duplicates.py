"""Near-duplicate documents by Order MinHash and banded alignment.

Each sketch keeps the two smallest of a text's runs of five words under its own hash, in the order of
the text; repeated runs count by occurrence. Texts that agree in two sketches of a band are aligned word
by word within a band of diagonals, and linked if the runs of five words that the alignment matches make
up 0.8 of all. Equal texts are one node, and linked nodes form one class.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.linking import linked
from wardline.llm.shared_segments import NO_ID, compressed, gram_hashes, keep_places, with_places
from wardline.llm.text_batches import measured, per_text, read_documents
from wardline.operators.storage import materialize

WORDS = 5
SIMILAR = 0.8
BANDS = 12
SKETCHES_PER_BAND = 2

_seeds = np.arange(1, BANDS * SKETCHES_PER_BAND + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_seeds = (_seeds ^ (_seeds >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)


def word_codes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def labelled_runs(codes: np.ndarray) -> np.ndarray:
    """Hashes of a text's runs of words; repeated runs differ by occurrence."""
    runs = gram_hashes(codes, WORDS)
    order = np.argsort(runs, kind="stable")
    same = np.append(False, runs[order][1:] == runs[order][:-1])
    if same.any():
        index = np.arange(len(runs))
        occurrence = index - np.maximum.accumulate(np.where(same, 0, index))
        runs[order] += occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return runs


def order_sketches(codes: np.ndarray) -> list[int]:
    """One hash per band; none for texts of fewer than ``WORDS`` + 1 words, which are similar only if equal."""
    if len(codes) <= WORDS:
        return []
    runs = labelled_runs(codes)
    runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    runs ^= runs >> np.uint64(29)
    picked = []
    for seed in _seeds:
        hashed = runs * seed
        first = int(hashed.argmin())
        hashed[first] = np.iinfo(np.uint64).max
        picked += sorted((first, int(hashed.argmin())))
    chosen = runs[picked].reshape(BANDS, -1)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), i) - (1 << 63) for i, row in enumerate(chosen)]


def matched_runs(a: np.ndarray, b: np.ndarray, most_edits: int) -> int:
    """Runs of ``WORDS`` words matched by an alignment with the fewest edits; 0 if it needs more than ``most_edits``.

    Only diagonals within the current number of edits are visited, and only the last edit's row is kept: for each
    diagonal, where its matches end in ``a`` and the runs matched on the way. Of a diagonal just the stretches
    that match are held, which are few unless the texts are alike there.
    """
    stretches: dict[int, tuple[array, array]] = {}

    def slide(k: int, x: int) -> int:
        if k not in stretches:
            low, high = max(0, k), min(len(a), len(b) + k)
            same = a[low:high] == b[low - k:high - k]
            edges = (np.flatnonzero(same[1:] != same[:-1]) + (low + 1)).tolist()
            if len(same) and same[0]:
                edges.insert(0, low)
            if len(edges) % 2:
                edges.append(high)
            stretches[k] = array("i", edges[::2]), array("i", edges[1::2])
        starts, ends = stretches[k]
        i = bisect_right(starts, x) - 1
        return ends[i] if i >= 0 and x < ends[i] else x

    goal, last, none = len(a) - len(b), {}, (-2, 0)
    for d in range(most_edits + 1):
        row = {}
        for k in range(max(-d, -len(b)), min(d, len(a)) + 1):
            x, total = 0, 0
            if d:
                (same, n_same), (left, n_left), (right, n_right) = last.get(k, none), last.get(k - 1, none), last.get(k + 1, none)
                x = min(max(same + 1, left + 1, right), len(a), len(b) + k)
                total = n_same if same + 1 >= x else n_left if left + 1 >= x else n_right
            if x >= max(0, k):
                end = slide(k, x)
                row[k] = end, total + end - x - WORDS + 1 if end - x >= WORDS else total
        last = row
        if goal in row and row[goal][0] >= len(a):
            return row[goal][1]
    return 0


def common_runs(a: np.ndarray, b: np.ndarray) -> int:
    """Runs of ``WORDS`` words that both texts have, in any order; no alignment matches more."""
    (x, n_x), (y, n_y) = (np.unique(gram_hashes(t, WORDS), return_counts=True) for t in (a, b))
    _, in_x, in_y = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return int(np.minimum(n_x[in_x], n_y[in_y]).sum())


def compare(a: np.ndarray, b: np.ndarray) -> tuple[float, bool]:
    """Jaccard distance of both texts' runs of words, and whether the aligned runs make up ``SIMILAR`` of all."""
    n_runs, common = len(a) + len(b) - 2 * (WORDS - 1), common_runs(a, b)
    needed = SIMILAR / (1 + SIMILAR) * n_runs  # matched / (n_runs - matched) >= SIMILAR
    apart = 1 - common / (n_runs - common)
    return apart, common >= needed and matched_runs(a, b, int(n_runs - 2 * needed) + 1) >= needed


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = [bool(compare(*(np.frombuffer(x.as_py(), np.uint32).astype(np.uint64) for x in pair))[1])
                   for pair in zip(batch["words_a"], batch["words_b"], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(similar, pa.bool_())], ["a", "b", "similar"])


def _prepare_sketches() -> Callable[[bytes], tuple]:
    def sketch(text: bytes) -> tuple:
        codes = word_codes(text)
        return xxhash.xxh3_128_digest(codes.tobytes()), order_sketches(codes)
    return sketch


def _prepare_runs() -> Callable[[bytes], tuple]:
    return lambda words: (labelled_runs(np.frombuffer(words, np.uint32).astype(np.uint64)).view(np.int64),)


def _prepare_words() -> Callable[[bytes], tuple]:
    return lambda text: (word_codes(zstandard.decompress(text)).astype(np.uint32).tobytes(),)


def _classes(docs: DataFrame) -> DataFrame:
    """``id``, ``doc``, ``mark``, ``class_id``, ``n_links`` and ``kept`` for ``docs`` as ``with_places`` gives them."""
    sketched = materialize(
        docs.select("id", "doc", "mark", per_text(_prepare_sketches, "content binary, bands array<long>")(
            F.col("text")).alias("s")).select("id", "doc", "mark", "s.*")
        .withColumn("row", F.monotonically_increasing_id()))
    # One node per different text, named by its first row; bands are equal within a text.
    texts = sketched.groupBy("content").agg(F.min("row").alias("node"), F.min("doc").alias("least"),
                                            F.min_by("row", "doc").alias("stays"))
    texts = materialize(texts)
    nodes = sketched.join(texts.select(F.col("node").alias("row")), "row", "left_semi")
    members = nodes.select(F.col("row").alias("node"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    candidates = members.join(shared, "bucket", "left_semi").select(F.col("node").alias("row")).distinct()
    wanted = nodes.join(candidates, "row", "left_semi").select("doc", "mark", "row")
    words = materialize(
        compressed(docs).join(wanted, ["doc", "mark"]).dropDuplicates(["doc", "mark"])
        .select("row", per_text(_prepare_words, "words binary")(F.col("text"))["words"].alias("words")))

    def verify(pairs: DataFrame) -> DataFrame:
        a, b = (words.select(F.col("row").alias(n), F.col("words").alias(f"words_{n}")) for n in "ab")
        return pairs.join(a, "a").join(b, "b").select("a", "b", "words_a", "words_b").mapInArrow(
            _verify, "a long, b long, similar boolean")

    def features(some: DataFrame) -> DataFrame:
        return measured(words.join(some.withColumnRenamed("node", "row"), "row", "left_semi").withColumnRenamed("row", "node"),
                        "node", "words", per_text(_prepare_runs, "features array<long>"))

    links, groups = linked(members, verify, features, SIMILAR)
    degrees = (links.select(F.col("a").alias("node")).unionAll(links.select(F.col("b").alias("node")))
               .groupBy("node").agg(F.count("*").alias("n_links")))
    texts = (texts.join(groups, "node", "left").join(degrees, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    classes = texts.groupBy("component").agg(F.min("least").alias("class_id"), F.min_by("stays", "least").alias("one"))
    found = texts.join(classes, "component").select("content", "class_id", "one", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return sketched.drop("bands").join(found, "content").select(
        "id", "doc", "mark", F.expr(f"nullif(class_id, {NO_ID})").alias("class_id"), "n_links",
        (F.col("row") == F.col("one")).alias("kept"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``class_id``, ``n_links`` and ``kept``.

    ``class_id`` is the smallest key of the class, ``n_links`` the number of different texts that were
    compared with the row's text and found similar; one row of each class is kept. White space doesn't
    tell texts apart; null counts as empty, and all texts without words are equal. A null key counts as
    the largest. Other columns are ignored.
    """
    return _classes(with_places(docs, key, text)).select(F.col("id").alias(key), "class_id", "n_links", "kept")


def keep_one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, that ``near_duplicate_classes`` keeps."""
    return keep_places(docs, _classes(with_places(docs, key, text)).filter("kept"), key, text)


def near_duplicate_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_documents(spark, root))
