"""De-duplication against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from wardline.llm import (exact_duplicates, near_duplicates, repeated_bytes, repeated_passages,
                          shared_segments)

from .conftest import prose

LAST = (1 << 63) - 1


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_bytes_match_brute_force(docs, rows):
    texts = [(k, (t or "").encode()) for k, t in rows]
    counts = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for k, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if counts[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        want[k, len(t), len(t) - len(kept), len(re.findall(b"\1+", gone)), sha(kept)] += 1
    assert Counter(map(tuple, repeated_bytes.repeated_byte_counts(docs).collect())) == want


def test_earlier_passages_match_brute_force(docs, rows):
    texts = [(k, (t or "").encode().split()) for k, t in rows]
    first: dict[tuple, int] = {}
    for k, w in texts:
        for i in range(len(w) - 12):
            window = tuple(w[i:i + 13])
            first[window] = min(first.get(window, LAST), LAST if k is None else k)
    want = Counter()
    for k, w in texts:
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < (LAST if k is None else k)
                for j in range(i, i + 13)}
        want[k, len(w), len(gone), sha(b" ".join(x for i, x in enumerate(w) if i not in gone))] += 1
    assert Counter(map(tuple, repeated_passages.earlier_passage_counts(docs).collect())) == want


def test_a_passage_in_many_surroundings_never_meets_in_one_group(spark, monkeypatch):
    most = 5

    def bounded(index):
        def run(group):
            assert group["key"].value_counts().max() <= most
            return index(group)
        return run

    monkeypatch.setattr(shared_segments, "CROWD", most)
    monkeypatch.setattr(repeated_bytes, "repeated_in_segments", bounded(repeated_bytes.repeated_in_segments))
    monkeypatch.setattr(repeated_passages, "passages_in_segments", bounded(repeated_passages.passages_in_segments))
    passage = prose(2, 70)
    rows = [(i, f"{prose(100 + i, 40)} {prose(i % 7, 9)} {passage} {prose(50 + i % 9, 6)} {prose(200 + i, 40)}")
            for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    test_repeated_bytes_match_brute_force(docs, rows)
    test_earlier_passages_match_brute_force(docs, rows)


def test_copies_match_brute_force(docs, rows):
    groups: dict[str, list] = {}
    for k, t in rows:
        groups.setdefault(sha(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()), []).append(k)
    got = exact_duplicates.group_copies(docs).collect()
    assert Counter((r.text_sha256, r.doc_id) for r in got) == Counter((h, k) for h, g in groups.items() for k in g)
    for r in got:
        keys = groups[r.text_sha256]
        assert r.group_size == len(keys)
        assert r.keep_id == min((k for k in keys if k is not None), default=None)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_duplicates.keep_first_copies(docs).count() == len(groups)


def test_different_chunks_need_different_identifiers(spark, monkeypatch):
    import pytest
    from pyspark.sql import functions as F

    monkeypatch.setattr(exact_duplicates, "chunk_identifier", lambda c: F.unhex(F.hex(F.length(c))))
    with pytest.raises(ValueError, match="share the identifier"):
        exact_duplicates.verify_identifiers(spark.createDataFrame([("one",), ("two",)], "chunk string"))


def test_near_copies_form_one_class(docs):
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id for r in got if r.class_id == 1} == {1, 2, 3, 4}
    assert sum(r.kept for r in got if r.class_id == 1) == 1
    assert all(r.n_links == 0 for r in got if r.class_id not in (1,))
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got)


def test_alignment_finds_the_runs_between_edits():
    import numpy as np

    a = np.arange(100, dtype=np.uint64)
    assert near_duplicates.matched_runs(a, a, 0) == 96
    assert near_duplicates.matched_runs(a, np.delete(a, 50), 5) == 96 - 5 + 0
    b = a.copy()
    b[[20, 70]] = 999
    assert near_duplicates.matched_runs(a, b, 5) == 96 - 10
    assert near_duplicates.matched_runs(a, b, 1) == 0


def test_links_survive_a_common_passage(spark):
    """Many texts share half of their words; only the pairs among them that are really alike are linked."""
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = []
    for n in range(80):
        own = [f"own{n // 2}x{i}" for i in range(40)]
        own[20] = f"edit{n}"
        rows.append((n, f"{passage} {' '.join(own)}"))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {n: n // 2 * 2 for n in range(80)}


def test_long_texts_are_aligned_in_little_memory():
    import tracemalloc

    import numpy as np

    words = np.random.default_rng(1).integers(0, 3000, 4000).astype(np.uint64)
    swapped = np.concatenate([words[2000:], words[:2000]])
    changed = np.where(np.arange(4000) % 100 == 7, words + np.uint64(9999), words)
    tracemalloc.start()
    apart, similar = near_duplicates.compare(words, swapped)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert apart < 0.01 and not similar and most < 20_000_000
    # 40 changed words, each in five runs of words
    assert near_duplicates.matched_runs(words, changed, 40) == 3996 - 5 * 40
    assert near_duplicates.matched_runs(words, changed, 39) == 0 and near_duplicates.compare(words, changed)[1]


def test_fetched_segments_are_handed_on_in_small_batches(monkeypatch):
    import pyarrow as pa
    import zstandard

    monkeypatch.setattr(shared_segments, "HELD", 10)
    text = bytes(range(256))
    wanted = [{"start": i, "length": 200, "anchor": 0, "key": i, "print": i, "copies": 2, "first": 1} for i in range(4)]
    batch = pa.RecordBatch.from_pydict({"text": [zstandard.compress(text)] * 30, "wanted": [wanted] * 30})
    got = list(shared_segments._fetch(repeated_bytes.CUTTER)(iter([batch])))
    assert max(b.num_rows for b in got) < 10 + len(wanted)
    assert [s for b in got for s in b["symbols"].to_pylist()] == [text[i:i + 200] for i in range(4)] * 30


def test_texts_are_moved_once_to_fetch_their_segments(spark, monkeypatch):
    """Also where a passage has so many surroundings that its segments are treated apart."""
    moved = []
    monkeypatch.setattr(shared_segments, "CROWD", 5)
    monkeypatch.setattr(shared_segments, "compressed", lambda docs, pack=shared_segments.compressed: moved.append(1) or pack(docs))
    passage = prose(2, 70)
    docs = spark.createDataFrame([(i, f"{prose(100 + i, 40)} {passage} {prose(200 + i, 40)}") for i in range(12)],
                                 "doc_id long, text string")
    placed = shared_segments.with_places(docs, "doc_id", "text")
    spans = shared_segments.shared_spans(placed, repeated_bytes.CUTTER, repeated_bytes.repeated_in_segments)
    assert spans.select("doc").distinct().count() == 12 and len(moved) == 1
