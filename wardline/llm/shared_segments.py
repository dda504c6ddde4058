"""Bring equal windows of different texts together without comparing texts pairwise.

Every window of a text has an anchor, its k-gram with the smallest hash. Neighbouring windows with the
same anchor form a segment, which is keyed by that k-gram. Equal windows have equal anchors, so all
occurrences of a window lie in segments of one key. Only keys that occur twice are followed up, and
equal segments of a key count as one text with a number of copies.

A passage that many texts have in different surroundings gives its keys many different segments. These
are cut once more by a second anchor, and equal parts merge. Where too many different parts still share
both anchors, their windows are counted by hash, so no task has to hold all of a passage's surroundings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.text_batches import free_name, per_text, written

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_POSITIONS = np.uint64((1 << 31) - 1)
#: Id that stands for a null document id; it counts as the largest.
NO_ID = (1 << 63) - 1
#: Different segments with the same anchors that are compared together, at most.
CROWD = 2_000
#: Symbols that one task indexes together, about.
SHARD = 400_000
#: Segments held as Python objects at once, about.
HELD = 20_000


@dataclass(frozen=True)
class Cutter:
    """How texts become symbols, and ``codes``, one 64-bit hash per symbol that is the same in every process."""

    symbols: Callable[[bytes], np.ndarray]
    codes: Callable[[np.ndarray], np.ndarray]
    window: int
    gram: int


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    if base not in _known_powers or len(_known_powers[base]) < n:
        steps = np.full(max(n, 1 << 17), base, np.uint64)
        steps[0] = 1
        _known_powers[base] = np.multiply.accumulate(steps)
    return _known_powers[base][:n]


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every run of ``gram`` symbols."""
    powers = _powers(_MULTIPLIER, gram)
    whole, done = np.zeros(len(codes) - gram + 1, np.uint64), 0
    part, size = codes, 1
    while done < gram:  # the runs of 1, 2, 4 ... symbols that add up to gram
        if gram & size:
            whole = whole + part[done:done + len(whole)] * powers[done]
            done += size
        if done < gram:
            part, size = part[:-size] + part[size:] * powers[size], 2 * size
    return whole ^ (whole >> np.uint64(32))


def segments(codes: np.ndarray, window: int, gram: int, without: int | None = None) -> tuple[np.ndarray, ...]:
    """Start, length, anchor's place and key of every segment; the key ``without`` isn't used as an anchor."""
    n_windows = len(codes) - window + 1
    if n_windows < 1:
        return *(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64)
    hashes = gram_hashes(codes, gram)
    order = hashes * np.uint64(0xD6E8FEB86659FD93)
    order = (order ^ (order >> np.uint64(29))) & ~_POSITIONS
    if without is not None:
        order[hashes == np.uint64(without)] = ~_POSITIONS
    order |= np.arange(len(order), dtype=np.uint64)
    width = window - gram + 1
    blocks = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(order)] = order
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = np.minimum(behind[:n_windows], ahead[width - 1:width - 1 + n_windows]) & _POSITIONS
    starts = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
    lengths = np.append(starts[1:], n_windows) - starts + window - 1
    places = anchors[starts].astype(np.int64)
    return starts, lengths, places - starts, hashes[places]


def fingerprints(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each run of symbols, from sums over the whole text."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_MULTIPLIER, len(codes)))])
    return ((sums[starts + lengths] - sums[starts]) * _powers(_INVERSE, len(codes))[starts]
            + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _cut(cutter: Cutter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                codes = cutter.codes(cutter.symbols(text.as_py()))
                starts, lengths, anchors, keys = segments(codes, cutter.window, cutter.gram)
                prints = fingerprints(codes, starts, lengths) if len(starts) else keys
                found.append((starts, lengths, anchors, keys, prints))
            if found:
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                starts, lengths, anchors, keys, prints = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(pa.array(rows)), batch["mark"].take(pa.array(rows)),
                     starts << 32 | lengths << 16 | anchors, keys.view(np.int64), prints.view(np.int64)],
                    ["doc", "mark", "span", "key", "print"])
    return run


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "symbols" else pa.int64())
         for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)


def _fetch(cutter: Cutter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The symbols of the wanted segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                symbols = cutter.symbols(zstandard.decompress(text.as_py()))
                for w in wanted.as_py():
                    part = symbols[w["start"]:w["start"] + w["length"]]
                    out.append((w["key"], w["print"], w["anchor"], w["copies"], w["first"], part.tobytes()))
                if len(out) >= HELD:
                    yield _batch(out, ["key", "print", "anchor", "copies", "first", "symbols"])
                    out = []
            if out:
                yield _batch(out, ["key", "print", "anchor", "copies", "first", "symbols"])
    return run


def _cut_again(cutter: Cutter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parts of segments by a second anchor; ``whole_key``, ``whole_print`` and ``base`` tell where they lie."""
    names = ["whole_key", "whole_print", "base", "key", "print", "anchor", "copies", "first", "symbols"]
    kind = cutter.symbols(b"").dtype

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                w = batch.slice(row, 1).to_pylist()[0]
                symbols = np.frombuffer(w["symbols"], kind)
                codes = cutter.codes(symbols)
                starts, lengths, anchors, keys = segments(codes, cutter.window, cutter.gram, w["key"] % (1 << 64))
                prints = fingerprints(codes, starts, lengths).view(np.int64)
                for start, length, anchor, key, mark in zip(
                        *(x.tolist() for x in (starts, lengths, anchors, keys.view(np.int64), prints)), strict=True):
                    out.append((w["key"], w["print"], start, key ^ w["key"], mark, anchor, w["copies"], w["first"],
                                symbols[start:start + length].tobytes()))
                if len(out) >= HELD:
                    yield _batch(out, names)
                    out = []
            if out:
                yield _batch(out, names)
    return run


def _hash_windows(cutter: Cutter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A hash of every window of the segments."""
    kind = cutter.symbols(b"").dtype

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for symbols in batch["symbols"]:
                codes = cutter.codes(np.frombuffer(symbols.as_py(), kind))
                starts = np.arange(len(codes) - cutter.window + 1)
                found.append((starts, fingerprints(codes, starts, np.full(len(starts), cutter.window))))
            if found:
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                starts, hashes = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(rows) for c in ("key", "print", "copies", "first")), starts, hashes.view(np.int64)],
                    ["key", "print", "copies", "first", "start", "window"])
    return run


def _place(key: str, text: str) -> tuple[Column, Column]:
    return (F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)),
            F.xxhash64(F.coalesce(F.col(text).cast("binary"), F.lit(b""))))


def keep_places(docs: DataFrame, kept: DataFrame, key: str, text: str) -> DataFrame:
    """One row of ``docs``, unchanged, for each ``doc`` and ``mark`` of ``kept``."""
    doc, mark = free_name(docs, "doc_"), free_name(docs, "mark_")
    names = {"doc": doc, "mark": mark}
    return (docs.withColumns(dict(zip((doc, mark), _place(key, text), strict=True)))
            .join(kept.select("doc", "mark").withColumnsRenamed(names), [doc, mark], "left_semi")
            .dropDuplicates([doc, mark]).drop(doc, mark))


def with_places(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``doc``, ``mark`` and ``text``: rows are told apart by id and text, so equal rows share a result."""
    doc, mark = _place(key, text)
    return docs.select(F.col(key).alias("id"), doc.alias("doc"), mark.alias("mark"),
                       F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))


def compressed(docs: DataFrame) -> DataFrame:
    """``docs`` with compressed texts, for joins that move whole texts; ``zstandard.decompress`` restores them."""
    packed = per_text(lambda: lambda text: (zstandard.compress(text, 1),), "text binary")
    return docs.withColumn("text", packed(F.col("text"))["text"])


def _compared(parts: DataFrame, length: int, index: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """``index`` applied to segments of ``length`` symbols in total, those of one key together."""
    return (parts.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(length // SHARD + 1))).groupBy("shard")
            .applyInPandas(index, "key long, print long, start long, stop long, first long"))


def _counted(parts: DataFrame, cutter: Cutter) -> DataFrame:
    """The spans that ``index`` would find in ``parts``, from the number of equal window hashes."""
    windows = parts.select("key", "print", "copies", "first", "symbols").mapInArrow(
        _hash_windows(cutter), "key long, print long, copies long, first long, start long, window long")
    repeated = written(windows.groupBy("key", "window").agg(F.sum("copies").alias("n"), F.min("first").alias("first"))
                       .filter("n > 1").drop("n"))
    found = windows.drop("copies", "first").join(repeated, ["key", "window"])
    in_order = Window.partitionBy("key", "print", "first").orderBy("start")
    return (found.withColumn("run", F.col("start") - F.row_number().over(in_order))
            .groupBy("key", "print", "first", "run").agg(F.min("start").alias("start"), F.max("start").alias("last"))
            .select("key", "print", "start", (F.col("last") + cutter.window).alias("stop"), "first"))


def _crowded_spans(crowded: DataFrame, cutter: Cutter, index: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Spans within the segments of keys that have more than ``CROWD`` different ones."""
    cut = written(crowded.select("key", "print", "copies", "first", "symbols").mapInArrow(
        _cut_again(cutter), "whole_key long, whole_print long, base long, key long, print long, anchor long, "
                            "copies long, first long, symbols binary"))
    parts = written(cut.groupBy("key", "print").agg(
        F.min("anchor").alias("anchor"), F.sum("copies").alias("copies"), F.min("first").alias("first"),
        F.first("symbols").alias("symbols")))
    busy = F.broadcast(parts.groupBy("key").count().filter(F.col("count") > CROWD).select("key"))
    width = cutter.symbols(b"").itemsize
    length = parts.agg(F.sum(F.length("symbols"))).first()[0] // width
    spans = (_compared(parts.join(busy, "key", "left_anti"), length, index)
             .unionByName(_counted(parts.join(busy, "key", "left_semi"), cutter)))
    return cut.select("whole_key", "whole_print", "base", "key", "print").join(spans, ["key", "print"]).select(
        F.col("whole_key").alias("key"), F.col("whole_print").alias("print"),
        (F.col("base") + F.col("start")).alias("start"), (F.col("base") + F.col("stop")).alias("stop"), "first")


def shared_spans(docs: DataFrame, cutter: Cutter, index: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Spans of symbols covered by windows that occur twice, for ``docs`` as ``with_places`` gives them.

    Returns ``doc``, ``mark``, ``start``, ``stop`` and ``first``, the smallest document with the windows.
    ``index`` gets segments that may share windows (``key``, ``print``, ``anchor``, ``copies``, ``first``,
    ``symbols``) and returns such spans within each segment (``key``, ``print``, ``start``, ``stop``, ``first``).
    """
    found = docs.select("doc", "mark", "text").mapInArrow(
        _cut(cutter), "doc long, mark long, span long, key long, print long")
    places = written(found.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1").drop("n"))
    distinct = places.groupBy("key", "print").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "mark", "span")).alias("at"))
    distinct = distinct.withColumn("rivals", F.count("*").over(Window.partitionBy("key")))
    distinct = written(distinct.select(
        "key", "print", "copies", "rivals", "at.doc", "at.mark",
        F.shiftright("at.span", 32).alias("start"), F.expr("shiftright(at.span, 16) & 65535").alias("length"),
        F.expr("at.span & 65535").alias("anchor")))
    # Copies of one single segment share all of their windows.
    alone = distinct.filter("rivals = 1").select(
        "key", "print", F.lit(0).cast("long").alias("start"), F.col("length").alias("stop"), F.col("doc").alias("first"))

    wanted = distinct.filter("rivals > 1").groupBy("doc", "mark").agg(F.collect_list(F.struct(
        "start", "length", "anchor", "key", "print", "copies", F.col("doc").alias("first"))).alias("wanted"))
    fetched = compressed(docs).join(wanted, ["doc", "mark"]).select("text", "wanted").mapInArrow(
        _fetch(cutter), "key long, print long, anchor long, copies long, first long, symbols binary")
    length = distinct.filter(f"rivals BETWEEN 2 AND {CROWD}").agg(F.sum("length")).first()[0] or 0
    crowds = distinct.filter(f"rivals > {CROWD}").select("key").distinct()
    if crowds.isEmpty():
        spans = alone.unionAll(_compared(fetched, length, index))
    else:
        fetched, crowds = written(fetched), F.broadcast(crowds)  # segments take less space than moving the texts twice
        spans = (alone.unionAll(_compared(fetched.join(crowds, "key", "left_anti"), length, index))
                 .unionAll(_crowded_spans(fetched.join(crowds, "key", "left_semi"), cutter, index)))
    spans = spans.withColumnsRenamed({"start": "from", "stop": "to"})
    return places.join(spans, ["key", "print"]).select(
        "doc", "mark", (F.shiftright("span", 32) + F.col("from")).alias("start"),
        (F.shiftright("span", 32) + F.col("to")).alias("stop"), "first")


def without_spans(docs: DataFrame, spans: DataFrame, rest: Callable[[bytes, np.ndarray, np.ndarray], tuple],
                  key: str, schema: str) -> DataFrame:
    """``key`` and the values of ``rest`` for each row of ``docs``, given its text and its spans' starts and stops."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, covered in zip(batch["text"], batch["covered"], strict=True):
                found = covered.values if covered.is_valid else pa.array([], batch["covered"].type.value_type)
                rows.append(rest(zstandard.decompress(text.as_py()), found.field("start").to_numpy(), found.field("stop").to_numpy()))
            if rows:
                names = [c.split()[0] for c in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, zip(*rows, strict=True))], [key, *names])

    covered = spans.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("covered"))
    joined = compressed(docs).join(covered, ["doc", "mark"], "left").select("id", "text", "covered")
    return joined.mapInArrow(run, f"{key} {docs.schema['id'].dataType.simpleString()}, {schema}")


def covered_symbols(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n`` symbols lie in one of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, stops, -1)
    return np.cumsum(edges[:-1]) > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]
