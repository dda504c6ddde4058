"""Suffix-array de-duplication: remove every long string of bytes that occurs more than once.

Texts are cut into segments such that all occurrences of a string meet (``shared_segments``).
The suffixes of each set of segments are sorted column by column: every round inserts one more
symbol of every segment, from its end to its start, into the collection's Burrows-Wheeler transform
and updates the common prefixes of neighbouring suffixes. Each round reads the columns of the last
one from files in order and writes them anew. A symbol is a block of eight bytes, counted from the
segment's anchor; the bytes by which a window overlaps its blocks are compared afterwards.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.shared_segments import Cutter, covered_symbols, runs, shared_spans, with_places, without_spans
from wardline.llm.text_batches import read_documents

WINDOW = 200
GRAM = 32
#: Bytes in a symbol, and symbols that lie whole in every window.
BLOCK = 8
WHOLE = WINDOW // BLOCK - 1

_steps = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_steps = (_steps ^ (_steps >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
#: A 64-bit code for every byte value.
BYTE_CODES = _steps ^ (_steps >> np.uint64(27))

SCHEMA = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _codes(symbols: np.ndarray) -> np.ndarray:
    return BYTE_CODES[symbols]


class Columns:
    """Columns kept in files of a private folder; each round maps the last files and writes new ones."""

    def __init__(self, folder: str):
        self.folder, self.round, self.sizes = folder, 0, 0

    def write(self, **columns: np.ndarray) -> None:
        self.round += 1
        for name, values in columns.items():
            values.tofile(os.path.join(self.folder, f"{name}-{self.round % 2}"))

    def read(self, name: str, dtype: type) -> np.ndarray:
        return np.memmap(os.path.join(self.folder, f"{name}-{self.round % 2}"), dtype, "r")


def sorted_suffixes(texts: list[np.ndarray], columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Start of each suffix in the joined texts, in sorted order, and its common prefix with the one before.

    Each text ends in its own terminator; the last places, one per text, stand for empty suffixes.
    """
    n = len(texts)
    lengths = np.array([len(t) for t in texts])
    joined = np.concatenate(texts).astype(np.int32) + 1
    begins = np.cumsum(lengths) - lengths
    first = np.zeros(len(joined) + 1, bool)
    first[begins] = True
    before = np.where(first[:-1], 0, np.roll(joined, 1)).astype(np.int32)  # 0 before a text's start
    # "place" p is the suffix from joined[p]; an empty suffix has the place after all others, by text.
    empty = len(joined) + np.arange(n)
    columns.write(bwt=joined[begins + lengths - 1], common=np.zeros(n, np.int32), place=empty.astype(np.int32))
    new, next_place = np.ones(n, bool), np.concatenate([np.arange(-1, len(joined) - 1), begins + lengths - 1])
    while new.any():
        bwt, common, place = (columns.read(*c) for c in (("bwt", np.int32), ("common", np.int32), ("place", np.int32)))
        order = np.argsort(bwt, kind="stable")
        order = order[np.count_nonzero(bwt == 0):]
        inserted = np.flatnonzero(new[order])
        source = order[inserted]
        places = next_place[place[source]]
        # Common prefixes change where a suffix is inserted and right after it.
        touched = np.union1d(inserted, inserted + 1)
        touched = touched[(touched > 0) & (touched < len(order))]
        low, high = order[touched - 1], order[touched]
        same = bwt[low] == bwt[high]
        prefixes = np.zeros(len(touched), np.int32)
        if same.any():
            by_row = np.argsort(low[same], kind="stable")
            spans = np.column_stack([low[same][by_row] + 1, high[same][by_row] + 1]).ravel()
            shortest = np.minimum.reduceat(np.append(common, np.int32(0)), spans)[::2]
            prefixes[np.flatnonzero(same)[by_row]] = shortest + 1
        total = n + len(order)
        old = np.ones(total, bool)
        old[n + inserted] = False
        merged = {}
        for name, values, added in (("bwt", bwt, before[places]), ("common", common, 0), ("place", place, places)):
            merged[name] = np.empty(total, values.dtype)
            merged[name][old] = values
            merged[name][~old] = added
        merged["common"][n + touched] = prefixes
        columns.write(**merged)
        new = ~old & (merged["bwt"] > 0)
    return np.array(columns.read("place", np.int32)), np.array(columns.read("common", np.int32))


def repeated_in_segments(group: pd.DataFrame) -> pd.DataFrame:
    """Spans of each segment covered by windows that occur twice in the group, copies included."""
    lengths = group["symbols"].str.len().to_numpy()
    raw = np.frombuffer(b"".join([*group["symbols"], bytes(BLOCK)]), np.uint8)
    eights = np.ndarray(len(raw) - BLOCK + 1, "<u8", raw, strides=(1,))  # the eight bytes from each place on
    begins, copies = np.cumsum(lengths) - lengths, group["copies"].to_numpy()
    phases = group["anchor"].to_numpy() % BLOCK
    sizes = (lengths - phases) // BLOCK
    block_begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(group)), sizes)
    blocks = (begins + phases)[text] + BLOCK * (np.arange(len(text)) - block_begins[text])
    symbols = np.unique(eights[blocks], return_inverse=True)[1]
    with tempfile.TemporaryDirectory() as folder:
        place, common = sorted_suffixes(np.split(symbols, block_begins[1:]), Columns(folder))
    # Blocks from which on WHOLE symbols are equal are of one class.
    classes = np.cumsum(common < WHOLE)
    real = place < len(symbols)
    class_of = np.zeros(len(symbols), np.int64)
    class_of[place[real]] = classes[real]
    often = np.bincount(class_of, copies[text]) > 1
    # Every window: its first whole block, and the bytes before and after its whole blocks.
    n_windows = lengths - WINDOW + 1
    text = np.repeat(np.arange(len(group)), n_windows)
    inside = np.arange(len(text)) - (np.cumsum(n_windows) - n_windows)[text]
    lead = (phases[text] - inside) % BLOCK
    block = block_begins[text] + (inside + lead - phases[text]) // BLOCK
    candidates = np.flatnonzero(often[class_of[block]])
    text, inside, lead = text[candidates], inside[candidates], lead[candidates]
    at, kind = begins[text] + inside, class_of[block[candidates]] * BLOCK + lead
    mask = (np.uint64(1) << (lead * 8).astype(np.uint64)) - np.uint64(1)
    edges = (eights[at] & mask) | (eights[at + BLOCK * WHOLE] & ~mask)
    order = np.lexsort((edges, kind))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(kind[order]) != 0) | (edges[order][1:] != edges[order][:-1])
    which = np.cumsum(new) - 1
    twice = order[(np.bincount(which, copies[text[order]]) > 1)[which]] if len(order) else order
    flags = np.zeros(len(raw), bool)
    flags[at[twice]] = True
    starts, stops = runs(flags)
    text = np.searchsorted(begins, starts, "right") - 1
    return pd.DataFrame({"key": group["key"].to_numpy()[text], "print": group["print"].to_numpy()[text],
                         "start": starts - begins[text], "stop": stops - begins[text] + WINDOW - 1, "first": 0})


def _rest(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple:
    removed = covered_symbols(len(text), starts, stops)
    kept = _symbols(text)[~removed].tobytes()
    return len(text), len(text) - len(kept), len(runs(removed)[0]), hashlib.sha256(kept).hexdigest()


def _kept(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple:
    return (_symbols(text)[~covered_symbols(len(text), starts, stops)].tobytes(),)


CUTTER = Cutter(_symbols, _codes, WINDOW, GRAM)


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``kept``, the bytes of each text outside strings of 200 bytes that occur anywhere else."""
    placed = with_places(docs, key, text)
    return without_spans(placed, shared_spans(placed, CUTTER, repeated_in_segments), _kept, key, "kept binary")


def repeated_byte_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: bytes, removed bytes, maximal removed runs, and the digest of the rest.

    A byte is removed if a string of 200 bytes covers it that also starts elsewhere, in the same text
    or another row, repeated rows included. Null counts as empty; other columns are ignored.
    """
    placed = with_places(docs, key, text)
    return without_spans(placed, shared_spans(placed, CUTTER, repeated_in_segments), _rest, key, SCHEMA)


def repeated_byte_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated strings in all documents."""
    return repeated_byte_counts(read_documents(spark, root))
