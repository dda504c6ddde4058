"""Substring de-duplication: remove passages of words that an earlier document has.

Segments that may share passages meet in one shard (``shared_segments``), which is indexed by an
FM-index: the Burrows-Wheeler transform of its words in a wavelet tree of compressed bit vectors.
Backward search, for all windows of the streamed segments at once, extends each match word by word
and reports those that reach the window's length.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.shared_segments import Cutter, covered_symbols, shared_spans, with_places, without_spans
from wardline.llm.text_batches import read_documents

WINDOW = 13
GRAM = 5

SCHEMA = "n_words long, n_removed long, kept_sha256 string"


def _symbols(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _codes(symbols: np.ndarray) -> np.ndarray:
    return symbols


class WaveletTree:
    """Counts how often a symbol occurs before a place, with one bit vector for each bit of the symbols."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        symbols = np.arange(1 << bits)
        starts = np.zeros(1 << bits, np.int64)
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((bit, words, counts, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
            starts = self._down(self.levels[-1], symbols, starts)
        self.starts = starts

    @staticmethod
    def _down(level: tuple, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        bit, words, counts, zeros = level
        at = places >> 6
        ones = counts[at] + np.bitwise_count(words[at] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)))
        return np.where(symbols >> bit & 1, zeros + ones, places - ones)

    def before(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        at = places
        for level in self.levels:
            at = self._down(level, symbols, at)
        return at - self.starts[symbols]


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order, by doubling the compared length."""
    ranks, length = np.unique(values, return_inverse=True)[1], 1
    while True:
        following = np.zeros(len(ranks), np.int64)
        following[:-length] = ranks[length:] + 1
        pairs = ranks * (len(ranks) + 1) + following
        order = np.argsort(pairs, kind="stable")
        steps = np.diff(pairs[order], prepend=pairs[order[0]]) > 0
        ranks = np.empty(len(ranks), np.int64)
        ranks[order] = np.cumsum(steps)
        length *= 2
        if ranks[order[-1]] == len(ranks) - 1 or length >= len(ranks):
            return order


class PassageIndex:
    """FM-index of several texts of words; 0 separates them."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(t) for t in texts])
        self.ends = np.cumsum(lengths + 1)
        words = np.unique(np.concatenate(texts), return_inverse=True)[1] + 1
        self.joined = np.insert(words, np.cumsum(lengths), 0)
        self.suffixes = suffix_array(self.joined)
        n_symbols = int(words.max()) + 1
        self.below = np.concatenate([[0], np.cumsum(np.bincount(self.joined, minlength=n_symbols))])
        self.tree = WaveletTree(self.joined[self.suffixes - 1], n_symbols.bit_length())

    def matches(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start in ``joined``, and range of suffixes, of every window that occurs twice or more."""
        gaps = np.concatenate([[0], np.cumsum(self.joined == 0)])
        starts = np.flatnonzero(gaps[window:] == gaps[:-window])
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.joined))
        for step in range(window - 1, -1, -1):
            symbols = self.joined[starts + step]
            if step == window - 1:
                low, high = self.below[symbols], self.below[symbols + 1]
            else:
                both = self.tree.before(np.tile(symbols, 2), np.concatenate([low, high]))
                low, high = self.below[symbols] + both[:len(starts)], self.below[symbols] + both[len(starts):]
            more = high - low > 1
            starts, low, high = starts[more], low[more], high[more]
        return starts, low, high


def passages_in_segments(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows in each segment with the smallest document that has them."""
    index = PassageIndex([np.frombuffer(s, np.uint64) for s in group["symbols"]])
    own = group["first"].to_numpy()
    text_of = np.repeat(np.arange(len(group)), np.diff(index.ends, prepend=0))
    gaps = np.concatenate([[0], np.cumsum(index.joined == 0)])
    windows = np.flatnonzero(gaps[WINDOW:] == gaps[:-WINDOW])
    first = own[text_of]
    starts, low, high = index.matches(WINDOW)
    if len(starts):
        ranges, which = np.unique(low, return_index=True)
        docs = np.append(own[text_of[index.suffixes]], 0)
        smallest = np.minimum.reduceat(docs, np.column_stack([ranges, high[which]]).ravel())[::2]
        first = first.copy()
        first[starts] = smallest[np.searchsorted(ranges, low)]
    text, first = text_of[windows], first[windows]
    useful = (first < own[text]) | (group["copies"].to_numpy()[text] > 1)
    windows, text, first = windows[useful], text[useful], first[useful]
    breaks = np.ones(len(windows), bool)
    breaks[1:] = (np.diff(windows) != 1) | (np.diff(first) != 0)
    begin = np.flatnonzero(breaks)
    end = np.append(begin[1:], len(windows)) - 1 if len(begin) else begin
    at = text[begin]
    offset = (np.diff(index.ends, prepend=0) - index.ends)[at]
    return pd.DataFrame({"key": group["key"].to_numpy()[at], "print": group["print"].to_numpy()[at],
                         "start": windows[begin] + offset, "stop": windows[end] + offset + WINDOW, "first": first[begin]})


def _kept_words(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[int, list[bytes]]:
    words = text.split()
    if not len(starts):
        return len(words), words
    removed = covered_symbols(len(words), starts, stops)
    return len(words), [w for w, r in zip(words, removed.tolist(), strict=True) if not r]


def _rest(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple:
    n, kept = _kept_words(text, starts, stops)
    return n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def _kept(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple:
    return (b" ".join(_kept_words(text, starts, stops)[1]).decode("utf-8", "replace"),)


CUTTER = Cutter(_symbols, _codes, WINDOW, GRAM)


def _earlier_passages(placed: DataFrame) -> DataFrame:
    return shared_spans(placed, CUTTER, passages_in_segments).filter("doc > first")


def remove_earlier_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``kept``, the words of each text outside passages of 13 words that an earlier document has."""
    placed = with_places(docs, key, text)
    return without_spans(placed, _earlier_passages(placed), _kept, key, "kept string")


def earlier_passage_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: words, removed words, and the digest of the others joined by spaces.

    A word is removed if 13 consecutive words around it also occur in a row with a smaller key; rows
    with the same key don't affect each other, and a null key counts as the largest. Null texts have no
    words; other columns are ignored.
    """
    placed = with_places(docs, key, text)
    return without_spans(placed, _earlier_passages(placed), _rest, key, SCHEMA)


def earlier_passage_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all documents that an earlier document has."""
    return earlier_passage_counts(read_documents(spark, root))
