"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Pieces of documents are packed within partitions of bounded size by best-fit decreasing.
Partitions exchange the documents of their poorly filled sequences, which are dealt out anew to fewer
partitions and packed again, as long as this saves sequences. Dual-feasible functions give a lower bound
on the sequences that any packing of a partition needs. A partition that misses it exchanges all
sequences with gaps; one that meets it only the poorly filled ones, and none if it is the last.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text_batches import per_text, read_documents
from wardline.operators.storage import materialize

CAPACITY = 2048
#: Pieces packed together in one task, about.
PARTITION_ROWS = 50_000
#: Exchanges in a row without a saved sequence after which the packing is final.
PATIENCE = 3
#: Share of a sequence from which its documents aren't exchanged if their partition meets its lower bound.
WELL_FILLED = 0.97
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids each Python worker remembers, at most (about 40 MB). Frequent ones are soon learnt again.
WORDS_KEPT = 200_000
#: Bytes of the letters below U+0180, which are normalised one by one.
PLAIN = bytes(range(0xC6))
#: A mark that ends a word. The vocabulary always cuts between a letter and a mark.
WORD_END = re.compile(rb"([.,;:!?])(?<=[A-Za-z].)(?=[ \n])")


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Token ids of each white-space separated word, as little-endian 32-bit integers.

    The vocabulary never joins characters across white space, so a text's ids are its words' ids
    in order. Words are encoded when first met; the oldest half is forgotten beyond ``most`` words.
    """

    def __init__(self, path: str, most: int = WORDS_KEPT):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.most = self.tokenizer.model, most
        self.letters = {chr(b): c for b, c in _byte_letters().items()}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            for old in list(self)[: self.most // 2]:
                del self[old]
        if word.isalpha():  # letters of ASCII only
            self[word] = ids = array("I", [t.id for t in self.model.tokenize(word.lower().decode())]).tobytes()
            return ids
        text = word.decode("utf-8", "replace")
        # Letters below U+0180 are normalised alike by every Unicode version; a few become two characters.
        if len(text) > 1 and text[-1] in ".,;:!?" and text[:-1].lower().isalpha() and max(text) < "ƀ":
            ids = self[text[:-1].encode()] + self[text[-1].encode()]
        elif text.lower().isalpha() and max(text) < "ƀ":
            plain = unicodedata.normalize("NFC", text).lower().encode().decode("latin-1")
            tokens = self.model.tokenize("".join(map(self.letters.__getitem__, plain)))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


@functools.cache
def word_ids(path: str) -> WordIds:
    """One table per Python worker, kept from task to task."""
    return WordIds(path)


def plain_words(text: bytes) -> list[bytes]:
    """The text's words in fewer different forms with the same ids: in lower case and without a mark at the end."""
    if not text.translate(None, PLAIN):  # else lower case could join a letter with an accent after it
        text = text.lower()
    return WORD_END.sub(rb" \1", text).split()


def _prepare(path: str, capacity: int) -> Callable[[], Callable[[bytes], tuple]]:
    def prepare() -> Callable[[bytes], tuple]:
        words, size = word_ids(path), 4 * capacity

        def measure(text: bytes) -> tuple:
            ids = b"".join(map(words.__getitem__, plain_words(text))) + bytes(4)
            return len(ids) // 4, [zlib.crc32(ids[i:i + size]) for i in range(0, len(ids), size)]
        return measure
    return prepare


def tokenised_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                     capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its ids followed by id 0, cut every ``capacity`` ids. A null or empty text is
    the single id 0.
    """
    encoded = per_text(_prepare(vocabulary, capacity), "n long, checks array<long>")(F.col(text))
    return (docs.select(key, encoded.alias("e"))
            .select(key, "e.n", F.posexplode("e.checks").alias("piece", "ids_crc32"))
            .withColumn("start", F.col("piece").cast("long") * capacity)
            .select(key, "piece", "start", F.least(F.lit(capacity), F.col("n") - F.col("start")).alias("length"),
                    "ids_crc32"))


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Fewest sequences that these lengths can need, by dual-feasible functions.

    For each threshold t, lengths above capacity - t count as a whole sequence, those below t as
    nothing and the rest by their share; no set that fits one sequence then counts above one.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    upto, volume = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    whole = upto[capacity] - upto[capacity - t]
    shares = volume[capacity - t] - volume[t - 1]
    return int(max(-(-volume[capacity] // capacity), (whole + -(-shares // capacity)).max(initial=0)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; the fullest bin with room takes the next longest."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, n = 0, 0  # bit r of free is set if a bin with r places left is open
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = free >> length
        if room:
            left = length + (room & -room).bit_length() - 1
            b = open_bins[left].pop()
            if not open_bins[left]:
                free ^= 1 << left
        else:
            left, b, n = capacity, n, n + 1
        bins[i], offsets[i] = b, capacity - left
        if left > length:
            open_bins[left - length].append(b)
            free |= 1 << (left - length)
    return bins, offsets


def _packer(capacity: int, last: bool = False) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, weights=lengths).astype(np.int64)
        fewest = len(used) <= lower_bound(lengths, capacity)
        final = used[bins] >= (0 if fewest and last else WELL_FILLED * capacity if fewest else capacity)
        return pd.DataFrame({"row": group["row"], "length": lengths, "sequence": group["row"].to_numpy()[
            np.unique(bins, return_index=True)[1]][bins], "offset": offsets, "final": final})
    return pack


def packed(pieces: DataFrame, capacity: int = CAPACITY, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """``row``, ``sequence`` and ``offset`` for every ``row`` and ``length`` (1 to ``capacity``) of ``pieces``.

    A sequence is named by one of its rows. Each exchange deals the unfinished pieces to fewer
    partitions, if fewer hold them, and is kept if it needs fewer sequences than before.
    """
    schema = "row long, length long, sequence long, offset long, final boolean"

    def pack(rows: DataFrame, n: int, seed: int) -> DataFrame:
        parts = max(1, -(-n // partition_rows))
        dealt = rows.select("row", "length", F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(parts)).alias("part"))
        return materialize(dealt.groupBy("part").applyInPandas(_packer(capacity, parts == 1), schema))

    def tally(rows: DataFrame) -> tuple[int, int]:
        return tuple(rows.agg(F.count("*"), F.count_if(F.col("sequence") == F.col("row"))).first())

    current, done, seed, idle = pack(pieces, pieces.count(), 0), [], 0, 0
    while True:
        done.append(current.filter("final"))
        rest = current.filter("NOT final")
        n, sequences = tally(rest)
        while n and idle < PATIENCE:
            seed += 1
            current = pack(rest, n, seed)
            if tally(current)[1] < sequences:
                idle = 0
                break
            idle += 1
        else:
            done.append(rest)
            break
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionAll(part)
    return whole.select("row", "sequence", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` ids.

    Adds ``sequence_id`` and ``offset`` to the columns of ``tokenised_pieces``. Repeated rows and keys
    are packed once for each row; an empty table gives an empty result; other columns are ignored.
    """
    pieces = materialize(tokenised_pieces(docs, vocabulary, key, text, capacity)
                         .withColumn("row", F.monotonically_increasing_id()))
    places = packed(pieces.select("row", "length"), capacity).withColumnRenamed("sequence", "sequence_id")
    return pieces.join(places, "row").drop("row")


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_documents(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
