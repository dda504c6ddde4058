"""Byte-level BPE encoding and decoding as relational queries.

Inside each task, words that it hasn't met yet go to DuckDB as one row per token and position,
first a token per byte. A recursive query joins neighbouring tokens with the merge table and
contracts each word's leftmost pair of lowest rank until no pair is left; an ordered aggregation
over the token table turns ids back into bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
import tempfile
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.text_batches import measured, per_batch, read_documents

RANKS = "byte_bpe_50k.tiktoken"
#: The vocabulary's split pattern; pairs never merge across its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space and how any white space after it may begin.
SPACE_RUNS = [b" " + c for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r", b"\x1c", b"\x1d", b"\x1e", b"\x1f",
                                 b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")]
#: A mark that ends a word.
WORD_END = re.compile(rb"([.,;:!?])(?<=[A-Za-z].)(?=[ \n])")
#: White space that stands between units which are split together.
BREAK = "\u2029"
#: Contractions in one run of the query, which keeps the rows of all of them.
ROUNDS = 40
#: Words in one run of the query.
WORDS = 50_000

SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"

#: ``k`` orders pairs by rank and then position; its last byte is the merged token's length.
CONTRACT_SQL = f"""
WITH RECURSIVE tokens(w, pos, tok, round) AS (
    SELECT w, pos, tok, 0 FROM words
    UNION ALL
    (WITH pairs AS (
        SELECT w, pos, tok, lead(tok) OVER ahead AS next_tok, lead(w) OVER ahead AS next_w
        FROM tokens WINDOW ahead AS (ORDER BY w, pos)),
    lowest AS (
        SELECT w, min(k + (pos::BIGINT << 8)) AS k
        FROM pairs JOIN merges ON tok = first AND next_tok = second AND next_w = w GROUP BY w),
    merged AS (SELECT w, (k >> 8) & 4294967295 AS start, (k >> 40)::INT AS tok, k & 255 AS n FROM lowest)
    SELECT t.w, t.pos, CASE WHEN t.pos = start THEN m.tok ELSE t.tok END, t.round + 1
    FROM tokens t JOIN merged m ON t.w = m.w
    WHERE (t.pos <= start OR t.pos >= start + n) AND t.round < {ROUNDS}))
SELECT t.w, t.pos, t.tok, t.round FROM tokens t
JOIN (SELECT w, max(round) AS round FROM tokens GROUP BY w) USING (w, round)
"""

DECODE_SQL = "SELECT w, decimal, bytes FROM encoded JOIN vocabulary USING (tok) ORDER BY w, pos"


class Encoder:
    """Ids and decoded bytes of text units and of the pieces that they split into, kept for later calls.

    A call that would bring either over ``most`` forgets the older ones first, and keeps all of its own.
    """

    def __init__(self, path: str, most: int = 700_000):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pattern, self.most = regex.compile(PATTERN), most
        self.ids: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        #: What units and pieces decode to, if not to themselves.
        self.decoded: dict[bytes, bytes] = {}
        self.decoded_pieces: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": tempfile.gettempdir()})
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], (r << 40) + len(t)) for t, r in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self._table("merges", pa.table(list(map(pa.array, zip(*merges, strict=True))), ["first", "second", "k"]))
        self._table("vocabulary", pa.table({"tok": list(self.ranks.values()), "bytes": list(self.ranks),
                                             "decimal": [b" %d" % r for r in self.ranks.values()]}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("rows_", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows_")
        self.db.unregister("rows_")

    def _encode(self, pieces: list[str]) -> None:
        """Add ``pieces`` to the known ones."""
        words = [p.encode() for p in pieces]
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int32)  # a word in the vocabulary is one token
        others = [w for w in words if w not in self.ranks]
        lengths = np.where(whole < 0, np.fromiter(map(len, words), np.int64, len(words)), 1)
        start = np.cumsum(lengths) - lengths
        tokens = np.repeat(whole, lengths)
        tokens[tokens < 0] = self.bytes[np.frombuffer(b"".join(others), np.uint8)]
        rows = pa.table({"w": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
                         "pos": (np.arange(len(tokens)) - np.repeat(start, lengths)).astype(np.int32), "tok": tokens})
        finished = []
        while rows.num_rows:
            self._table("words", rows)
            out = self.db.sql(CONTRACT_SQL).to_arrow_table()
            going_on = pa.compute.equal(out["round"], ROUNDS)
            finished.append(out.filter(pa.compute.invert(going_on)))
            rows = out.filter(going_on).drop_columns("round")
        self._table("encoded", pa.concat_tables(finished))
        result = self.db.sql(DECODE_SQL).to_arrow_table().combine_chunks()
        first = np.searchsorted(result["w"].to_numpy(), np.arange(len(pieces) + 1)).astype(np.int32)
        ids, decoded = (pa.compute.binary_join(pa.ListArray.from_arrays(first, result[c].chunk(0)), b"").to_pylist()
                        for c in ("decimal", "bytes"))
        self.pieces.update(zip(pieces, ids, strict=True))
        if decoded != words:
            self.decoded_pieces.update((p, d) for p, w, d in zip(pieces, words, decoded, strict=True) if d != w)

    def _split(self, units: list[str]) -> list[str]:
        """The pieces of all units in one list, with an empty one after each unit."""
        whole = BREAK.join([*units, ""])
        pieces = self.pattern.findall(whole)
        if pieces.count(BREAK) == whole.count(BREAK) == len(units):
            return ["" if p == BREAK else p for p in pieces]
        return [p for u in units for p in (*self.pattern.findall(u), "")]  # a break became part of a longer piece

    def _learn(self, units: list[bytes]) -> None:
        texts = [u.decode("utf-8", "replace") for u in units]
        pieces = self._split(texts)
        needed = set(pieces) - {""}
        new = needed - self.pieces.keys()
        if new and len(self.pieces) + len(new) > self.most:
            self.pieces, self.decoded_pieces, new = {}, {}, needed
        todo = list(new)
        for i in range(0, len(todo), WORDS):
            self._encode(todo[i:i + WORDS])
        self.pieces[""] = b"|"
        self.ids.update(zip(units, b"".join(map(self.pieces.__getitem__, pieces)).split(b"|"), strict=False))  # nothing follows the last mark
        if self.decoded_pieces or "".join(texts).encode() != b"".join(units):
            for unit, text in zip(units, texts, strict=True):
                decoded = b"".join(self.decoded_pieces.get(p, p.encode()) for p in self.pattern.findall(text))
                if decoded != unit:
                    self.decoded[unit] = decoded

    def units(self, text: bytes) -> list[bytes]:
        """Parts of the text that the split pattern never joins.

        It cuts before every space, but for runs of white space, and between a letter and a mark; texts that
        may hold such runs are cut by the pattern itself.
        """
        if text[-1:] == b" " or b"\0" in text or any(run in text for run in SPACE_RUNS):
            return [p.encode() for p in self.pattern.findall(text.decode("utf-8", "replace"))]
        return [u for u in WORD_END.sub(rb"\0\1", text).replace(b" ", b"\0 ").split(b"\0") if u]

    def texts(self, texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        """The ids of each text, in decimal with a space before each, and the bytes they decode to."""
        units = [self.units(t) for t in texts]
        needed = set().union(*units)
        new = needed - self.ids.keys()
        if new and len(self.ids) + len(new) > self.most:
            self.ids, self.decoded, new = {}, {}, needed
        ends = [(u, t[0], t[-1]) for u in new if (t := u.decode("utf-8", "replace"))]
        spaced = {u for u, first, last in ends if last.isspace() or first != " " and first.isspace()}
        for some in (new - spaced, spaced):  # white space at an end would join a break beside it
            if some:
                self._learn(list(some))
        return [(b"".join(map(self.ids.__getitem__, u)),
                 b"".join([self.decoded.get(x, x) for x in u]) if self.decoded else b"".join(u)) for u in units]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, kept from task to task."""
    return Encoder(path)


def _prepare(path: str) -> Callable[[], Callable[[list[bytes]], list[tuple]]]:
    def prepare() -> Callable[[list[bytes]], list[tuple]]:
        def measure(texts: list[bytes]) -> list[tuple]:
            return [(ids.count(b" "), hashlib.sha256(ids[1:]).hexdigest(), hashlib.sha256(decoded).hexdigest())
                    for ids, decoded in encoder(path).texts(texts)]
        return measure
    return prepare


def _prepare_ids(path: str) -> Callable[[], Callable[[list[bytes]], list[tuple]]]:
    return lambda: lambda texts: [(np.array(ids.split(), np.int32),) for ids, _ in encoder(path).texts(texts)]


def encoded(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the array of token ids, for every row; null counts as empty, without ids."""
    return measured(docs, key, text, per_batch(_prepare_ids(ranks), "ids array<int>"))


def round_trip(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number and digest of each text's ids, and the digest of the bytes they decode to.

    A null or empty text has no ids and digests of nothing. Texts are encoded alone, so repeated rows
    give repeated results; other columns are ignored.
    """
    return measured(docs, key, text, per_batch(_prepare(ranks), SCHEMA))


def round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded, with the ranks in the folder that TOKENIZER_DIR names."""
    return round_trip(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
