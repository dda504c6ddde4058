"""Ranked search: the documents that match each query text best, by the Best Position Algorithm.

A document's score is a sum of impacts, one per term that it shares with the query. Documents are searched
in shards. A shard keeps, for each term, its documents by falling impact. Lists are read from the top, and
every document met is looked up in all other lists at once; these direct accesses also mark its places there.
The first place of a list that isn't marked bounds what an unseen document can still gain from it. A search
ends when these bounds together stay strictly below the score of the last place in the ranking, so
ties are never cut off.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.text_batches import per_text, read_documents, written

#: Results per query.
BEST = 10
#: Queries are dealt with in blocks that hold about this many terms; each block reads the documents once.
BLOCK_TERMS = 500_000
#: Postings in one shard, about 50 bytes each while it is searched.
SHARD_POSTINGS = 4_000_000
FIRST_READ = 32

_LETTERS = bytes((c + 32 if 65 <= c <= 90 else c) if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
LAST = np.iinfo(np.int64).max


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; A-Z become lower case."""
    return text.translate(_LETTERS).split()


@dataclass
class Query:
    key: int | None
    terms: list[int]


def query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[tuple[list[Query], list[bytes]]]:
    """Queries with the numbers of their different terms, and these terms, in blocks of bounded size."""
    block: list[Query] = []
    numbers: dict[bytes, int] = {}
    held = 0
    for row in queries.select(key, F.col(text).cast("binary")).toLocalIterator():
        words = sorted(set(terms_of(row[1] or b"")))
        block.append(Query(row[0], [numbers.setdefault(w, len(numbers)) for w in words]))
        held += len(words) + 1
        if held > BLOCK_TERMS:
            yield block, list(numbers)
            block, numbers, held = [], {}, 0
    if block:
        yield block, list(numbers)


def _prepare_postings(terms: list[bytes]) -> Callable[[], Callable[[bytes], tuple]]:
    def prepare() -> Callable[[bytes], tuple]:
        numbers = {t: i for i, t in enumerate(terms)}

        def count(text: bytes) -> tuple:
            words = terms_of(text)
            counts = Counter(words)
            found = sorted((numbers[t], counts[t]) for t in counts.keys() & numbers.keys())
            return len(words), [t for t, _ in found], [n for _, n in found]
        return count
    return prepare


class Shard:
    """The impact lists of some documents, open to reading in order and to direct access."""

    def __init__(self, keys: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.keys = keys
        self.starts = np.searchsorted(np.sort(term), np.arange(n_terms + 1))
        by_impact = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[by_impact], impact[by_impact]
        by_doc = np.lexsort((self.doc, term[by_impact]))
        self.sorted_doc = self.doc[by_doc]
        self.place = by_doc

    def best(self, terms: list[int], most: int, kept: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and keys of the ``most`` best documents of this shard and those ``kept`` from earlier ones."""
        lists = [(a, b) for a, b in zip(self.starts[terms], self.starts[np.array(terms, int) + 1], strict=True) if a < b]
        scores, keys = kept
        scored = np.zeros(len(self.keys), bool)
        seen = [np.zeros(b - a, bool) for a, b in lists]
        first_unseen = [0] * len(lists)
        depth, step = 0, FIRST_READ
        while lists:
            read = np.unique(np.concatenate([self.doc[a + depth:min(b, a + depth + step)] for a, b in lists]))
            new = read[~scored[read]]
            scored[new] = True
            totals, bound = np.zeros(len(new), np.int64), 0
            for i, (a, b) in enumerate(lists):
                own = self.sorted_doc[a:b]
                at = np.searchsorted(own, new)
                at[at == len(own)] = 0
                hit = own[at] == new
                places = self.place[a:b][at[hit]]
                totals[hit] += self.impact[places]
                seen[i][places - a] = True
                ahead = seen[i][first_unseen[i]:]
                first_unseen[i] += len(ahead) if ahead.all() else int(ahead.argmin())
                if a + first_unseen[i] < b:
                    bound += int(self.impact[a + first_unseen[i]])
            some = totals > 0
            scores, keys = np.append(scores, totals[some]), np.append(keys, self.keys[new[some]])
            order = np.lexsort((keys, -scores))[:most]
            scores, keys = scores[order], keys[order]
            depth, step = depth + step, step * 2
            if bound == 0 or (len(scores) == most and bound < scores[-1]):
                break
        return scores, keys


def _search(queries: list[Query], weights: np.ndarray, n_docs: int, n_terms: int, most: int) -> Callable:
    """Runs the queries over a task's documents, shard by shard, and returns the best of each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        best = [(nothing, nothing)] * len(queries)
        waiting: list[pa.RecordBatch] = []

        def finish() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            keys = table["key"].fill_null(LAST).to_numpy()
            length = table["n"].to_numpy()
            per_doc = np.diff(np.append(0, np.cumsum(table["terms"].combine_chunks().value_lengths().to_numpy())))
            doc = np.repeat(np.arange(len(keys)), per_doc)
            term, tf = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            m = 10 + 90 * length * n_docs // n_terms
            impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
            shard = Shard(keys, doc, term, impact, len(weights))
            for i, query in enumerate(queries):
                if query.terms:
                    best[i] = shard.best(query.terms, most, best[i])

        size = 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                waiting.append(part)
                size += len(part["terms"].flatten())
                if size > SHARD_POSTINGS:
                    finish()
                    size = 0
        if waiting:
            finish()
        number = np.repeat(np.arange(len(queries)), [len(s) for s, _ in best])
        scores, keys = (np.concatenate([b[j] for b in best] or [nothing]) for j in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(keys, mask=keys == LAST), pa.array(scores)],
                                         ["query", "key", "score"])
    return search


def best_documents(docs: DataFrame, queries: DataFrame, most: int = BEST, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` best documents for each row of ``queries``: its key, ``rank``, the document's key and ``score``.

    A term's weight w is floor(1000 ln((2N + 2) / (2 df + 1))), where N counts the documents with a term and df
    those with this one. A document with n of all L terms has m = 10 + 90 n N div L, and a term that occurs
    tf times adds w (10**9 tf div (1000 tf + 8 m)). Documents without a score aren't ranked; equal scores
    go by key, null last. Null texts have no terms, so such queries give no rows. Repeated rows are documents
    or queries of their own. Keys are whole numbers; other columns are ignored.
    """
    spark = docs.sparkSession
    schema = docs.select(F.col(key).alias("key")).schema["key"].dataType
    parts = []
    for block, terms in query_blocks(queries, query_key, query_text):
        count = per_text(_prepare_postings(terms), "n long, terms array<int>, counts array<int>")
        postings = written(docs.select(F.col(key).cast("long").alias("key"), count(F.col(text)).alias("found"))
                           .select("key", "found.*").filter("n > 0"))
        n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        weights = np.zeros(len(terms), np.int64)
        for term, df in postings.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
            weights[term] = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
        found = postings.filter(F.size("terms") > 0).mapInArrow(
            _search(block, weights, n_docs, n_terms, most), "query long, key long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        names = spark.createDataFrame([(i, q.key) for i, q in enumerate(block)], "query long, name long")
        parts.append(ranked.join(names, "query").select("name", "rank", "key", "score"))
    result = parts[0] if parts else spark.createDataFrame([], "name long, rank int, key long, score long")
    for part in parts[1:]:
        result = result.unionAll(part)
    return result.select(F.col("name").alias(query_key), "rank", F.col("key").cast(schema).alias(key), "score")


def best_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
