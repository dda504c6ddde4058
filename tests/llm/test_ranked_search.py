"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import re

import pytest

from conftest import rows_of
from wardline.llm import ranked_search
from wardline.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), " ".join(TERM.findall(text or ""))).split(" ") if TERM.search(text or "") else []


def expected(docs, queries, most):
    docs = [(k, terms(t)) for k, t in docs]
    docs = [(k, t) for k, t in docs if t]
    n_docs, total = len(docs), sum(len(t) for _, t in docs)
    out = []
    for item, text in queries:
        scores = []
        for key, words in docs:
            m, score = 10 + 90 * len(words) * n_docs // total, 0
            for term in set(terms(text)):
                df, tf = sum(term in w for _, w in docs), words.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, math.inf if key is None else key, key))
        out += [(item, i + 1, key, -s) for i, (s, _, key) in enumerate(sorted(scores, key=lambda x: x[:2])[:most])]
    return out


@pytest.mark.parametrize("most,postings", [(10, 4_000_000), (3, 60)])
def test_ranking_equals_brute_force(spark, docs, rows, monkeypatch, most, postings):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    passage = rows[9][1].split()
    queries = [(1, " ".join(passage[90:160])), (2, "SHORT, short! ünï"), (3, None), (4, "nowhere"), (None, passage[0]),
               (5, " ".join(passage)), (5, rows[0][1])]
    asked = spark.createDataFrame([(k, t, 1) for k, t in queries], "item_id long, text string, score int")
    assert rows_of(best_documents(docs, asked, most).collect()) == rows_of(expected(rows, queries, most))


def test_equal_scores_go_by_key_and_blocks_agree(spark, monkeypatch):
    copies = [(k, "one two three") for k in range(40, 0, -1)] + [(None, "one two three"), (99, "four")]
    docs = spark.createDataFrame(copies, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame([(1, "two"), (2, "four one")], "item_id long, text string")
    whole = rows_of(best_documents(docs, asked).collect())
    assert sorted(r[2] for r in whole if r[0] == 1) == list(range(1, 11))
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 1)
    assert rows_of(best_documents(docs, asked).collect()) == whole == rows_of(expected(copies, [(1, "two"), (2, "four one")], 10))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert best_documents(docs, one).columns == ["item_id", "rank", "doc_id", "score"]
    assert best_documents(docs, one).count() == best_documents(docs.union(one), one.limit(0)).count() == 0
