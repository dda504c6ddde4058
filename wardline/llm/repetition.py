"""Quality rules: reject texts that are too short or repeat themselves.

Every n-gram of words gets a rolling hash, for several n in numpy; the characters of words
inside n-grams that occurred before, and of lines that occurred before, are measured against
all characters in words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text_batches import SPACES, free_name, measured, per_text, read_documents

#: Largest share of a text's characters that may lie in n-grams of so many words that occurred before.
#: One repeated line in a short text stays below it.
MOST_REPEATED = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: Largest share of characters in lines that equal an earlier line.
MOST_IN_REPEATED_LINES = 0.25
FEWEST_WORDS = 50
#: Largest percentage of words in repeated windows of three words.
MOST_REPEATED_WORDS = 50

SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_BASE = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "repeated_line_share double, repeated_gram_share double, base_failed boolean, kept boolean")


def _characters(text: bytes) -> int:
    """Code points of UTF-8 text outside white space."""
    return len(text.translate(None, SPACES + _CONTINUATION))


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Starts of the windows whose hash occurs twice or more, in text order."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return twice.astype(np.int64)
    return np.flatnonzero(twice[np.minimum(np.searchsorted(twice, hashes), twice.size - 1)] == hashes)


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``n`` words with one of these starts."""
    edges = np.zeros(n_words + 1, np.int64)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def profile(text: bytes) -> tuple:
    """The measures of one text, in the order of ``SCHEMA``."""
    words = text.split()
    n_words, chars = len(words), _characters(text)
    seen: set[bytes] = set()
    repeated_lines = repeated_line_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
            repeated_line_chars += _characters(line)
        elif line.strip():
            seen.add(line)
    codes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    hashes, lengths, repeat_words, worst, fine = codes, None, 0, 0.0, True
    for n in range(2, max(MOST_REPEATED) + 1):
        if n > n_words:
            break
        hashes = hashes[:-1] * _BASE + codes[n - 1:]
        if n != 3 and n not in MOST_REPEATED:
            continue
        starts = _repeated(hashes)
        if not starts.size:  # then no longer n-gram repeats either
            break
        if n == 3:
            repeat_words = int(_covered(starts, n, n_words).sum())
        else:
            later = np.delete(starts, np.unique(hashes[starts], return_index=True)[1])
            inside = _covered(later, n, n_words)
            if lengths is None:
                lengths = np.fromiter((len(w.translate(None, _CONTINUATION)) for w in words), np.int64, n_words)
            share = int(lengths[inside].sum()) / chars
            worst, fine = max(worst, share), fine and share <= MOST_REPEATED[n]
    line_share = repeated_line_chars / chars if chars else 0.0
    failed = n_words < FEWEST_WORDS or 100 * repeat_words > MOST_REPEATED_WORDS * n_words
    return (n_words, chars, len(text) - len(text.translate(None, SYMBOLS)), repeated_lines, repeat_words,
            line_share, worst, failed, not failed and fine and line_share <= MOST_IN_REPEATED_LINES)


def _prepare() -> Callable[[bytes], tuple]:
    return profile


def repetition_profile(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict for every row: ``key`` and the columns of ``SCHEMA``.

    Words are runs of characters other than space and \\t to \\r. A null or empty text has no
    words and is rejected. Rows are judged alone, so repeated rows and keys give repeated results;
    other columns are ignored.
    """
    return measured(docs, key, text, per_text(_prepare, SCHEMA))


def keep_by_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes the rules."""
    verdict = free_name(docs, "verdict")
    return (docs.withColumn(verdict, per_text(_prepare, SCHEMA)(F.col(text)))
            .filter(F.col(verdict)["kept"]).drop(verdict))


def repetition_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return repetition_profile(read_documents(spark, root))
