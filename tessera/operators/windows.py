"""Co-occurrence of given words in sliding windows of tokens, and the coherence of topics from it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Windows of one text that are looked at together.
WINDOWS_AT_ONCE = 50_000
_TINY = 1e-12


def _present(at: np.ndarray, word: np.ndarray, first: int, last: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words found in the windows ``first`` to ``last`` (exclusive), and in which of these each is."""
    near = (at >= first) & (at < last + size - 1)
    at, word = at[near], word[near]
    words, row = np.unique(word, return_inverse=True)
    change = np.zeros((len(words), last - first + 1), np.int32)
    np.add.at(change, (row, np.maximum(at - size + 1, first) - first), 1)
    np.subtract.at(change, (row, np.minimum(at + 1, last) - first), 1)
    return words, (np.cumsum(change[:, :-1], axis=1) > 0).astype(np.float32)


def window_counts(texts: DataFrame, tokens: str, words: Sequence[str], size: int) -> tuple[np.ndarray, int]:
    """How many windows hold each pair of ``words`` (on the diagonal: each word), and the number of windows.

    A window is a run of ``size`` tokens; a shorter text is one window.  Only sums over pairs of words leave the tasks.
    """
    vocabulary = pa.array(words, pa.string())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, total = np.zeros((len(words), len(words))), 0
        for batch in batches:
            lists = batch.column(0)
            flat = pc.index_in(lists.flatten(), value_set=vocabulary).fill_null(-1).to_numpy()
            ends = np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False)).tolist()
            for begin, end in zip([0, *ends], ends, strict=False):
                if begin == end:
                    continue
                windows = max(1, end - begin - size + 1)
                total += windows
                at = np.flatnonzero(flat[begin:end] >= 0)
                word = flat[begin:end][at]
                for first in range(0, windows, WINDOWS_AT_ONCE) if len(at) else ():
                    found, inside = _present(at, word, first, min(first + WINDOWS_AT_ONCE, windows), size)
                    both[np.ix_(found, found)] += inside @ inside.T
        a, b = np.nonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(a, -1)), pa.array(np.append(b, -1)),
                                          pa.array(np.append(both[a, b], total).astype(np.int64))], names=["a", "b", "n"])

    rows = texts.select(tokens).mapInArrow(counted, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    both, total = np.zeros((len(words), len(words))), 0
    for r in rows:
        if r["a"] < 0:
            total = r["n"]
        else:
            both[r["a"], r["b"]] = r["n"]
    return both, total


def topic_coherence(both: np.ndarray, windows: int) -> float | None:
    """C_v coherence of a topic from the window counts of its words: how alike their shares of company are."""
    if not windows or not len(both):
        return None
    pair = both / windows
    single = np.diag(pair)
    with np.errstate(divide="ignore", invalid="ignore"):
        company = np.log((pair + _TINY) / np.outer(single, single)) / -np.log(pair + _TINY)
    whole = company.sum(axis=0)
    cosine = company @ whole / (np.linalg.norm(company, axis=1) * np.linalg.norm(whole))
    return float(cosine.mean())
