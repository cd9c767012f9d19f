"""Stretches of a text that repeat the same words over and over, such as looping model output or copied menus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.textblocks import Block, blocks, ragged_indices, rolling_code_sums, rolling_sums, substring_hashes, word_bounds

#: A run repeats its period at least so often, and has at least so many words.
REPEATS = 3
SHORTEST = 24
_COMPARED_AT_ONCE = 1_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = ("n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "strongest struct<start: long, length: long, period: long>, collapsed string")


@dataclass
class Runs:
    """Runs of a sequence of words, ordered by first word and period."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def frequent_segments(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parts of the given segments that can hold runs: first words and ends.

    All words of a run occur ``REPEATS`` times in it.  A word that is rarer in its segment
    is in no run, so it splits the segment; the parts are counted and split again until
    none holds a rare word.  Parts shorter than ``SHORTEST`` go.
    """
    distinct, codes = np.unique(words, return_inverse=True)
    stable = []
    while True:
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        at = ragged_indices(starts, ends - starts)
        segment = np.repeat(np.arange(len(starts)), ends - starts)
        _, key, count = np.unique(segment * len(distinct) + codes[at], return_inverse=True, return_counts=True)
        rare = count[key] < REPEATS
        split = np.bincount(segment[rare], minlength=len(starts)) > 0
        stable.append((starts[~split], ends[~split]))
        kept = split[segment] & ~rare
        at, segment = at[kept], segment[kept]
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        starts, ends = at[begins], at[np.roll(begins, -1)] + 1
    if not stable:
        return starts, ends
    starts, ends = (np.concatenate(x) for x in zip(*stable, strict=True))
    order = np.argsort(starts)
    return starts[order], ends[order]


def _common(sums: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``left`` and ``right`` on are the same, at most ``most``; ``step`` -1 looks backwards."""
    found, size = np.zeros(len(left), np.int64), 1 << int(max(most.max(initial=0), 1)).bit_length()
    while size:
        ahead = np.flatnonzero(found + size <= most)
        a, b, n = left[ahead], right[ahead], found[ahead] + size
        if step < 0:
            a, b = a - n, b - n
        same = substring_hashes(sums, a, a + n) == substring_hashes(sums, b, b + n)
        found[ahead[same]] += size
        size >>= 1
    return found


def _scan(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, lags: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs with period ``lags[i]`` in the segment ``starts[i]:ends[i]``.

    A run of three periods holds two whole neighbours among the blocks of one period that
    tile the segment, so only equal neighbours are extended to both sides.
    """
    tiles = (ends - starts) // lags
    row = np.repeat(np.arange(len(lags)), tiles)
    at = starts[row] + ragged_indices(np.zeros(len(lags), np.int64), tiles) * lags[row]
    tile = substring_hashes(sums, at, at + lags[row])
    equal = np.zeros(len(row) + 1, bool)
    equal[1:-1] = (tile[1:] == tile[:-1]) & (row[1:] == row[:-1])
    first = np.flatnonzero(equal[1:] & ~equal[:-1])
    row, at = row[first], at[first]
    lag = lags[row]
    before = _common(sums, at, at + lag, at - starts[row], -1)
    after = _common(sums, at, at + lag, ends[row] - at - lag, 1)
    length = before + after + lag
    whole = length >= np.maximum(SHORTEST, REPEATS * lag)
    return (at - before)[whole], length[whole], lag[whole]


def find_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Runs:
    """All runs inside the texts ``starts:ends`` of a sequence of word hashes.

    Every lag up to a third of a segment is scanned.  The work per segment of n words is n log n, also
    for long texts.  Multiples of a period give the same stretch and go.
    """
    starts, ends = frequent_segments(words, starts, ends)
    sums = rolling_code_sums(words)
    n_lags = (ends - starts) // REPEATS
    segment = np.repeat(np.arange(len(starts)), n_lags)
    lags = ragged_indices(np.ones(len(starts), np.int64), n_lags)
    load = np.cumsum((ends - starts)[segment] // lags)
    found, first = [], 0
    while first < len(lags):
        done = load[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(load, done + _COMPARED_AT_ONCE, side="right")))
        part = segment[first:last]
        found.append(_scan(sums, starts[part], ends[part], lags[first:last]))
        first = last
    if not found:
        return Runs(*(np.zeros(0, np.int64) for _ in range(3)))
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _joined(block: Block, starts: np.ndarray, ends: np.ndarray, text_of: np.ndarray) -> pa.Array:
    """The given words of each text, joined by single spaces."""
    n_texts = len(block.bounds) - 1
    more = np.zeros(len(starts), bool)
    more[:-1] = text_of[1:] == text_of[:-1]
    sizes = ends - starts + more
    joined = block.data[ragged_indices(starts, sizes)]
    joined[np.cumsum(sizes)[more] - 1] = 0x20
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text_of, sizes, n_texts))]).astype(np.int32)
    return pa.StringArray.from_buffers(n_texts, pa.py_buffer(offsets), pa.py_buffer(joined))


def _structs(columns: list[np.ndarray], missing: np.ndarray | None = None) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_RUN),
                                      mask=None if missing is None else pa.array(missing))


def _measure(block: Block) -> pa.Array:
    word_starts, word_ends, first_word = word_bounds(block)
    n_texts = len(first_word) - 1
    words = substring_hashes(rolling_sums(block.data), word_starts, word_ends)
    runs = find_runs(words, first_word[:-1], first_word[1:])
    text = np.searchsorted(first_word, runs.starts, side="right") - 1
    own_starts = runs.starts - first_word[text]

    offsets = np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), _structs([own_starts, runs.lengths, runs.periods]))

    # Whole repeats, then the rest of a period, order length / period exactly.
    rest = (runs.lengths % runs.periods) / runs.periods
    order = np.lexsort((runs.periods, own_starts, -rest, -(runs.lengths // runs.periods), text))
    has = np.diff(offsets) > 0
    best = np.zeros(n_texts, np.int64)
    best[has] = order[offsets[:-1][has]]
    strongest = [np.where(has, np.append(c, 0)[best], 0) for c in (own_starts, runs.lengths, runs.periods)]

    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, runs.starts + runs.periods, 1)
    np.subtract.at(covered, runs.starts + runs.lengths, 1)
    kept = np.cumsum(covered[:-1]) == 0
    text_of = np.repeat(np.arange(n_texts), np.diff(first_word))
    collapsed = _joined(block, word_starts[kept], word_ends[kept], text_of[kept])
    return pa.StructArray.from_arrays([pa.array(np.diff(first_word), pa.int64()), lists, _structs(strongest, ~has), collapsed],
                                      names=["n_words", "runs", "strongest", "collapsed"])


_TYPE = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("strongest", _RUN), ("collapsed", pa.string())])


def run_structs(texts: pa.Array) -> pa.Array:
    return pa.chunked_array([_measure(b) for b in blocks(texts)], _TYPE).combine_chunks()


def periodic_runs(text: Column | str) -> Column:
    """Periodic runs of a text as one struct column.

    Words are runs of characters without white space, numbered from 0.  A run is a stretch of at
    least 24 words and three periods in which words one period apart are the same, as long
    as it can be, with its smallest period.  ``runs`` lists ``start``, ``length`` and ``period`` by start, then period;
    ``strongest`` is the run with most periods (ties: first start, then least period), null if there is none.
    ``collapsed`` keeps the first period of each run and the words outside runs, joined by single spaces.

    A null or empty text has no words, no runs and an empty ``collapsed``.  Texts are read whole, however long;
    one longer than a block is worked on alone.  Repeated rows give repeated results, an empty table gives no rows.
    Words count as the same if their 64-bit hashes are.
    """
    return F.arrow_udf(run_structs, RESULT)(text)
