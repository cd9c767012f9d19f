"""Quality rules on repetition: how much of a text lies inside n-grams and lines that it repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.textblocks import Block, blocks, mix, rolling_sums, substring_hashes, word_bounds

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: n-gram length in words -> largest share of a text's word characters that repeats may cover.
MAX_SHARE = {2: 0.60, 3: 0.45, 5: 0.30, 8: 0.25, 10: 0.20}
#: Largest share of a text's characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.30

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ngram_share double, line_share double, repetitive boolean")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between neighbouring bounds; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _later(keys: np.ndarray) -> np.ndarray:
    """Which keys have occurred before."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order][1:] == keys[order][:-1]
    return out


def covered_words(words: np.ndarray, text_of: np.ndarray, n: int) -> np.ndarray:
    """Words inside an n-gram that its own text holds at least twice, the first occurrence included."""
    covered = np.zeros(len(words) + 1, np.int32)
    if len(words) >= n:
        count = len(words) - n + 1
        rolled = np.zeros(count, np.uint64)
        for i in range(n):
            rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + words[i : i + count]
        whole = np.flatnonzero(text_of[:count] == text_of[n - 1 :])
        found = whole[_repeated(mix(rolled[whole] + mix(text_of[whole].astype(np.uint64))))]
        covered[found] += 1
        np.subtract.at(covered, found + n, 1)
    return np.cumsum(covered[:-1]) > 0


def _measure(block: Block) -> dict[str, np.ndarray]:
    data, bounds = block.data, block.bounds
    starts, ends, first_word = word_bounds(block)
    sums = rolling_sums(data)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first_word))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = characters[ends] - characters[starts]
    words = substring_hashes(sums, starts, ends)
    word_chars = _sums(chars, first_word)
    out = {"n_words": np.diff(first_word), "word_chars": word_chars, "n_symbols": _sums(SYMBOLS[data], bounds)}

    # Every text ends with a newline, so lines are the ranges between newlines.
    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_text = np.searchsorted(bounds, line_starts, side="right") - 1
    again = _later(mix(substring_hashes(sums, line_starts, line_ends) + mix(line_text.astype(np.uint64))))
    first_line = np.searchsorted(line_text, np.arange(len(bounds)))
    out["n_dup_lines"] = _sums(again, first_line)
    out["line_share"] = _sums(again * (characters[line_ends] - characters[line_starts]), first_line) / np.maximum(
        characters[bounds[1:]] - characters[bounds[:-1]], 1)

    worst = np.zeros(len(bounds) - 1)
    repetitive = out["line_share"] > MAX_LINE_SHARE
    for n, limit in MAX_SHARE.items():
        covered = covered_words(words, text_of, n)
        if n == 3:
            out["n_repeat_words"] = _sums(covered, first_word)
        share = _sums(chars * covered, first_word) / np.maximum(word_chars, 1)
        worst = np.maximum(worst, share)
        repetitive |= share > limit
    out["ngram_share"], out["repetitive"] = worst, repetitive
    return out


def repetition_struct(texts: pa.Array) -> pa.Array:
    parts = [_measure(b) for b in blocks(texts)]
    names = [x.split()[0] for x in RESULT.split(", ")]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[n] for p in parts]) if parts else [], type=kind) for n, kind in
         zip(names, [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()], strict=True)], names=names)


def repetition(text: Column | str) -> Column:
    """Repetition measures of a text as one struct column.

    Words are runs without white space.  For n-grams of several lengths a rolling
    hash finds those that occur at least twice in the text; ``ngram_share`` is the
    largest share of word characters that they cover and ``line_share`` that of
    lines equal to an earlier one.  ``repetitive`` is true if a share passes its
    limit in ``MAX_SHARE`` or ``MAX_LINE_SHARE``.  A null or empty text has zero
    words, zero shares and isn't repetitive.
    """
    return F.arrow_udf(repetition_struct, RESULT)(text)
