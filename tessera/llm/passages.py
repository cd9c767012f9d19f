"""Remove passages that texts share, by hashes of runs of consecutive pieces."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textblocks import (
    Block,
    blocks,
    rolling_code_sums,
    rolling_sums,
    substring_hashes,
    word_bounds,
)

#: Of so many words in a row without a mark, the one with the smallest hash begins a new piece.
WINDOW_WORDS = 8

_MARK = np.zeros(256, bool)
_MARK[list(b".!?,;:")] = True


def _pieces(block: Block) -> tuple[np.ndarray, ...]:
    """Word starts and hashes, the first word of each piece, and the first piece of each text; the last two with an end.

    Where a piece begins depends only on the few words around, so that copies of a passage are cut alike in any text.
    """
    starts, ends, first_word = word_bounds(block)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(len(block.bounds), np.int64)
    hashes = substring_hashes(rolling_sums(block.data), starts, ends)
    lines = np.concatenate([[0], np.cumsum(block.data == 10)])
    closed = _MARK[block.data[ends - 1]] | (lines[np.append(starts[1:], len(block.data))] > lines[ends])
    closed[first_word[1:][np.diff(first_word) > 0] - 1] = True
    begins = np.concatenate([[True], closed])
    if len(starts) >= WINDOW_WORDS:
        clause = np.cumsum(begins[:-1])
        whole = np.flatnonzero(clause[: 1 - WINDOW_WORDS] == clause[WINDOW_WORDS - 1 :])
        begins[whole + np.lib.stride_tricks.sliding_window_view(hashes, WINDOW_WORDS)[whole].argmin(axis=1)] = True
    first = np.flatnonzero(begins)
    return starts, hashes, first, np.searchsorted(first, first_word)


def _spans(block: Block, min_words: int) -> tuple[np.ndarray, ...]:
    """All spans: first piece, end, hash and text; then the pieces.

    A span is the shortest run of at least two pieces and ``min_words`` words from a piece on, or up to one.
    """
    starts, hashes, first, first_piece = _pieces(block)
    n = len(first) - 1
    text_of = np.repeat(np.arange(len(block.bounds) - 1), np.diff(first_piece))
    index = np.arange(n)
    onward = np.maximum(np.searchsorted(first, first[:-1] + min_words), index + 2)
    back = np.minimum(np.searchsorted(first, first[1:] - min_words, side="right") - 1, index - 1)
    right, left = onward <= first_piece[1:][text_of], back >= first_piece[:-1][text_of]
    both = np.unique(np.concatenate([index[right] * (n + 1) + onward[right], back[left] * (n + 1) + index[left] + 1]))
    begin, end = both // (n + 1), both % (n + 1)
    words = rolling_code_sums(hashes)
    return begin, end, substring_hashes(words, first[begin], first[end]), text_of[begin], (starts, first, first_piece)


def span_hashes(texts: pa.Array, min_words: int) -> pa.Array:
    """Distinct hashes of each text's spans."""
    lists = []
    for block in blocks(texts):
        _, _, hashes, text_of, _ = _spans(block, min_words)
        cuts = np.searchsorted(text_of, np.arange(1, len(block.bounds) - 1))
        lists += [np.unique(part).view(np.int64) for part in np.split(hashes, cuts)]
    return pa.array(lists, pa.list_(pa.int64()))


def without_spans(texts: pa.Array, found: pa.Array, min_words: int) -> pa.Array:
    """Each text without the pieces of spans in its list ``found`` or seen before in the text, and their number."""
    out, counts = [], []
    for block in blocks(texts):
        begin, end, hashes, text_of, (starts, first, first_piece) = _spans(block, min_words)
        dropped = np.zeros(len(first), np.int64)
        cuts = np.searchsorted(text_of, np.arange(len(block.bounds)))
        for i in range(len(block.bounds) - 1):
            own = slice(cuts[i], cuts[i + 1])
            _, earliest, which = np.unique(hashes[own], return_index=True, return_inverse=True)
            copied = earliest[which]
            again = copied < np.arange(len(copied))
            # A copy that overlaps the first one loses only what lies behind it.
            lost_from = np.where(again, np.maximum(begin[own], end[own][copied]), begin[own])
            listed = found[block.first + i].as_py()
            if listed:
                elsewhere = np.isin(hashes[own], np.array(listed, np.int64).view(np.uint64))
                lost_from[elsewhere] = begin[own][elsewhere]
                again |= elsewhere
            np.add.at(dropped, lost_from[again], 1)
            np.subtract.at(dropped, end[own][again], 1)
        gone = np.cumsum(dropped)[:-1] > 0
        # A piece reaches to the next one's first word, and the last one to the end of its text.
        piece_starts = starts[first[:-1]] if len(starts) else starts
        limits = np.append(piece_starts[1:], len(block.data))
        for i, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), (block.bounds[1:] - 1).tolist(), strict=True)):
            s, e = first_piece[i], first_piece[i + 1]
            lost = gone[s:e]
            counts.append(int(lost.sum()))
            if not counts[-1]:
                out.append(texts[block.first + i].as_py())
                continue
            kept = np.flatnonzero(~lost) + s
            parts = [block.data[a : piece_starts[s]].tobytes()]
            parts += [block.data[piece_starts[k] : min(limits[k], b)].tobytes() for k in kept.tolist()]
            out.append(b"".join(parts).decode().strip())
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int64())], names=["text", "n"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20,
                             count_col: str | None = None) -> DataFrame:
    """Remove every repeated passage but its first copy; the columns stay as they are.

    A passage is a run of pieces with at least ``min_words`` words in all.  Its first copy is
    the first in the text with the smallest id.  Pieces end at a stop mark, comma, colon,
    semicolon or line, and where words go on without any, at places that the words
    themselves fix.  So a repeated run of ``min_words`` + 29 words always holds a passage,
    with marks or without; up to a few words at its ends may stay.  White space between
    words on a line doesn't matter.  Shorter sentences that many texts share stay, and so does
    a text that is null or empty.  A text that is repeated as a whole becomes empty.  Rows
    with the same id, and rows without one, count as one document and don't take passages
    from each other.  ``count_col`` names a new column with the number of removed pieces.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    spans = docs.select(key.alias("doc"), F.explode(F.arrow_udf(
        lambda texts: span_hashes(texts, min_words), "array<long>")(text_col)).alias("span"))
    shared = spans.groupBy("span").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    later = (spans.join(shared.select("span", "first"), "span").where("doc > first")
             .groupBy("doc").agg(F.collect_set("span").alias("spans")))
    names = {c.lower() for c in docs.columns}
    fresh = [next(n for i in range(len(names) + 1) if (n := f"{stem}_{i}") not in names) for stem in ("doc", "spans", "left")]
    later = later.toDF(*fresh[:2])
    cleaned = F.arrow_udf(lambda texts, found: without_spans(texts, found, min_words), "text string, n long")
    joined = docs.join(later, key == F.col(fresh[0]), "left").withColumn(fresh[2], cleaned(F.col(text_col), F.col(fresh[1])))
    columns = [F.col(fresh[2]).getField("text").alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if count_col:
        columns.append(F.col(fresh[2]).getField("n").alias(count_col))
    return joined.select(columns)
