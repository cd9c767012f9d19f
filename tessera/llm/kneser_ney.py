"""Interpolated modified Kneser-Ney language model on word pairs.

Spark counts the pairs of the training texts by ranges of context hashes.  Every
range becomes a few sorted hash arrays in the shared folder, which the workers
that score texts map into memory.  Model size follows the corpus; the driver only
sees file names and a few totals per range.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hasharrays import SortedArrays, write_sorted
from tessera.llm.textblocks import LOWER, Block, blocks, mix, rolling_sums, substring_hashes, word_bounds
from tessera.sources.tables import output_path

START, END = np.uint64(1), np.uint64(2)  # stand for the begin and the end of a text
TOKENS_AT_ONCE = 1_000_000
COUNTED_AT_ONCE = 2_000_000


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-case words and its end, and the number of tokens per text."""
    data = LOWER[block.data]
    starts, ends, first_word = word_bounds(block)
    n = np.diff(first_word) + 1
    tokens = np.full(int(n.sum()), END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(n) - 1] = False
    tokens[inner] = substring_hashes(rolling_sums(data), starts, ends)
    return tokens, n


def _contexts(tokens: np.ndarray, n: np.ndarray) -> np.ndarray:
    before = np.concatenate([[START], tokens[:-1]])
    before[np.cumsum(n) - n] = START
    return before


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(contexts * np.uint64(0xD6E8FEB86659FD93) + words)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((mix(keys) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _groups(texts: pa.Array, at_once: int = TOKENS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of whole texts, about ``at_once`` at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for block in blocks(texts):
        held.append(_tokens(block))
        if sum(len(t) for t, _ in held) >= at_once:
            yield np.concatenate([t for t, _ in held]), np.concatenate([n for _, n in held])
            held = []
    if held:
        yield np.concatenate([t for t, _ in held]), np.concatenate([n for _, n in held])


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the place of one row of each, and sums of the values by key."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])) if len(keys) else order
    return keys[order][new], order[new], *(np.add.reduceat(v[order], new) if len(keys) else v for v in values)


def _blobs(shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per shard with the shard's part of each column as bytes."""
    order = np.argsort(shard, kind="stable")
    found, first = np.unique(shard[order], return_index=True)
    cuts = [*first.tolist(), len(order)]
    parts = [[c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)] for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(p, pa.binary()) for p in parts)],
                                      names=["shard", "x", "y", "z"][: 1 + len(columns)])


def _joined(rows: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), dtype)


def _count_pairs(shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, n in _groups(batch.column(0), COUNTED_AT_ONCE):
                contexts = _contexts(tokens, n)
                _, at, counts = _summed(_pair_keys(contexts, tokens), np.ones(len(tokens), np.int64))
                # In order of their contexts the repeated context hashes take little room once compressed.
                order = np.argsort(contexts[at])
                at, counts = at[order], counts[order]
                yield _blobs(_shard(contexts[at], shards), contexts[at], tokens[at], counts)

    return count


def _times(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=5)[1:5].tolist()


def _store_pairs(folder: str, shards: int):
    """Write the arrays of one range of contexts; return their names and, by range of words, each word's counts."""

    def store(rows: pa.Table) -> pa.Table:
        contexts, words, counts = (_joined(rows, c, t) for c, t in (("x", np.uint64), ("y", np.uint64), ("z", np.int64)))
        keys, at, counts = _summed(_pair_keys(contexts, words), counts)
        contexts, words = contexts[at], words[at]
        once = counts == 1
        files = [write_sorted(folder, keys[once]), write_sorted(folder, keys[~once], counts[~once])]
        tests = (once, counts == 2, counts > 2)
        heads, _, *sums = _summed(contexts, counts, *(t.astype(np.int64) for t in tests))
        files.append(write_sorted(folder, heads, *sums))
        words, _, uses, before = _summed(words, counts, np.ones(len(words), np.int64))
        blobs = pa.Table.from_batches([_blobs(_shard(words, shards), words, uses, before)])
        head = pa.table({"shard": rows["shard"][:1], "x": pa.nulls(1, pa.binary()), "y": pa.nulls(1, pa.binary()),
                         "z": pa.nulls(1, pa.binary()), "files": [files], "totals": [_times(counts)]})
        return pa.concat_tables([head, blobs], promote_options="default")

    return store


def _store_words(folder: str):
    """Write the word arrays of one range of words; rows that name pair arrays pass through."""

    def store(rows: pa.Table) -> pa.Table:
        named = rows["files"].is_valid()
        out = [rows.filter(named).select(["shard", "files", "totals"])]
        rows = rows.filter(pc.invert(named))
        if len(rows):
            words, uses, before = (_joined(rows, c, t) for c, t in (("x", np.uint64), ("y", np.int64), ("z", np.int64)))
            words, _, uses, before = _summed(words, uses, before)
            totals = [int(uses.sum()), len(words), int(before.sum()), *_times(before), int((before > 2).sum())]
            out.append(pa.table({"shard": rows["shard"][:1], "files": [[write_sorted(folder, words, uses, before)]],
                                 "totals": [totals]}))
        return pa.concat_tables(out, promote_options="default")

    return store


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.75, 1.0])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


@dataclass(frozen=True)
class PairModel:
    """File names of the hash arrays by range, and the totals that probabilities need."""

    shards: int
    pair_files: dict[int, list[str]]
    word_files: dict[int, list[str]]
    n_tokens: int
    n_words: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_backoff: float

    def score(self, text: Column | str) -> Column:
        """Struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of a text.

        Tokens are the lower-case words and one end.  ``score`` is the model's log10
        probability; ``base_score`` that of add-one smoothed single tokens.  Null counts as
        an empty text, which has its end as only token.
        """
        return F.arrow_udf(lambda texts: _score(self, texts),
                           "n_tokens long, n_known long, base_score double, score double")(text)


_open: dict[str, SortedArrays] = {}


def _arrays(path: str, columns: int) -> SortedArrays:
    if path not in _open:
        _open[path] = SortedArrays(path, columns)
    return _open[path]


def _by_shard(shards: int, owners: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    shard = _shard(owners, shards)
    order = np.argsort(shard, kind="stable")
    found, first = np.unique(shard[order], return_index=True)
    for i, rows in zip(found.tolist(), np.split(order, first[1:]), strict=True):
        yield i, rows


def _word_probabilities(model: PairModel, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Use count of each distinct word and its lower-order probability."""
    uses, before = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for shard, rows in _by_shard(model.shards, words):
        for path in model.word_files.get(shard, []):
            table = _arrays(path, 3)
            at, known = table.find(words[rows])
            uses[rows[known]], before[rows[known]] = table.values[0][at[known]], table.values[1][at[known]]
    kept = before - model.word_discounts[np.minimum(before, 3)]
    return uses, kept / max(model.n_pairs, 1) + model.word_backoff / (model.n_words + 1)


def _pair_probabilities(model: PairModel, keys: np.ndarray, contexts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of distinct pairs, given the lower-order probability of their second words."""
    out = lower.copy()
    for shard, rows in _by_shard(model.shards, contexts):
        if shard not in model.pair_files:
            continue
        once, more, heads = (_arrays(p, n) for p, n in zip(model.pair_files[shard], (1, 2, 5), strict=True))
        at, known = heads.find(contexts[rows])
        rows, at = rows[known], at[known]
        total, *kinds = (v[at].astype(np.float64) for v in heads.values)
        counts = once.find(keys[rows])[1].astype(np.int64)
        at, found = more.find(keys[rows])
        counts[found] = more.values[0][at[found]]
        backoff = sum(d * k for d, k in zip(model.pair_discounts[1:], kinds, strict=True))
        out[rows] = (counts - model.pair_discounts[np.minimum(counts, 3)] + backoff * lower[rows]) / total
    return out


def _score(model: PairModel, texts: pa.Array) -> pa.Array:
    parts = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2]
    for tokens, n in _groups(texts):
        first = np.cumsum(n) - n
        contexts = _contexts(tokens, n)
        words, word_of = np.unique(tokens, return_inverse=True)
        uses, lower = _word_probabilities(model, words)
        keys, at, pair_of = np.unique(_pair_keys(contexts, tokens), return_index=True, return_inverse=True)
        pairs = _pair_probabilities(model, keys, contexts[at], lower[word_of[at]])
        base = np.log10((uses + 1) / (model.n_tokens + model.n_words + 1))
        parts.append([n, np.add.reduceat((uses > 0)[word_of].astype(np.int64), first),
                      np.add.reduceat(base[word_of], first), np.add.reduceat(np.log10(pairs)[pair_of], first)])
    columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
    return pa.StructArray.from_arrays(columns, names=["n_tokens", "n_known", "base_score", "score"])


def train(spark: SparkSession, docs: DataFrame, text_col: str = "text") -> PairModel:
    """Count all texts of ``docs`` and store the model below the shared folder.

    An empty table gives a model that knows no word.
    """
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = output_path(spark, "pair-models", uuid.uuid4().hex)
    blobs = "shard long, x binary, y binary, z binary"
    ranges = (
        docs.select(text_col).mapInArrow(_count_pairs(shards), blobs)
        .groupBy("shard").applyInArrow(_store_pairs(folder, shards), f"{blobs}, files array<string>, totals array<long>")
        .groupBy("shard").applyInArrow(_store_words(folder), "shard long, files array<string>, totals array<long>")
    ).collect()  # two short rows for each range
    pairs = [r for r in ranges if len(r.files) == 3]
    words = [r for r in ranges if len(r.files) == 1]
    times = np.sum([r.totals for r in pairs], axis=0) if pairs else np.zeros(4, int)
    totals = np.sum([r.totals for r in words], axis=0) if words else np.zeros(8, int)
    n_tokens, n_words, n_pairs, *word_times, many = totals.tolist()
    discounts = _discounts(*word_times)
    backoff = float(discounts[1:] @ [word_times[0], word_times[1], many]) / n_pairs if n_pairs else 1.0
    return PairModel(shards, {r.shard: r.files for r in pairs}, {r.shard: r.files for r in words}, n_tokens, n_words,
                     n_pairs, _discounts(*times.tolist()), discounts, backoff)
