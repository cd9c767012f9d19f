"""Near-duplicate texts by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textblocks import LOWER, Block, blocks, ragged_indices, word_bounds
from tessera.llm.tiles import joined_labels, pair_ranges, tiled
from tessera.operators.graph import connected_components
from tessera.sources.tables import saved_table

SEED = 42
FINGERPRINT_BITS = 64
PAIRS_AT_ONCE = 4_000_000
#: Text whose shingles are hashed at once; each hash is spread to 64 bytes for a while.
HASHED_BYTES = 1 << 19


def _fingerprints(block: Block, shingle_words: int) -> np.ndarray:
    starts, ends, first_word = word_bounds(block)
    out = np.zeros(len(block.bounds) - 1, np.uint64)
    if not len(starts):
        return out
    # Words in lower case, each followed by one space.
    data, keep = LOWER[block.data], np.zeros(len(block.data), bool)
    data[ends] = 32
    keep[ragged_indices(starts, ends - starts + 1)] = True
    text = data[keep].tobytes()
    word_ends = np.cumsum(ends - starts + 1) - 1
    word_starts = word_ends - (ends - starts)

    n_words = np.diff(first_word)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    heads = ragged_indices(first_word[:-1], n_shingles)
    tails = heads + np.repeat(np.minimum(n_words, shingle_words), n_shingles) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[s:e], SEED) for s, e in
                       zip(word_starts[heads].tolist(), word_ends[tails].tolist(), strict=True)], np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    full = np.flatnonzero(n_shingles)
    counts = np.add.reduceat(bits, (np.cumsum(n_shingles) - n_shingles)[full], axis=0, dtype=np.int32)
    packed = np.packbits(counts * 2 > n_shingles[full, None], axis=1, bitorder="little")
    out[full] = packed.view("<u8").ravel()
    return out


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """64-bit SimHash of a text as a long.

    Words are runs without white space with A-Z in lower case; each run of
    ``shingle_words`` words, repeats included, is hashed with XXH64, and a bit is set
    if it is set in over half of the hashes.  A text with fewer words is hashed as a
    whole; a text without words, and null, gives 0.
    """

    def hashed(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(b, shingle_words) for b in blocks(texts, HASHED_BYTES)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return F.arrow_udf(hashed, "long")(text)


def _links(radius: int):
    def compare(rows: pa.Table) -> pa.Table:
        pair, side, node = (rows[c].to_numpy() for c in ("pair", "side", "node"))
        bits = node.view(np.uint64)
        ones = np.bitwise_count(bits).astype(np.int64)
        order = np.lexsort((ones, side, pair))
        pair, side, node, bits, ones = pair[order], side[order], node[order], bits[order], ones[order]
        start, end = pair_ranges(pair, side)
        # Within a range rows stand by population count: tiles of equal count that differ by more
        # than the radius can't hold a pair and are skipped.
        place = np.concatenate([[0], np.cumsum((pair[1:] != pair[:-1]) | (side[1:] != side[:-1]))]) * 256 + ones
        base = place[np.minimum(start, len(place) - 1)] // 256 * 256
        low = np.searchsorted(place, base + np.maximum(ones - radius, 0))
        high = np.searchsorted(place, base + ones + radius, side="right")
        start = np.maximum(start, low)
        lengths = np.maximum(np.minimum(end, high) - start, 0)
        label = np.arange(len(node))
        total = np.cumsum(lengths)
        first = 0
        while first < len(lengths):
            last = max(first + 1, int(np.searchsorted(total, total[first] - lengths[first] + PAIRS_AT_ONCE, "right")))
            b = ragged_indices(start[first:last], lengths[first:last])
            a = np.repeat(np.arange(first, last), lengths[first:last])
            near = np.bitwise_count(bits[a] ^ bits[b]) <= radius
            label = joined_labels(label, a[near], b[near])
            first = last
        linked = np.flatnonzero(label != np.arange(len(node)))
        return pa.table({"a": node[linked], "b": node[label[linked]]})

    return compare


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns one row per row of ``docs``: the id column, ``fingerprint`` (long) and
    ``component_id``, the smallest id in the group.  The search is exact.  Equal
    fingerprints are one node, so copies cost nothing.  Two fingerprints within the
    radius agree on at least one of ``radius + 1`` blocks of bits; those that agree on
    a block are compared in tiles with exclusive-or and bit counts.  Rows without text
    share the fingerprint 0; a null id never becomes a component id unless all ids of
    the group are null.
    """
    prints = saved_table(spark, docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("node")))
    nodes = prints.groupBy("node").agg(F.min("id").alias("id"))
    edges = [FINGERPRINT_BITS * i // (radius + 1) for i in range(radius + 2)]
    keys = F.array(*(F.xxhash64(F.lit(lo), F.shiftrightunsigned("node", lo).bitwiseAND((1 << (hi - lo)) - 1))
                     for lo, hi in zip(edges, edges[1:], strict=False)))
    rows = nodes.select("node", F.explode(keys).alias("bucket"))
    work = tiled(rows)
    links = work.groupBy("task_group").applyInArrow(_links(radius), "a long, b long")
    labels = connected_components(spark, links)
    classes = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    named = classes.join(smallest, "component").select("node", "component_id")
    return prints.join(named, "node").select(F.col("id").alias(id_col), F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id, with all its columns.

    Rows that share an id count as different texts unless their texts are equal.  A hash of
    the text takes the place of a null id.
    """
    names = {c.lower() for c in docs.columns}
    key = next(n for i in range(len(names) + 1) if (n := f"row_key_{i}") not in names)
    digest = F.xxhash64(text_col)
    keyed = docs.withColumn(key, F.struct(F.coalesce(F.col(id_col).cast("long"), digest).alias("id"), digest.alias("text")))
    groups = near_duplicate_groups(spark, keyed, key, text_col, shingle_words, radius)
    first = groups.where(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns)
