"""Pack tokenized documents into training sequences of one length with little padding."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.cutting_stock import solve
from tessera.llm.pieces import PieceEncoder
from tessera.llm.textblocks import blocks
from tessera.sources.tables import saved_table

#: Lengths are rounded up to this many tokens for planning, so that the histogram stays short.
STEP = 8
RANKED_AT_ONCE = 50_000

_encoders: dict[int, PieceEncoder] = {}


def _encoder(content: str) -> PieceEncoder:
    key = zlib.crc32(content.encode())
    if key not in _encoders:
        _encoders[key] = PieceEncoder(Tokenizer.from_str(content), with_space=False)
    return _encoders[key]


def token_pieces(text: Column | str, content: str, end_id: int, capacity: int) -> Column:
    """Cut a document's tokens into pieces of at most ``capacity``.

    ``content`` is the JSON of a tokenizer that drops white space; no special tokens
    are added but ``end_id``, which closes the document.  Returns an array of ``start``,
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and
    ``doc_tokens``.  Null counts as an empty text, whose only token is the end.
    """

    def cut(texts: pa.Array) -> pa.Array:
        rows, counts = [], [0]
        for block in blocks(texts):
            ids, n = _encoder(content).encode(block)
            ends = np.cumsum(n).tolist()
            for first, last in zip([0, *ends], ends, strict=False):
                tokens = np.append(ids[first:last], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(tokens), capacity):
                    piece = tokens[start : start + capacity]
                    rows.append((start, len(piece), zlib.crc32(piece.tobytes()), len(tokens)))
                counts.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        pieces = pa.StructArray.from_arrays([pa.array(c) for c in columns],
                                            names=["start", "length", "ids_crc32", "doc_tokens"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pieces)

    return F.arrow_udf(cut, "array<struct<start: long, length: long, ids_crc32: long, doc_tokens: long>>")(text)


def _slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which ranks of a length class go to which sequences: class, first rank, end, first sequence, sequences, place."""
    classes = np.array(sorted(histogram), np.int64)
    taken = np.zeros(len(classes), np.int64)
    slots, sequence = [], 0
    for pattern, n in solve(classes, [histogram[c] for c in classes.tolist()], capacity // STEP):
        place = 0
        for i in np.flatnonzero(pattern)[::-1]:
            k = int(pattern[i])
            slots.append((int(classes[i]), int(taken[i]), int(taken[i]) + k * n, sequence, n, place))
            taken[i] += k * n
            place += k
        sequence += n
    return slots


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Assign every token of every document to a place in sequences of at most ``capacity`` tokens.

    Documents longer than a sequence are cut at its length.  The histogram of piece
    lengths, at most ``capacity / 8`` classes, goes to the driver, where column generation finds
    patterns of lengths that fill a sequence.  Pieces are ranked within their class and
    take the patterns' places in that order; the rank is built from counts of hashed
    parts, so a class of any size spreads over tasks.

    Returns one row per piece: the id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Repeated rows are packed each.  An empty table gives no rows.
    ``capacity`` must be a multiple of 8.
    """
    pieces = saved_table(spark, docs.select(
        F.col(id_col).alias("id"), F.explode(token_pieces(text_col, tokenizer, end_id, capacity)).alias("p"))
        .select("id", "p.*").withColumn("size", F.ceil(F.col("length") / STEP).cast("int")))
    histogram = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    parts = max(1, math.ceil(sum(histogram.values()) / RANKED_AT_ONCE))
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("size", "part").count().select(
        "size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("size", "part").orderBy("id", "start", "ids_crc32", "doc_tokens")
    ranked = parted.join(offsets, ["size", "part"]).withColumn("rank", F.row_number().over(inside) - 1 + F.col("earlier"))

    slots = spark.createDataFrame(_slots(histogram, capacity), "class int, lo long, hi long, first long, n long, place long")
    placed = ranked.join(F.broadcast(slots), (F.col("size") == F.col("class")) & (F.col("rank") >= F.col("lo"))
                         & (F.col("rank") < F.col("hi")))
    step = F.col("rank") - F.col("lo")
    placed = placed.select("id", "start", "length", "ids_crc32", "doc_tokens",
                           (F.col("first") + step % F.col("n")).alias("sequence_id"),
                           (F.col("place") + F.floor(step / F.col("n"))).alias("place"))
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
