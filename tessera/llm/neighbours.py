"""Text quality by the labels of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import sampled_texts
from tessera.llm.textblocks import Block, blocks, rolling_sums, substring_hashes, word_bounds

PAIR_TERMS = 1024
WORD_TERMS = 4  # repeats the word before, all capitals, ends with a sign, has no letter or digit
TERMS = PAIR_TERMS + WORD_TERMS

_PAIR_TERM = np.random.default_rng(11).integers(0, PAIR_TERMS, 65536)
_SIGN = np.ones(256, bool)
_SIGN[[*range(33), *range(48, 58), *range(65, 91), *range(97, 123), *range(127, 256)]] = False

# Counts of capitals, small letters, and digits or bytes beyond ASCII, side by side in one number.
_LANE = 21
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91], _KINDS[97:123] = 1, 1 << _LANE
_KINDS[[*range(48, 58), *range(128, 256)]] = 1 << 2 * _LANE


def _terms(block: Block) -> np.ndarray:
    """Square roots of term frequencies, a row per text: hashed pairs of bytes, then traits of words."""
    data, bounds = block.data, block.bounds
    terms = _PAIR_TERM[data[:-1].astype(np.uint16) << 8 | data[1:]]
    rows = np.zeros((len(bounds) - 1, TERMS))
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        rows[i, :PAIR_TERMS] = np.bincount(terms[a : b - 1], minlength=PAIR_TERMS)
    rows[:, :PAIR_TERMS] /= np.diff(bounds)[:, None]

    starts, ends, first = word_bounds(block)
    if len(starts):
        hashes = substring_hashes(rolling_sums(data), starts, ends)
        kinds = np.concatenate([[0], np.cumsum(_KINDS[data])])
        kinds = kinds[ends] - kinds[starts]
        upper, lower = kinds & (1 << _LANE) - 1, kinds >> _LANE & (1 << _LANE) - 1
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
        for i, trait in enumerate((again, (upper > 1) & (lower == 0), _SIGN[data[ends - 1]], kinds == 0)):
            total = np.concatenate([[0], np.cumsum(trait)])
            rows[:, PAIR_TERMS + i] = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
    return np.sqrt(rows).astype(np.float32)


def _term_lists(texts: pa.Array) -> pa.Array:
    rows = np.concatenate([np.zeros((0, TERMS), np.float32), *(_terms(b) for b in blocks(texts))])
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * TERMS, pa.array(rows.ravel()))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class NeighbourVote:
    """Labelled vectors and the projection to their space, broadcast to the workers."""

    model: Broadcast | None
    neighbours: int

    def score(self, text: Column | str) -> Column:
        """Share of label 1 among the nearest labelled documents, weighted by similarity: 0 to 1.

        Compares each text with all labelled vectors in blocks.  Null counts as an empty text.  A
        model without labelled documents gives 0.5.
        """
        return F.arrow_udf(lambda texts: pa.array(self._vote(texts)), "double")(text)

    def _vote(self, texts: pa.Array) -> np.ndarray:
        if self.model is None:
            return np.full(len(texts), 0.5)
        centre, space, vectors, labels = self.model.value
        k = min(self.neighbours, len(labels))
        scores = [np.zeros(0)]
        for block in blocks(texts):
            cosines = _unit((_terms(block) - centre) @ space) @ vectors.T
            # Texts as similar as the last of the nearest vote too.
            last = np.partition(cosines, len(labels) - k, axis=1)[:, len(labels) - k]
            text, voter = np.nonzero(cosines >= last[:, None])
            # Weights fall steeply, so that near copies of labelled documents decide.
            weights = np.exp(20 * (cosines[text, voter].astype(np.float64) - 1)) + 1e-12
            n = len(cosines)
            scores.append(np.minimum(np.bincount(text, weights * labels[voter], n) / np.bincount(text, weights, n), 1.0))
        return np.concatenate(scores)


def fit_neighbour_vote(spark: SparkSession, docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                       text_col: str = "text", per_label: int = 1500, dimensions: int = 48,
                       neighbours: int = 15) -> NeighbourVote:
    """Place at most ``per_label`` labelled documents of each label (0 and 1) in a latent-semantic space.

    Terms are hashed pairs of bytes and traits of words.  The space is that of the largest
    singular values of the sample's centred term matrix.  The sample's term vectors, 4 KB
    each, go to the driver; ``labels`` must hold only rows that may be learned from.

    An id counts once, however often it is repeated; of several labels the smaller one counts.  Labels
    without a document teach nothing.  Texts are read whole, a null text as empty, and extra columns are ignored.
    """
    chosen = sampled_texts(docs, labels.where(F.col(label_col).isin(0, 1)), id_col, text_col, label_col, per_label)
    rows = chosen.select("label", F.arrow_udf(_term_lists, "array<float>")("text").alias("terms")).toArrow()
    if not len(rows):
        return NeighbourVote(None, neighbours)
    terms = rows["terms"].combine_chunks().flatten().to_numpy().reshape(-1, TERMS)
    centre = terms.mean(axis=0)
    _, directions = np.linalg.eigh((terms - centre).T @ (terms - centre))
    space = np.ascontiguousarray(directions[:, ::-1][:, :dimensions]).astype(np.float32)
    labels_of = rows["label"].to_numpy().astype(np.float64)
    model = (centre, space, _unit((terms - centre) @ space), labels_of)
    return NeighbourVote(spark.sparkContext.broadcast(model), neighbours)
