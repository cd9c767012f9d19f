"""Language of a text by a bidirectional gated recurrent network over its bytes."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import sampled_texts
from tessera.llm.textblocks import LOWER, blocks, rolling_sums, substring_hashes, word_bounds

#: Longest byte sequence; longer words are read in parts of this length.
STEPS = 24
UNKNOWN = "und"
_AT_ONCE = 8192
_REMEMBERED = 1_500_000
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _initial(hidden: int, labels: int, rng: np.random.Generator) -> Weights:
    weights = {"out": rng.normal(0, 0.2, (2 * hidden, labels)), "bias": np.zeros(labels)}
    for way in ("on", "back"):
        # One row per byte and one for the bias of the gates; gates stand in the order update, reset, candidate.
        weights[f"{way}_in"] = rng.normal(0, 0.3, (256, 3 * hidden))
        weights[f"{way}_gates"] = rng.normal(0, 0.25, (hidden, 2 * hidden))
        weights[f"{way}_new"] = rng.normal(0, 0.25, (hidden, hidden))
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _read(weights: Weights, way: str, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (step, sequence, unit) along ``codes`` (step, sequence), in reading order of ``way``."""
    into, gates, new = (weights[f"{way}_{k}"] for k in ("in", "gates", "new"))
    h = np.zeros((codes.shape[1], len(new)), np.float32)
    states = np.empty((*codes.shape, len(new)), np.float32)
    n = len(new)
    for t in range(len(codes)) if way == "on" else range(len(codes) - 1, -1, -1):
        x = into.take(codes[t], axis=0)
        both = _sigmoid(x[:, : 2 * n] + h @ gates)
        update, reset = both[:, :n], both[:, n:]
        candidate = np.tanh(x[:, 2 * n :] + (reset * h) @ new)
        if keep is not None:
            keep.append((t, h, update, reset, candidate))
        h = h + update * (candidate - h)
        states[t] = h
    return states


def position_probabilities(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Probability of each language (first axis) at every step and sequence."""
    scores = weights["bias"][:, None]
    for way, part in zip(("on", "back"), np.split(weights["out"], 2), strict=True):
        scores = scores + part.T @ _read(weights, way, codes).reshape(codes.size, -1).T
    scores = np.exp(scores - scores.max(axis=0))
    return (scores / scores.sum(axis=0)).reshape(-1, *codes.shape)


def gradients(weights: Weights, codes: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all positions, and its gradients by backpropagation through time."""
    kept: dict[str, list] = {"on": [], "back": []}
    states = np.concatenate([_read(weights, way, codes, kept[way]) for way in kept], axis=2)
    scores = states @ weights["out"] + weights["bias"]
    scores -= scores.max(axis=2, keepdims=True)
    logs = scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))
    sequence = np.arange(codes.shape[1])
    loss = -float(logs[:, sequence, labels].mean())
    error = np.exp(logs)
    error[:, sequence, labels] -= 1
    error /= codes.size
    grads = {k: np.zeros_like(v) for k, v in weights.items()}
    grads["out"] = np.einsum("tbh,tbl->hl", states, error)
    grads["bias"] = error.sum(axis=(0, 1))
    into_states = error @ weights["out"].T
    n = len(weights["on_new"])
    used, which = np.unique(codes, return_inverse=True)
    one_hot = np.eye(len(used), dtype=np.float32)[which.ravel()]
    for way, part in (("on", into_states[..., :n]), ("back", into_states[..., n:])):
        gates, new = weights[f"{way}_gates"], weights[f"{way}_new"]
        later = np.zeros((codes.shape[1], n), np.float32)
        into = np.empty((*codes.shape, 3 * n), into_states.dtype)
        for t, h, update, reset, candidate in reversed(kept[way]):
            d = part[t] + later
            d_new = d * update * (1 - candidate**2)
            held = d_new @ new.T
            d_gates = np.concatenate([d * (candidate - h) * update * (1 - update), held * h * reset * (1 - reset)], axis=1)
            later = d * (1 - update) + held * reset + d_gates @ gates.T
            grads[f"{way}_new"] += (reset * h).T @ d_new
            grads[f"{way}_gates"] += h.T @ d_gates
            into[t] = np.concatenate([d_gates, d_new], axis=1)
        grads[f"{way}_in"][used] = one_hot.T @ into.reshape(codes.size, -1)
    return loss, grads


def train(words: list[bytes], labels: np.ndarray, n_labels: int, hidden: int = 12, rounds: int = 800, batch: int = 256,
          seed: int = 5) -> Weights:
    """Fit the network to labelled byte sequences, each batch of one length, with Adam."""
    rng = np.random.default_rng(seed)
    weights = _initial(hidden, n_labels, rng)
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    lengths = sorted(by_length)
    share = np.array([len(by_length[n]) for n in lengths], float)
    arrays = {n: (np.frombuffer(b"".join(words[i] for i in by_length[n]), np.uint8).reshape(-1, n).T,
                  labels[by_length[n]]) for n in lengths}
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for i in range(1, rounds + 1):
        codes, own = arrays[lengths[rng.choice(len(lengths), p=share / share.sum())]]
        chosen = rng.integers(0, len(own), batch)
        _, grads = gradients(weights, codes[:, chosen], own[chosen])
        rate = 0.01 * min(1.0, 2 * (1 - i / (rounds + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= (rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)).astype(np.float32)
    return weights


def _sequences(texts: pa.Array):
    """For each block: its lower-case bytes, and starts, ends and text of byte sequences: words with a space on both sides.

    Longer words are cut into parts.
    """
    for block in blocks(texts):
        data = LOWER[block.data]
        starts, ends, first = word_bounds(block)
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        while (long := ends - starts > STEPS - 2).any():
            starts = np.concatenate([starts, starts[long] + STEPS - 2])
            text_of = np.concatenate([text_of, text_of[long]])
            ends = np.concatenate([np.where(long, starts[: len(ends)] + STEPS - 2, ends), ends[long]])
        yield block, data, starts, ends, text_of


def _padded(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Sequences of one length as columns, between spaces."""
    codes = np.full((length + 2, len(starts)), 32, np.uint8)
    codes[1:-1] = data[starts + np.arange(length)[:, None]]
    return codes


#: Word scores by the key of their model; only the last one's are held.
_known: dict[str, tuple[np.ndarray, np.ndarray]] = {}


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, broadcast to the workers, and the languages that it knows."""

    weights: Broadcast | None
    languages: list[str]
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def predict(self, text: Column | str) -> Column:
        """Struct of ``lang_pred`` and ``score`` (0 to 1) of a text.

        The network gives every byte position a probability for each language; a text's are
        their means over all its words.  Each distinct word is read once and counted as often
        as it occurs.  Null and texts without a letter are ``und`` with score 0, as is every text if
        nothing was learned.
        """
        return F.arrow_udf(self._predict, "lang_pred string, score double")(text)

    def _word_sums(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Probabilities summed over the positions of distinct words; words of earlier batches are remembered."""
        keys, sums = _known.get(self.key, (np.zeros(0, np.uint64), np.zeros((0, len(self.languages)), np.float32)))
        if len(keys) > _REMEMBERED:
            keys, sums = keys[:0], sums[:0]
        place = np.searchsorted(keys, hashes)
        new = np.append(keys, np.uint64(0))[place] != hashes if len(keys) else np.ones(len(hashes), bool)
        if new.any():
            found = np.zeros((int(new.sum()), len(self.languages)), np.float32)
            weights = self.weights.value
            own_starts, lengths = starts[new], (ends - starts)[new]
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                for i in range(0, len(rows), _AT_ONCE):
                    part = rows[i : i + _AT_ONCE]
                    codes = _padded(data, own_starts[part], length)
                    found[part] = position_probabilities(weights, codes).sum(axis=1).T
            keys, sums = np.insert(keys, place[new], hashes[new]), np.insert(sums, place[new], found, axis=0)
            _known.clear()
            _known[self.key] = keys, sums
            place = np.searchsorted(keys, hashes)
        return sums[place]

    def _predict(self, texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for block, data, starts, ends, text_of in _sequences(texts):
            n = len(block.bounds) - 1
            letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
            lettered = letters[block.bounds[1:]] > letters[block.bounds[:-1]]
            for i in np.flatnonzero(~lettered).tolist():
                lettered[i] = any(c.isalpha() for c in texts[block.first + i].as_py() or "")
            pooled = np.zeros((n, max(len(self.languages), 1)))
            if self.weights is not None and len(starts):
                hashes, at, which = np.unique(substring_hashes(rolling_sums(data), starts, ends), return_index=True,
                                              return_inverse=True)
                sums = self._word_sums(data, starts[at], ends[at], hashes)
                for k in range(len(self.languages)):
                    pooled[:, k] = np.bincount(text_of, sums[which, k], n)
            total = pooled.sum(axis=1)
            known = lettered & (total > 0)
            best = pooled.argmax(axis=1)
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            scores.append(np.where(known, pooled.max(axis=1) / np.maximum(total, 1e-9), 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))],
                                          names=["lang_pred", "score"])


def _sampled_words(per_text: int):
    def sample(texts: pa.Array) -> pa.Array:
        out = []
        for block, data, starts, ends, text_of in _sequences(texts):
            hashes, at = np.unique(substring_hashes(rolling_sums(data), starts, ends) ^ text_of.astype(np.uint64),
                                   return_index=True)
            order = np.lexsort((hashes, text_of[at]))
            at = at[order]
            raw = data.tobytes()
            for part in np.split(at, np.searchsorted(text_of[at], np.arange(1, len(block.bounds) - 1))):
                out.append([raw[s:e] for s, e in zip(starts[part[:per_text]].tolist(), ends[part[:per_text]].tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.binary()))

    return F.arrow_udf(sample, "array<binary>")


def fit_language_model(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", texts_per_language: int = 400, words_per_text: int = 60) -> LanguageModel:
    """Train on a bounded sample: so many documents of each language, and so many distinct words of each.

    Words are chosen by hash from the whole text.  Rows without text or language teach nothing.
    ``docs`` must hold only rows that may be learned from.  An id counts once, however often it is
    repeated; of several languages the first by name counts.  Extra columns are ignored.
    """
    usable = docs.where(F.col(text_col).isNotNull())
    chosen = sampled_texts(usable, usable, id_col, text_col, lang_col, texts_per_language)
    rows = chosen.select("label", _sampled_words(words_per_text)("text").alias("words")).toArrow().to_pylist()
    languages = sorted({r["label"] for r in rows if r["words"]})
    if not languages:
        return LanguageModel(None, [])
    pairs = sorted((b" " + w + b" ", languages.index(r["label"])) for r in rows for w in r["words"])
    weights = train([w for w, _ in pairs], np.array([k for _, k in pairs]), len(languages))
    return LanguageModel(spark.sparkContext.broadcast(weights), languages)
