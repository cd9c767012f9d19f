"""SentencePiece models of the merging kind: texts to piece ids, and back.

The pieces of a text are the only sequence in which each piece, and each pair of neighbours,
is what merging makes of its own characters.  So every prefix has one possible last piece,
found from the pieces that end there and the last piece of the prefix before it.
"""

from __future__ import annotations

import codecs
import math
import zlib
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.textblocks import blocks, mix, ragged_indices, rolling_code_sums, substring_hashes

SPACE = "▁"

#: Words and tested pairs remembered by one worker; beyond it they are forgotten, which only costs time.
REMEMBERED = 1_000_000
PAIRS = 500_000

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


class Spelling:
    """A byte string for each id."""

    def __init__(self, spelled: list[bytes]):
        self.sizes = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def joined(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The spelled ids of each list, where ``ends`` holds the end of every list in ``ids``."""
        sizes = self.sizes[ids]
        whole = self.bytes[ragged_indices(self.starts[ids], sizes)].tobytes()
        total = np.concatenate([[0], np.cumsum(sizes)])
        return (whole[a:b] for a, b in pairwise(total[np.concatenate([[0], ends])].tolist()))


class MergeHistory:
    """What merging does to the characters of one piece: the scores of its merges, and its outer parts before each."""

    def __init__(self, piece: str, scores: dict[str, float]):
        parts = list(piece)
        self.scores: list[float] = []
        self.first, self.last = [parts[0]], [parts[-1]]
        while len(parts) > 1:
            score, at = max((scores.get(a + b, -math.inf), -i) for i, (a, b) in enumerate(pairwise(parts)))
            if score == -math.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            self.scores.append(score)
            self.first.append(parts[0])
            self.last.append(parts[-1])
        #: Whether the characters end up as this piece.
        self.whole = len(parts) == 1
        self.scores.append(-math.inf)


class PieceBpe:
    """Encoder and decoder of one model."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        if self.library.normalize(" a  b") != f"{SPACE * 2}a{SPACE * 2}b" or any(map(self.library.is_unused, ids)):
            raise ValueError("only models that keep all white space, add one space in front and use all pieces are supported")
        names = [self.library.id_to_piece(i) for i in ids]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in ids]
        self.ids = {names[i]: i for i in ids if not special[i]}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        self._decimals = Spelling([b"%d," % i for i in ids])
        self._texts = Spelling([self._surface(i, names[i]) for i in ids])
        self._silent = np.array([self.library.is_control(i) for i in ids])
        self._spaced = np.array([not s and n.startswith(SPACE) for s, n in zip(special, names, strict=True)])

        characters = sorted(set("".join(self.ids)))
        self.histories = {piece: MergeHistory(piece, self.scores) for piece in {*self.ids, *characters}}
        self.automaton = ahocorasick.Automaton()
        for piece, history in self.histories.items():
            if history.whole:
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        # Characters by number, and which of them stand side by side in a piece; 0 is any other character.
        self.number = np.zeros(0x110000, np.uint16)
        self.number[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.joins = np.zeros((len(characters) + 1,) * 2, bool)
        for piece in self.ids:
            n = self.number[[ord(c) for c in piece]]
            self.joins[n[:-1], n[1:]] = True
        self.pairs: dict[tuple[str, str], bool] = {}
        self._forget()

    def _surface(self, piece_id: int, name: str) -> bytes:
        if self.library.is_control(piece_id):
            return b""
        if self.library.is_byte(piece_id):
            return bytes([int(name[3:5], 16)])
        return (self.library.decode([piece_id]) if self.library.is_unknown(piece_id) else name.replace(SPACE, " ")).encode()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.found = np.zeros(0, np.uint32)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives these two pieces.

        The merges inside the two run in the order of their scores, ties from the left.  The pieces stay apart
        unless the parts that touch make a better piece than the next merge on either side.
        """
        a, b = self.histories[left], self.histories[right]
        i = j = 0
        while True:
            across = self.scores.get(a.last[i] + b.first[j])
            if across is not None and across > a.scores[i] and across >= b.scores[j]:
                return False
            if a.scores[i] == b.scores[j] == -math.inf:
                return True
            if a.scores[i] >= b.scores[j]:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of characters that a text holds between two places where no piece can lie across."""
        last: list[str | None] = [None] * len(word)
        pairs = self.pairs
        for at, (piece, size) in self.automaton.iter(word):
            if last[at] is None:
                if size <= at:
                    pair = (last[at - size], piece)
                    apart = pairs.get(pair)
                    if apart is None:
                        apart = pairs[pair] = self._stay_apart(*pair)
                    if not apart:
                        continue
                last[at] = piece
        ids, end = [], len(word)
        while end:
            piece = last[end - 1] or word[end - 1]
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        encoded = [self.encode_word(w) for w in words]
        n = np.array([len(e) for e in encoded], np.int64)
        at = len(self.found) + np.cumsum(n) - n
        self.found = np.concatenate([self.found, np.array([i for e in encoded for i in e], np.uint32)])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.n = (np.insert(old, place, new) for old, new in
                                      ((self.keys, keys), (self.at, at), (self.n, n)))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some texts after another, and the end of each text's ids; null counts as empty."""
        for block in blocks(texts):
            part = [self.library.normalize(t) if t else "" for t in texts.slice(block.first, block.last - block.first).to_pylist()]
            whole = "".join(part)
            bounds = np.concatenate([[0], np.cumsum([len(t) for t in part])]).astype(np.int64)
            codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
            number = self.number[codes]
            cut = np.ones(len(codes) + 1, bool)
            cut[1:-1] = ~self.joins[number[:-1], number[1:]]
            cut[bounds] = True
            edges = np.flatnonzero(cut)
            starts, ends = edges[:-1], edges[1:]
            keys, at, where = np.unique(substring_hashes(rolling_code_sums(mix(codes.astype(np.uint64) + np.uint64(1))), starts, ends),
                                        return_index=True, return_inverse=True)
            if len(self.keys) > REMEMBERED:
                self._forget()
            row = np.searchsorted(self.keys, keys)
            new = np.append(self.keys, np.uint64(0))[row] != keys
            if new.any():
                self._learn(keys[new], [whole[s:e] for s, e in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
                row = np.searchsorted(self.keys, keys)
            row = row[where]
            total = np.concatenate([[0], np.cumsum(self.n[row])])
            yield self.found[ragged_indices(self.at[row], self.n[row])], total[np.searchsorted(starts, bounds[1:])]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each list of ids; bytes that form no character become U+FFFD each."""
        texts = [b.decode(errors="replace_each_byte") for b in self._texts.joined(ids, ends)]
        # The space put in front of a text isn't part of it.
        spoken = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        first = spoken[np.searchsorted(spoken, np.concatenate([[0], ends[:-1]]))]
        spaced = (first < ends) & np.append(self._spaced[ids], False)[first]
        return [t[1:] if s else t for t, s in zip(texts, spaced.tolist(), strict=True)]

    def decimals(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The ids of each list as decimal numbers with commas between them."""
        return (b[:-1] for b in self._decimals.joined(ids, ends))


_loaded: dict[int, PieceBpe] = {}


def loaded(model: bytes) -> PieceBpe:
    """The codec of a model, built once per worker."""
    key = zlib.crc32(model)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceBpe(model)
    return _loaded[key]


def encode(text: Column | str, model: bytes) -> Column:
    """Piece ids of a text, an array of ints; a null or empty text has none.

    ``model`` is the content of a model file.  The ids are those of the sentencepiece library without begin and end.
    Characters outside the vocabulary become the ids of their bytes, and names of control pieces are ordinary text.
    Texts are read whole, however long.  Repeated rows give repeated results.
    """

    def ids(texts: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(found.astype(np.int32)))
                 for found, ends in loaded(model).encode(texts)]
        return pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """Text of an array of piece ids; null and an empty array give an empty text, null ids are left out.

    Control pieces leave nothing, so the bytes around them join.  Bytes that form no character become U+FFFD each."""

    def texts(lists: pa.Array) -> pa.Array:
        counts = np.array([len(x) if x is not None else 0 for x in lists.to_pylist()], np.int64)
        return pa.array(loaded(model).decode(lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(counts)), pa.string())

    return F.arrow_udf(texts, "string")(F.filter(ids, lambda i: i.isNotNull()))
