"""Encode texts with a tokenizer whose result depends only on short pieces of the text.

White space never joins two words into one token, so each distinct piece of a batch
is encoded once and its ids are copied to wherever the piece stands.  The ids equal
those of encoding the whole text.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.textblocks import IS_SPACE, Block, ragged_indices, rolling_sums, substring_hashes, word_bounds

#: Pieces remembered from batch to batch by one worker; beyond it memory starts afresh, which only costs time.
REMEMBERED = 1_500_000
_AT_ONCE = 20_000

SPACE = "\u0120"  # the character for the space in byte-level vocabularies

# The UTF-8 forms of white space outside ASCII.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode().rjust(3, b"\0"), "big") for c in
                         (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def plain_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as in ``word_bounds``, cut where a plain letter is followed by a sign, digit or apostrophe.

    A bar doesn't cut, since the names of special tokens end with one and a letter.
    """
    starts, ends, _ = word_bounds(block)
    data = block.data
    sign = ~_LETTER[data] & (data < 0x80) & ~IS_SPACE[data] & (data != ord("|"))
    cuts = np.flatnonzero(_LETTER[data[:-1]] & sign[1:]) + 1
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, block.bounds)


def words_with_space(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text before each run of white space: first bytes, ends, and each text's first piece.

    A run that follows white space of another kind isn't cut off from it.  There are also
    cuts where a plain letter is followed by another ASCII character than a letter.
    """
    data, bounds = block.data, block.bounds
    space = IS_SPACE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1] & ((data[:-1] > 0x20) | (data[:-1] < 0x09))
    wide = np.flatnonzero(cut & np.concatenate([[False], data[:-1] >= 0x80]))
    tail = data[wide - 1].astype(np.int64) | data[wide - 2].astype(np.int64) << 8
    three = tail | np.where(wide > 2, data[wide - 3], 0).astype(np.int64) << 16
    cut[wide[np.isin(tail, _WIDE_SPACES) | np.isin(three, _WIDE_SPACES)]] = False
    cut[1:] |= _LETTER[data[:-1]] & ~_LETTER[data[1:]] & (data[1:] < 0x80)
    text_ends = bounds[1:] - 1  # the newline that closes a text isn't part of it
    cut[text_ends] = False
    full = text_ends > bounds[:-1]
    cut[bounds[:-1][full]] = True
    starts = np.flatnonzero(cut)
    ends = np.minimum(np.append(starts[1:], len(data)), text_ends[np.searchsorted(bounds, starts, side="right") - 1])
    return starts, ends, np.searchsorted(starts, bounds)


class PieceEncoder:
    """A tokenizer with the ids of pieces that it has met.

    ``with_space``: white space is part of the tokens, each space spelled as ``SPACE``;
    otherwise the tokenizer drops it and lowers case.
    """

    def __init__(self, tokenizer: Tokenizer, with_space: bool):
        self.tokenizer = tokenizer
        self.with_space = with_space
        self.bounds = words_with_space if with_space else plain_words
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _spelled(self, piece: str) -> str | None:
        """How the model spells a piece of plain letters, which needs no normalising or splitting."""
        if not piece.isascii():
            return None
        if self.with_space:
            return piece if piece.isalpha() else SPACE + piece[1:] if piece[0] == " " and piece[1:].isalpha() else None
        return piece.lower() if piece.isalpha() else None

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        model = self.tokenizer.model
        spelled = [self._spelled(p) for p in pieces]
        simple = np.array([s is not None for s in spelled], bool)
        tokens = [[t.id for t in model.tokenize(s)] for s in spelled if s is not None]
        keys = np.concatenate([keys[simple], keys[~simple]])
        found = [self.ids, np.array([i for t in tokens for i in t], np.uint32)]
        counts = [np.array([len(t) for t in tokens], np.int64)]
        others = [p for p, s in zip(pieces, spelled, strict=True) if s is None]
        for i in range(0, len(others), _AT_ONCE):
            part = others[i : i + _AT_ONCE]
            encoded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            found.append(np.array(encoded.ids, np.uint32))
            counts.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part)))
        n = np.concatenate(counts)
        at = len(self.ids) + np.cumsum(n) - n
        self.ids = np.concatenate(found)
        order = np.argsort(keys)
        keys, at, n = keys[order], at[order], n[order]
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.n = (np.insert(old, place, new) for old, new in
                                      ((self.keys, keys), (self.at, at), (self.n, n)))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the block's texts, one after another, and the number of ids per text."""
        starts, ends, first = self.bounds(block)
        hashes, at, where = np.unique(substring_hashes(rolling_sums(block.data), starts, ends),
                                      return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        row = np.searchsorted(self.keys, hashes)
        new = np.append(self.keys, np.uint64(0))[row] != hashes if len(self.keys) else np.ones(len(hashes), bool)
        if new.any():
            text = block.data.tobytes()
            self._learn(hashes[new], [text[s:e].decode() for s, e in
                                      zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
            row = np.searchsorted(self.keys, hashes)
        row = row[where]
        total = np.concatenate([[0], np.cumsum(self.n[row])])
        return self.ids[ragged_indices(self.at[row], self.n[row])], np.diff(total[first])
