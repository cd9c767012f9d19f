"""Byte-level BPE: texts to token ids with character offsets, and back."""

from __future__ import annotations

import base64
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tessera.llm.pieces import PieceEncoder
from tessera.llm.textblocks import blocks, ragged_indices

# Split pattern that belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ids that are decoded together; a longer list is decoded alone.
IDS_AT_ONCE = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def build_tokenizer(ranks: dict[bytes, int], pattern: str = PATTERN) -> Tokenizer:
    """A tokenizer that merges the pair with the lowest-ranked result first."""
    name = byte_characters()
    spelled = {token: "".join(name[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        merges += [(spelled[token[:i]], spelled[token[i:]]) for i in range(1, len(token))
                   if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


class ByteBpe:
    """Encoder and decoder of one rank file over Arrow arrays."""

    def __init__(self, content: bytes):
        ranks = read_ranks(content)
        self.encoder = PieceEncoder(build_tokenizer(ranks), with_space=True)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text, as a list array."""
        parts = [self.encoder.encode(b) for b in blocks(texts)]
        return _lists([n for _, n in parts], np.concatenate([np.zeros(0, np.uint32), *(i for i, _ in parts)]))

    def encode_with_offsets(self, texts: pa.Array) -> pa.Array:
        """Ids with the first character and the end of each token.

        A token that holds part of a character's bytes covers that character.
        """
        parts = []
        for block in blocks(texts):
            ids, n = self.encoder.encode(block)
            ends = np.cumsum(self.sizes[ids])
            # Bytes count from the block's begin, where each text is followed by a newline.
            ends += np.repeat(np.arange(len(n)), n)
            starts = ends - self.sizes[ids]
            begun = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            before = np.repeat(begun[block.bounds[:-1]], n)
            parts.append((n, ids, begun[starts + 1] - 1 - before, begun[ends] - before))
        counts = [p[0] for p in parts]
        columns = [_lists(counts, np.concatenate([np.zeros(0, np.uint32), *(p[i] for p in parts)]).astype(np.int32))
                   for i in (1, 2, 3)]
        return pa.StructArray.from_arrays(columns, names=["ids", "starts", "ends"])

    def decode_bytes(self, ids: pa.Array) -> list[bytes]:
        """The bytes of each list of ids; null gives no bytes."""
        counts = np.diff(ids.offsets.to_numpy()) * np.asarray(ids.is_valid())
        flat, total = ids.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(counts)])
        out, first = [], 0
        while first < len(counts):
            last = max(first + 1, int(np.searchsorted(total, total[first] + IDS_AT_ONCE, side="right")) - 1)
            part = flat[total[first] : total[last]]
            sizes = self.sizes[part]
            whole = self.bytes[ragged_indices(self.starts[part], sizes)].tobytes()
            ends = np.concatenate([[0], np.cumsum(sizes)])[total[first : last + 1] - total[first]].tolist()
            out += [whole[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            first = last
        return out


def _lists(counts: list[np.ndarray], values: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


_loaded: dict[int, ByteBpe] = {}


def loaded(content: bytes) -> ByteBpe:
    """The codec of a rank file, built once per worker."""
    key = zlib.crc32(content)
    if key not in _loaded:
        _loaded[key] = ByteBpe(content)
    return _loaded[key]


def encode(text: Column | str, content: bytes) -> Column:
    """Struct of the arrays ``ids``, ``starts`` and ``ends`` (character offsets) of a text; null counts as empty.

    ``content`` is the content of a rank file.  Strings of special tokens are ordinary text.
    """
    return F.arrow_udf(lambda texts: loaded(content).encode_with_offsets(texts),
                       "ids array<int>, starts array<int>, ends array<int>")(text)


def decode(ids: Column | str, content: bytes) -> Column:
    """Text of an array of ids.

    Bytes are joined before they are read as UTF-8, so characters split over tokens come back whole.
    A character whose bytes aren't all there becomes U+FFFD; null gives an empty text.
    """
    return F.arrow_udf(lambda lists: pa.array([b.decode(errors="replace") for b in loaded(content).decode_bytes(lists)],
                                              pa.string()), "string")(ids)
