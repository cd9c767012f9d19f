"""Arrow text columns as NumPy byte blocks: word bounds and hashes of any substring.

A block joins the UTF-8 bytes of several texts, each closed by one newline, so
that words never run from one text into the next.  Blocks hold whole texts and
about ``BLOCK_BYTES`` bytes; a longer text gets a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

# Space and the control characters from tab to carriage return separate words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODE = np.random.default_rng(20240601).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Block:
    """Texts ``first`` to ``last`` (exclusive) of a batch; text i covers bytes ``bounds[i]:bounds[i + 1] - 1``."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks of whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    first, n = 0, len(texts)
    while first < n:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        part = pc.fill_null(texts.slice(first, last - first), "").cast(pa.large_string())
        joined = pc.binary_join_element_wise(part, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
        bounds = np.concatenate([[0], ends[first:last] - before])
        offset = np.frombuffer(joined.buffers()[1], np.int64, 1, joined.offset * 8)[0]
        yield Block(first, last, np.frombuffer(joined.buffers()[2], np.uint8, int(bounds[-1]), int(offset)), bounds)
        first = last


def word_bounds(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for every text the index of its first word (one more at the end)."""
    space = IS_SPACE[block.data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(space) and not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, block.bounds)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES * 5 // 4)
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``substring_hashes`` takes the hash of any byte range."""
    return rolling_code_sums(_BYTE_CODE[data])


def rolling_code_sums(codes: np.ndarray) -> np.ndarray:
    """The same over any 64-bit codes, such as the hashes of words."""
    power, _ = _power_tables(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``starts:ends``; equal bytes give equal hashes wherever they stand."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def ragged_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after another."""
    total = int(lengths.sum())
    skipped = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - skipped, lengths)
