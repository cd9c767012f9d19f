"""Tables of sorted 64-bit keys in files that Python workers map into memory."""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_sorted(folder: str, keys: np.ndarray, *values: np.ndarray) -> str:
    """Write sorted keys and columns of 64-bit values to a new file of ``folder``; returns its path.

    Each attempt of a task writes a file of its own, so repeated attempts don't disturb each other.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{path}/{name}") as out:
        for column in (keys, *values):
            out.write(np.ascontiguousarray(column, dtype=np.uint64).data)
    return f"{folder}/{name}"


class SortedArrays:
    """A written table, mapped into memory, with lookup by key."""

    def __init__(self, path: str, columns: int):
        store, name = fs.FileSystem.from_uri(path)
        if isinstance(store, fs.LocalFileSystem):
            with open(name, "rb") as file:
                self._map(file.fileno(), columns)
        else:
            # The copy has no name any more once it is mapped, so nothing is left behind.
            with tempfile.TemporaryFile() as file, store.open_input_stream(name) as source:
                while part := source.read(1 << 24):
                    file.write(part)
                file.flush()
                self._map(file.fileno(), columns)

    def _map(self, descriptor: int, columns: int) -> None:
        size = os.fstat(descriptor).st_size
        whole = np.frombuffer(mmap.mmap(descriptor, 0, prot=mmap.PROT_READ), np.uint64) if size else np.zeros(0, np.uint64)
        self.keys, *self.values = np.split(whole, columns)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, its row and whether the table has it; rows of absent keys mean nothing."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        rows = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return rows, self.keys[rows] == keys
