"""Vectorised word codes of Arrow text columns, shared by the corpus operators.

A word is a run of characters other than space and the controls tab to carriage return. Every
word and every run of consecutive words gets a 64-bit code by polynomial hashing over prefix
sums, so that no Python object is made per word. Codes depend only on the text and the seed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (9, 10, 11, 12, 13, 32)
#: Texts are hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 2 << 20

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_IS_SPACE = np.isin(np.arange(256), SPACES)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BASES = [Powers(0x9E3779B97F4A7C15), Powers(0xD1B54A32D192ED03)]
_BYTE_CODES = [mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(s)) for s in (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)]


class Runs:
    """Codes of runs in a row of values; equal runs have equal codes wherever they stand."""

    def __init__(self, values: np.ndarray, seed: int = 0):
        up, self.down = _BASES[seed].upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def codes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A code for each run values[first:end]."""
        return mixed((self.sums[end] - self.sums[first]) * self.down[first] + (end - first).astype(np.uint64))


def run_codes(values: np.ndarray, first: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    return Runs(values, seed).codes(first, end)


def byte_runs(data: np.ndarray) -> Runs:
    """Codes of any stretch of bytes."""
    return Runs(_BYTE_CODES[0][data])


class Words(NamedTuple):
    """The words of some texts. Those of text i are at bounds[i]:bounds[i + 1]."""

    data: np.ndarray  # the bytes of the texts, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray

    def codes(self, seed: int = 0, lower: bool = False) -> np.ndarray:
        """A 64-bit code for each word; lower: capitals A to Z count as small letters."""
        data = _LOWER[self.data] if lower else self.data
        return run_codes(_BYTE_CODES[seed][data], self.starts, self.ends, seed)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of so many words start, and the text of each: no run leaves its text."""
        counts = np.maximum(np.diff(self.bounds) - (length - 1), 0)
        text = np.repeat(np.arange(len(counts)), counts)
        begins = np.cumsum(counts) - counts
        return np.arange(len(text)) - begins[text] + self.bounds[:-1][text], text


def split_words(texts: pa.Array) -> Words:
    """Find the words of a string column; a null text has none."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_IS_SPACE[data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    starts[cuts] = inside[cuts]  # a text's first letter starts a word even if the last text had none after its end
    starts = np.flatnonzero(starts)
    ends = inside[:-1] & ~inside[1:]
    cuts = cuts[cuts > 0]
    ends[cuts - 1] = inside[cuts - 1]
    ends = np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES, rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Cut batches into at most so many rows whose texts hold about size bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        at = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(at, (at[start - 1] if start else 0) + size, "right"))
            end = min(max(end, start + 1), start + rows)
            yield batch.slice(start, end - start)
            start = end
