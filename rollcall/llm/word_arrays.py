"""Words of a batch of texts as flat NumPy arrays, for use inside Arrow tasks.

A batch is scanned as one byte buffer: word borders come from a 256-entry table
and every word gets a 64-bit hash from prefix sums, so the cost does not depend
on the number of texts. Multi-byte UTF-8 characters never contain ASCII bytes,
which is why byte tables describe the ASCII separator classes exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_STEP = 0x9E3779B97F4A7C15 | 5
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_STEP: np.ones(1, np.uint64), _STEP_BACK: np.ones(1, np.uint64)}


def powers(step: int, n: int) -> np.ndarray:
    """``step**0 .. step**(n-1)`` modulo 2**64."""
    if len(_powers[step]) < n:
        factors = np.full(1 << (n - 1).bit_length(), step, np.uint64)
        factors[0] = 1
        _powers[step] = np.cumprod(factors, dtype=np.uint64)
    return _powers[step][:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, equal for equal content wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_STEP, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(_STEP_BACK, len(values) + 1)[starts]


@dataclass
class Words:
    """The words of some texts; text ``i`` owns the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def window_starts(self, size: int) -> np.ndarray:
        """Indexes of the words at which ``size`` words of one text begin."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.flatnonzero(np.arange(len(self.starts)) + size <= last)

    def texts_of(self, words: np.ndarray) -> np.ndarray:
        """For each word index, the index of its text."""
        return np.searchsorted(self.first, words, side="right") - 1

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, the same for equal words only, and the words by number."""
        sizes = self.ends - self.starts
        offsets = np.r_[0, np.cumsum(sizes)]
        letters = self.data[np.repeat(self.starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        found = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        return found.indices.to_numpy().astype(np.int64), found.dictionary.cast(pa.string())


def scan_words(texts: pa.Array, separators: bytes, fold_case: bool = False) -> Words:
    """Find and hash the words of all texts; a null text has none.

    ``fold_case`` lower-cases A-Z first and leaves every other character as it is.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    fold = np.arange(256, dtype=np.uint8)
    if fold_case:
        fold[65:91] += 32
        data = fold[data]
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    here = np.zeros(len(data) + 2, bool)
    here[1:-1] = inside[data]
    begins = here[1:] & ~here[:-1]
    stops = here[:-1] & ~here[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    joined = borders[here[borders] & here[borders + 1]]
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), mix(span_hashes(_BYTE_VALUES[data], starts, ends)))


def count_words(texts: pa.Array, separators: bytes) -> np.ndarray:
    """The number of words of each text, 0 for null."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    here = inside[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    begins = np.flatnonzero(here[1:] & ~here[:-1]) + 1
    first = np.searchsorted(begins, offsets)
    # A text that begins with a word counts it whatever stands before it.
    opens = np.append(here, False)[offsets[:-1]] & (np.diff(offsets) > 0)
    return np.diff(np.searchsorted(begins, offsets)) + (opens & (np.append(begins, -1)[first[:-1]] != offsets[:-1]))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most_bytes`` of text, so that scratch arrays stay small.

    A longer text is a run of its own and is never cut.
    """
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    run = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
