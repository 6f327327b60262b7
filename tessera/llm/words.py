"""Words, shingles and their hashes, computed for many texts at once on the bytes of an Arrow batch.

A word is a longest run of bytes other than space and the control characters 9 to 13. All hashes are
64 bits wide and depend only on the bytes of the words, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
#: Texts are worked on in slices of about this many bytes, so memory follows the longest text, not the batch.
SLICE_BYTES = 1 << 21

_BREAK = np.zeros(256, bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (the SplitMix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, factor in enumerate((_FACTOR, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run values[start:end], from one running sum over all values."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    own = (total[ends] - total[starts]) * down[starts]
    return scramble(own + (ends - starts).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


@dataclass
class Words:
    """The words of a slice of texts: byte positions, and the first word of each text (one more entry at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One hash per word; ``fold_case`` takes A-Z as a-z."""
        return run_hashes((_BYTE_FOLDED if fold_case else _BYTE)[self.data], self.starts, self.ends)

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _BREAK) -> Words:
    """The words of texts that lie one after the other in ``data``, text i from offsets[i] to offsets[i + 1].

    ``breaks`` tells for each byte whether it parts words.
    """
    solid = ~breaks[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    inner = offsets[offsets < len(data)]
    before[inner] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    after[offsets] = False
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their offsets; a null counts as an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with about SLICE_BYTES of text each (one row at least), with their bytes and offsets."""
    if not batch.num_rows:
        return
    data, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths: the run of each element, and its place within the run."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
