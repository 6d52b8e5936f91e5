"""Word and shingle hashes of whole Arrow text columns, computed with numpy inside tasks.

Words are runs of bytes other than the six ASCII white-space characters, unless a caller names other
separators; A-Z count as a-z.  The
bytes of a batch are hashed a segment at a time, so memory does not follow the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
NO_LETTER = np.zeros(256, dtype=bool)  # ASCII that is neither a letter nor a digit
NO_LETTER[:128] = [not chr(c).isalnum() for c in range(128)]

_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its values; a null text is empty."""
    if strings.null_count:
        strings = strings.fill_null("")
    wide = pa.types.is_large_string(strings.type)
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[strings.offset:strings.offset + len(strings) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(strings: pa.Array, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the column, and where each text's words begin (one more than texts).

    ``separator`` marks the byte values that part words.
    """
    values = np.where(separator, np.uint64(0), _BYTE_VALUES)
    data, offsets = text_buffers(strings)
    hashes, places, powers = [], [], _powers(4096)
    at = 0
    while at < len(data):
        end = min(at + SEGMENT_BYTES, len(data))
        while end < len(data) and not separator[data[end]]:  # a segment ends at white space or the last byte
            ahead = np.flatnonzero(separator[data[end:end + 4096]])
            end = min(end + (int(ahead[0]) if len(ahead) else 4096), len(data))
        part = data[at:end]
        inside = ~separator[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        low, high = np.searchsorted(offsets, (at, end))
        edges = offsets[low:high] - at
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        if len(starts):
            place = np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(starts, append=len(part)))
            if (longest := int(place.max()) + 1) > len(powers):
                powers = _powers(longest)
            hashes.append(np.add.reduceat(values[part[starts[0]:]] * powers[place], starts - starts[0]))
            places.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(strings: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words gives one hash of its whole word sequence; one without words, none.
    """
    words, bounds = word_hashes(strings)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = mix(rolled + words[k:k + len(rolled)])
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= size:
            yield np.unique(rolled[low:high - size + 1])
        elif high > low:
            whole = np.full(1, high - low, np.uint64)
            for k in range(low, high):
                whole = mix(whole + words[k:k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut by rows so that a piece holds at most about ``size`` bytes of text, or one row.

    At the end Arrow gives back the memory that it keeps for later, as the process may stay idle for long.
    """
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high
        batch = None
    pa.default_memory_pool().release_unused()


def binaries(arrays: list[np.ndarray]) -> pa.Array:
    """Numpy arrays as one binary column of their bytes."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())
