"""Vectorized reading of text columns as bytes: words, hashes and n-grams.

An Arrow string column already is one UTF-8 buffer with offsets, so a few numpy
passes handle all its texts at once. Functions take `data`, the bytes, and
`offsets`, where text i is data[offsets[i]:offsets[i + 1]].
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes between words for words of any visible characters: space, tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

_BYTE_KEYS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
#: Words up to this many bytes are hashed together, eight bytes a step.
_LONG_WORD = 512
#: Of the eight bytes read at a place, those that belong to a word with 0 to 8 bytes left.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def runs(column: pa.Array, most_bytes: int = 1 << 19, most_rows: int = 4096) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about `most_bytes`.

    Yields the first row, the bytes and the offsets of each run. A null is an
    empty text; a longer text makes a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, values = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + most_rows, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """The sum of each segment; 0 for an empty one."""
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    out = np.zeros(len(offsets) - 1, dtype or values.dtype)
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], dtype=dtype)
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (one more at the end).

    `between` says of each byte value whether it separates words. Texts are
    never joined: a word ends where its text does.
    """
    inside = ~between[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = len(data) > 0 and inside[0], len(data) > 0 and inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    edges = np.flatnonzero(edge)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes wherever they stand.

    Each step takes in the next eight bytes of all words that have any left and scrambles the
    hash, so words that look alike are no more likely to share one than others.
    """
    lengths = ends - starts
    hashes = mixed(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data) + 1, "<u8", buffer=padded, strides=(1,))
    own, at = np.flatnonzero(lengths <= _LONG_WORD), 0
    while len(own):
        left = lengths[own] - at
        hashes[own] = mixed(hashes[own] ^ (eight_bytes[starts[own] + at] & _FIRST_BYTES[np.minimum(left, 8)]))
        own, at = own[left > 8], at + 8
    for i in np.flatnonzero(lengths > _LONG_WORD).tolist():
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def gram_hashes(data: np.ndarray, offsets: np.ndarray, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of bytes inside each text as buckets of `bits` bits, and their offsets by text."""
    keys = (_BYTE_KEYS >> np.uint64(32)).astype(np.uint32)[data]
    count = max(0, len(data) - n + 1)
    hashes = keys[:count].copy()
    for i in range(1, n):
        hashes *= np.uint32(0x01000193 + 2 * n)
        hashes += keys[i : i + count]
    hashes *= np.uint32(0x9E3779B1)
    hashes >>= np.uint32(32 - bits)
    if len(offsets) > 2 and n > 1:
        over = (offsets[1:-1, None] - np.arange(1, n)).ravel()
        keep = np.ones(count, bool)
        keep[over[(over >= 0) & (over < count)]] = False
        hashes = hashes[keep]
    lengths = np.maximum(np.diff(offsets) - n + 1, 0)
    return hashes, np.concatenate([[0], np.cumsum(lengths)])
