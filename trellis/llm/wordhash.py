"""Words, lines and word n-grams of Arrow text columns as 64-bit hashes.

The functions work on whole batches with numpy: bytes become words, words
become hashes, and no Python object is made per word. Hashes depend only on
the characters, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32

_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


class Spans(NamedTuple):
    """Words or lines of a chunk: byte range, owning document and hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


class Chunk(NamedTuple):
    """Consecutive documents of a batch: their bytes and byte offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string column into runs of whole documents of about ``limit``
    bytes (a longer document is a chunk of its own); a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Chunk(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_PLACE = 0x9E3779B97F4A7C15
_SEEDS = (0x2545F4914F6CDD1D, 0x632BE59BD9B4E019)
# Masks that keep the first 0 to 8 bytes of a little-endian long.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash the bytes of each span, eight at a time.

    Every eight bytes are mixed with their place in the span before they are summed,
    so no change at one place makes up for one at another. Hashes of different
    ``seed`` (0 or 1) are independent; both together tell texts apart by 128 bits."""
    if not len(start):
        return np.zeros(0, np.uint64)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    longs = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = end - start
    parts = np.maximum((length + 7) >> 3, 1)
    first = np.cumsum(parts) - parts
    place = np.arange(first[-1] + parts[-1]) - np.repeat(first, parts)
    value = longs[np.repeat(start, parts) + (place << 3)]
    value &= _FIRST_BYTES[np.minimum(np.repeat(length, parts) - (place << 3), 8)]
    value ^= mix((place + 1).astype(np.uint64) * np.uint64(_PLACE) + np.uint64(_SEEDS[seed]))
    return mix(np.add.reduceat(mix(value), first) + length.astype(np.uint64) * np.uint64(_PLACE))


def runs(chunk: Chunk, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every run of bytes that are not ``outside``."""
    first = np.zeros(len(outside) + 1, dtype=bool)
    first[chunk.offsets] = True
    before = np.concatenate(([True], outside[:-1])) if len(outside) else outside
    after = np.concatenate((outside[1:], [True])) if len(outside) else outside
    start = np.flatnonzero(~outside & (before | first[:-1]))
    end = np.flatnonzero(~outside & (after | first[1:])) + 1
    return start, end, np.searchsorted(chunk.offsets, start, side="right") - 1


def lower_case(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; other letters stay."""
    return _FOLD[data]


def words(chunk: Chunk, fold_case: bool = True, seed: int = 0) -> Spans:
    """Runs of bytes other than ASCII white space; A-Z count as a-z if folded."""
    start, end, doc = runs(chunk, _SPACE[chunk.data])
    return Spans(start, end, doc, hash_spans(lower_case(chunk.data) if fold_case else chunk.data, start, end, seed))


def lines(chunk: Chunk, seed: int = 0) -> Spans:
    """Lines between newline characters, without the newline; the text after
    the last newline is a line too."""
    newline = chunk.data == 0x0A
    cuts = np.flatnonzero(newline)
    filled = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    start = np.union1d(filled, cuts + 1)
    # A newline that ends its document is followed by an empty line, which has no bytes.
    start = start[start < len(chunk.data)]
    if not len(start):
        return Spans(start, start, start, np.zeros(0, np.uint64))
    end = np.append(start[1:], len(chunk.data))
    end = end - newline[end - 1]
    doc = np.searchsorted(chunk.offsets, start, side="right") - 1
    return Spans(start, end, doc, hash_spans(chunk.data, start, end, seed))


def word_ngrams(found: Spans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words of one document, and its first
    word's index."""
    count = len(found.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = found.hash[:count].copy()
    for k in range(1, n):
        total = total * _NEXT_WORD + found.hash[k:k + count]
    first = np.flatnonzero(found.doc[:count] == found.doc[n - 1:])
    return mix(total[first]), first


def shingle_sets(chunk: Chunk, n: int = 5, seed: int = 0) -> list[np.ndarray]:
    """For each document the sorted distinct hashes of its ``n``-word runs,
    case folded. A document with fewer words has its whole sequence as its
    one element; one without words has none."""
    found = words(chunk, seed=seed)
    grams, first = word_ngrams(found, n)
    bounds = np.searchsorted(found.doc[first], np.arange(chunk.n_docs + 1))
    word_bounds = np.searchsorted(found.doc, np.arange(chunk.n_docs + 1))
    sets = []
    for d in range(chunk.n_docs):
        own = grams[bounds[d]:bounds[d + 1]]
        if len(own):
            own = np.unique(own)
        elif word_bounds[d + 1] > word_bounds[d]:
            value = np.uint64(0)
            with np.errstate(over="ignore"):
                for h in found.hash[word_bounds[d]:word_bounds[d + 1]]:
                    value = value * _NEXT_WORD + h
                own = mix(np.array([value + np.uint64(word_bounds[d + 1] - word_bounds[d])]))
        sets.append(own)
    return sets


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of elements that two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def has_word(chunk: Chunk, found: Spans) -> np.ndarray:
    """Which of the lines hold anything but white space."""
    if not len(found.start):
        return np.zeros(0, dtype=bool)
    return np.add.reduceat((~_SPACE[chunk.data]).astype(np.int64), found.start) > 0


def word_counts(chunk: Chunk, found: Spans) -> np.ndarray:
    """Number of words in each of the lines."""
    if not len(found.start):
        return np.zeros(0, np.int64)
    starts = ~_SPACE[chunk.data]
    follows = starts[:-1].copy()
    # A document's first word starts there, whatever the document before ends with.
    follows[chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < len(starts))] - 1] = False
    starts[1:] &= ~follows
    return np.add.reduceat(starts.astype(np.int64), found.start)


SKETCH_BITS = 512


def parity_sketches(owner: np.ndarray, elements: np.ndarray, count: int) -> pa.Array:
    """A 512-bit sketch of each set, as a list of eight longs.

    Bit i tells whether an odd number of the set's distinct elements fall on i. So
    two sets differ in at least as many elements as their sketches do in bits."""
    slots = owner * SKETCH_BITS + (elements % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = (np.bincount(slots, minlength=count * SKETCH_BITS) & 1).astype(np.uint8)
    longs = np.packbits(odd).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * (SKETCH_BITS // 64), pa.int32()), pa.array(longs))
