"""Words of many texts at once, straight from an Arrow string column's bytes.

Every separator the word rules use is ASCII, so words can be found in UTF-8 bytes without
decoding them. A word is known by a 64-bit fingerprint of its bytes; with ten billion
distinct words the chance that a given word shares one is below one in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SLICE_BYTES = 2 << 20
#: For operators that store or send something for each slice, so that fewer are better.
LARGE_SLICE_BYTES = 8 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, dtype=_U64)
    out[0] = 1
    return np.cumprod(out, dtype=_U64)


_POWERS = _powers(_MULTIPLIER)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 1 << 64))
_BYTES = np.arange(256)
_EXACT = mix(np.arange(1, 257, dtype=_U64) * _U64(0xD1342543DE82EF95))
_LOWER = _EXACT[np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)]

#: Bytes that belong to a word when white space alone separates words.
SPACED = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes that belong to a word of letters and digits; every non-ASCII character counts.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A) & (_BYTES < 0x80)
    | (_BYTES >= 0x80)
)


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte spans of words, and where each text's words begin in those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def texts_of(column: pa.Array) -> Texts:
    """Bytes of a string column; NULL counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def in_slices(
    batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches by rows so that a slice holds about `limit` bytes of text.

    A longer text is a slice of its own, whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = texts_of(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(texts.offsets, texts.offsets[row] + limit, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            span = texts.offsets[row : end + 1]
            yield batch.slice(row, end - row), Texts(texts.data[span[0] : span[-1]], span - span[0])
            row = end


def split_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Maximal runs of word bytes, none crossing from one text into the next."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[texts.data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(texts.data))]
    starts[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    starts = np.flatnonzero(starts)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets))


def fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False
) -> np.ndarray:
    """64-bit fingerprints of the byte spans, which must be in order and not overlap.

    Prefix sums of a polynomial over the bytes give each span's value by one subtraction;
    they are taken block by block, so memory doesn't grow with the length of a text.
    """
    table = _LOWER if lower else _EXACT
    out = np.zeros(len(starts), dtype=_U64)
    carry, scale, unscale = _U64(0), 1, 1
    step, unstep = int(_POWERS[BLOCK]), int(_INVERSE[BLOCK])
    unscales = np.empty(len(starts), dtype=_U64)
    for low in range(0, len(data), BLOCK):
        sums = np.empty(min(BLOCK, len(data) - low) + 1, dtype=_U64)
        sums[0] = carry
        values = table[data[low : low + BLOCK]] * _POWERS[: len(sums) - 1]
        if low:
            values *= _U64(scale)
        np.cumsum(values, out=sums[1:])
        sums[1:] += carry
        a, b = np.searchsorted(starts, (low, low + BLOCK))
        out[a:b] -= sums[starts[a:b] - low]
        unscales[a:b] = _INVERSE[starts[a:b] - low] * _U64(unscale)
        a, b = np.searchsorted(ends, (low, low + BLOCK), "right")
        out[a:b] += sums[ends[a:b] - low]
        carry = sums[-1]
        scale, unscale = scale * step % (1 << 64), unscale * unstep % (1 << 64)
    empty = ends <= starts
    if empty.any():
        out[empty] = 0
        unscales[empty] = 0
    return mix(out * unscales)


def windows(marks: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every `width` consecutive words of a text, and each one's text.

    A text with fewer words, but not none, is one window. The windows of a text begin at its
    successive words.
    """
    counts = np.diff(first)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[owner]
    end = first[owner + 1]
    out = np.zeros(len(owner), dtype=_U64)
    for k in range(width):
        at = begin + k
        mark = marks[np.minimum(at, len(marks) - 1)] if len(marks) else marks
        out = np.where(at < end, mix(out * _U64(3) + mark + _U64(k)), out)
    return out, owner
