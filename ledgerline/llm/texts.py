"""Whole texts as flat byte and word arrays, so that tasks work on many texts at a time.

Tasks get Arrow batches. A batch's texts lie end to end in one buffer; numpy
works on slices of about a megabyte of it, whatever the texts' lengths are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Most symbols (bytes or words) handled at a time.
PIECE = 1 << 20
#: White space between words: the space and the control characters tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BLANK = 0x20
#: Each byte as it counts in a comparison of terms: A to Z in lower case, and a blank for ASCII characters that are neither letter nor digit.
FOLDED = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else BLANK for b in range(256)], np.uint8)

_ODD = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_ODD, PIECE + 1)
_INVERSES = _powers(pow(_ODD, -1, 1 << 64), PIECE + 1)
#: A random number for each byte value.
_BYTES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number's information over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Names:
    """64-bit names of a sequence's substrings: equal substrings have equal names, at any place."""

    def __init__(self, symbols: np.ndarray):
        values = _BYTES[symbols] if symbols.dtype == np.uint8 else symbols
        self.size = len(values)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * _POWERS[: self.size], out=self.sums[1:])

    def at(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Names of the substrings of these lengths from these starts."""
        return mix((self.sums[start + length] - self.sums[start]) * _INVERSES[start] + np.asarray(length).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Names of all substrings of one length, by start."""
        count = max(0, self.size + 1 - length)
        return mix((self.sums[length:] - self.sums[:count]) * _INVERSES[:count] + np.uint64(length))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the bounds of each; a null is an empty text."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(bounds: np.ndarray, most: int = PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most this many bytes in all; a longer text stands alone."""
    at, count = 0, len(bounds) - 1
    while at < count:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield at, to
        at = to


def word_bounds(data: np.ndarray, ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in a buffer; no word crosses one of the given text ends."""
    word = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACES[data], out=word[1:-1])
    first = word[1:-1] & ~word[:-2]
    last = word[1:-1] & ~word[2:]
    if ends is not None and len(data):
        inner = ends[(ends > 0) & (ends < len(data))]
        first[inner] |= word[1:-1][inner]
        last[inner - 1] |= word[1:-1][inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each word, worked out piece by piece so that any text length fits."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE, "right")))
        low, high = starts[at], ends[to - 1]
        if high - low > PIECE:  # one word longer than a piece: its name is made of its pieces' names
            parts = [Names(data[i : min(i + PIECE, high)]).every(min(PIECE, high - i))[0] for i in range(low, high, PIECE)]
            out[at] = Names(np.array(parts)).every(len(parts))[0]
        else:
            out[at:to] = Names(data[low:high]).at(starts[at:to] - low, ends[at:to] - starts[at:to])
        at = to
    return out


def byte_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's bytes as they are, with the bounds of each text."""
    return data, bounds


def word_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words by name, with the bounds of each text in words."""
    starts, ends = word_bounds(data, bounds)
    return word_names(data, starts, ends), np.searchsorted(starts, bounds)


def sheets(texts: pa.Array, symbols, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray, np.ndarray]]:
    """Yield symbols of several texts at a time.

    Each item has the text numbers, the first symbols' places in their texts,
    the place where the next part begins, the bounds of the texts and all
    symbols. A text of more than PIECE symbols comes in parts that share
    ``overlap`` symbols, so that each window of ``overlap + 1`` is in exactly
    one part.
    """
    data, bounds = flat(texts)
    for i, j in runs(bounds):
        found, marks = symbols(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        if len(found) <= PIECE:
            yield np.arange(i, j), np.zeros(j - i, np.int64), len(found), marks, found
            continue
        for at in range(0, len(found) - overlap, PIECE - overlap):
            part = found[at : at + PIECE]
            end = at + PIECE - overlap if at + PIECE < len(found) else len(found)
            yield np.array([i]), np.array([at]), end, np.array([0, len(part)]), part


def folded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded texts with a blank before each and one at the end, and the place of each such blank."""
    count = len(bounds) - 1
    out = np.full(len(data) + count + 1, BLANK, np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(1, count + 1), np.diff(bounds))] = FOLDED[data]
    return out, bounds + np.arange(count + 1)


def term_parts(text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a folded text, with their places: about a megabyte each, from one blank to another that the next part shares."""
    at = 0
    while at < len(text) - 1:
        to = len(text) - 1
        if to - at > PIECE:
            blanks = np.flatnonzero(text[at + 1 : at + PIECE] == BLANK)
            to = at + 1 + int(blanks[-1]) if len(blanks) else at + PIECE + int(np.argmax(text[at + PIECE :] == BLANK))
        yield at, text[at : to + 1]
        at = to
