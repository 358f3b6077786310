"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

U = np.uint64
LONG_WORD = 64  # longer words are hashed one at a time

_byte = np.arange(256)
#: Words of letters, digits and non-ASCII characters; every other byte separates.
ALNUM = ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 65) & (_byte <= 90)) | (
    (_byte >= 97) & (_byte <= 122)) | (_byte >= 128)
#: Words between white space: space, tab, line feed, vertical tab, form feed, return.
SPACED = ~((_byte == 32) | ((_byte >= 9) & (_byte <= 13)))
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)


@dataclass
class Words:
    """``data[start[i]:end[i]]`` is word i; text t has words bounds[t] to bounds[t + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and each text's offset."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Words of each text: the longest runs of bytes that ``word_bytes`` marks."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)  # a text starts here
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= cut[1:] | ~inside[:-1]
    ends = inside[:-1] & (cut[1:] | ~inside[1:])
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def word_strings(words: Words, word_bytes: np.ndarray) -> pa.Array:
    """The words themselves, given the ``word_bytes`` that they were found with."""
    offsets = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(words.start), pa.py_buffer(offsets),
                                       pa.py_buffer(words.data[word_bytes[words.data]]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``h`` over all 64 (the splitmix64 finaliser)."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, alike in every process."""
    length = words.end - words.start
    h = np.full(len(length), 0xCBF29CE484222325, U)
    live = np.flatnonzero(length <= LONG_WORD)
    for step in range(LONG_WORD):
        live = live[length[live] > step]
        if not len(live):
            break
        h[live] = (h[live] ^ words.data[words.start[live] + step]) * U(0x100000001B3)
    for i in np.flatnonzero(length > LONG_WORD):
        h[i] = xxhash.xxh3_64_intdigest(words.data[words.start[i]:words.end[i]].tobytes())
    return mix(h + length.astype(U))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive word hashes, in order."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, U)
    for i in range(size):
        out = out * U(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mix(out)
