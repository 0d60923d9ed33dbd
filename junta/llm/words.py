"""Vectorised word handling for Arrow batches of texts.

A text becomes words by cutting its UTF-8 bytes at separator bytes, and each word a 64-bit hash of its
ASCII-lower-cased bytes. Everything works on whole batches with numpy; no step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that a chunk of texts holds at most, unless one text alone is longer: bounds a task's memory.
CHUNK_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# White space only: space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

# ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

# The first two bytes of characters in scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han,
# with their punctuation. A word in them has no marked end, so each character begins a piece of up to PIECE characters.
SPACELESS = np.zeros((256, 256), dtype=bool)
SPACELESS[0xE0, 0xB8:] = SPACELESS[0xE1, 0x80:0x82] = SPACELESS[0xE1, 0x9E:0xA0] = SPACELESS[0xE3:0xEA] = True
SPACELESS[0xEF, 0xA4:0xAC] = SPACELESS[0xEF, 0xBC:0xBF] = SPACELESS[0xF0, 0xA0:] = True
PIECE = 3

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def powers(length: int) -> np.ndarray:
    """STEP to the power 0, 1, 2, ... modulo 2**64."""
    out = np.full(max(length, 1), STEP, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of a chunk of texts. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray  # lower-cased bytes of all texts
    start: np.ndarray  # byte position of each word in data
    length: np.ndarray  # bytes of each word
    hash: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # first word of each text, one more entry than texts
    offset: np.ndarray  # first byte of each text, one more entry than texts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's first byte with one more entry for the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offset = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offset[0] : offset[-1]] if offset[-1] > offset[0] else np.zeros(0, np.uint8)
    return raw, offset - offset[0]


def split_words(texts: pa.Array, keep: np.ndarray = NOT_SPACE) -> Words:
    """Cut texts into runs of the bytes that ``keep`` marks. A null text has no words."""
    raw, offset = text_bytes(texts)
    return cut_words(LOWER[raw], keep[raw], offset)


def cut_words(data: np.ndarray, inside: np.ndarray, offset: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """The runs of bytes of ``data`` that ``inside`` marks; a word also ends before the bytes that ``cuts`` marks."""
    size = len(data)
    edge = np.zeros(size + 1, dtype=bool)
    edge[offset] = True
    if cuts is not None:
        edge[:-1] |= cuts
    before = np.concatenate(([False], inside))
    begins = inside & (~before[:-1] | edge[:-1])
    start = np.flatnonzero(begins)
    ends = np.flatnonzero(inside & (~np.append(inside[1:], False) | edge[1:]))
    length = ends - start + 1
    if len(start):
        at = np.arange(size)
        place = at - np.maximum.accumulate(np.where(begins, at, 0))
        place[~inside] = 0
        values = BYTE_KEYS[data] * powers(int(length.max()))[place]
        values[~inside] = 0
        hashes = mix(np.add.reduceat(values, start) + length.astype(np.uint64))
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(data, start, length, hashes, np.searchsorted(start, offset), offset)


def letter_words(texts: pa.Array) -> Words:
    """Cut texts into runs of letters, and scripts without spaces into overlapping pieces, one from each character."""
    words = split_words(texts, LETTERS)
    data = words.data
    at = np.flatnonzero(data >= 0xE0)
    at = at[SPACELESS[data[at], data[at + 1]]]
    if not len(at):
        return words
    end = at + np.where(data[at] >= 0xF0, 4, 3)
    others = data.copy()
    for k in range(4):
        others[(at + k)[at + k < end]] = 32
    offsets = pa.py_buffer(np.ascontiguousarray(words.offset, np.int64))
    rest = split_words(pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(others)), LETTERS)
    text = np.searchsorted(words.offset, at, side="right")
    last = np.arange(len(at))
    for _ in range(PIECE - 1):
        after = np.minimum(last + 1, len(at) - 1)
        last = np.where((at[after] == end[last]) & (text[after] == text), after, last)
    length = end[last] - at
    padded, power, values = np.append(data, np.zeros(4 * PIECE, np.uint8)), powers(4 * PIECE), np.zeros(len(at), np.uint64)
    for k in range(4 * PIECE):
        values += np.where(length > k, BYTE_KEYS[padded[at + k]] * power[k], np.uint64(0))
    start = np.concatenate((rest.start, at))
    order = np.argsort(start)
    start = start[order]
    hashes = np.concatenate((rest.hash, mix(values + length.astype(np.uint64))))[order]
    return Words(data, start, np.concatenate((rest.length, length))[order], hashes, np.searchsorted(start, words.offset), words.offset)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slice batches so that the texts of each slice hold about CHUNK_BYTES; one longer text is a slice of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``width`` words; a text with fewer words, but some, gives one run of all."""
    count = np.diff(words.first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), runs)
    begin = np.repeat(words.first[:-1] - np.concatenate(([0], np.cumsum(runs)[:-1])), runs) + np.arange(len(text))
    have = np.repeat(np.minimum(count, width), runs)
    padded = np.concatenate((words.hash, np.zeros(width, np.uint64)))
    out = np.zeros(len(text), dtype=np.uint64)
    for k in range(width):
        out = mix(out * STEP + np.where(have > k, padded[begin + k], np.uint64(k + 1)))
    return out, text
