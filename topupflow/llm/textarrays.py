"""Texts as flat numpy arrays: word and byte-range hashes without Python loops.

Tasks receive texts in Arrow batches. These helpers view such a batch as one
run of UTF-8 bytes and hash every word, or any byte range, with a polynomial
hash read off a running sum, so the cost is a few vector operations a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1


def _table(in_word: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(in_word, np.uint8)] = True
    return table


# Words between ASCII white space, and words of letters and digits only. Bytes
# from 0x80 belong to letters outside ASCII.
SPACED = ~_table(b" \t\n\v\f\r")
LETTERS = _table(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B))
                 + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = np.asarray(values, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_EXACT_BYTES = constants(256, 11)
# Each byte's value in a hash; A-Z count as a-z.
_FOLDED_BYTES = _EXACT_BYTES.copy()
_FOLDED_BYTES[0x41:0x5B] = _EXACT_BYTES[0x61:0x7B]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(size, _BASE & (2**64 - 1), np.uint64)
    inverse = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


class TextBlock:
    """Some consecutive texts of a batch as one array of bytes.

    ``starts`` has one entry more than there are texts: text i is
    ``data[starts[i]:starts[i + 1]]``. ``rows`` is the slice of the batch.
    """

    def __init__(self, starts: np.ndarray, data: np.ndarray, rows: slice, fold_case: bool = True):
        self.starts, self.data, self.rows = starts, data, rows
        size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        values = (_FOLDED_BYTES if fold_case else _EXACT_BYTES)[data]
        values *= powers[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def range_hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each byte range; equal bytes give equal hashes wherever they stand."""
        raw = self._sums[end]
        raw -= self._sums[begin]
        raw *= self._inverse[begin]
        return raw

    def words(self, in_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end byte of each word, and the index of each text's first word."""
        inside = in_word[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = self.starts[:-1][self.starts[:-1] < len(self.data)]
        begins[first] = inside[first]
        ends = inside
        ends[:-1] &= begins[1:] | ~inside[1:]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return begin, end, np.searchsorted(begin, self.starts)


def text_blocks(batch: pa.RecordBatch, column: str = "text", fold_case: bool = True,
                block_bytes: int = BLOCK_BYTES, max_texts: int = 1 << 16) -> Iterator[TextBlock]:
    """Split a batch into blocks of whole texts, of ``block_bytes`` and ``max_texts`` at most.

    A longer text is a block of its own. Null texts count as empty.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        to = min(to, at + max_texts, len(texts))
        yield TextBlock(offsets[at: to + 1] - offsets[at], data[offsets[at]: offsets[to]],
                        slice(at, to), fold_case)
        at = to


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and the text each belongs to.

    ``words`` holds word hashes, ``first`` the index of each text's first word
    and, at its end, their number. A text with fewer words, but some, has one
    run of all its words.
    """
    factors = constants(size, 23)
    counts = np.diff(first)
    texts = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += words[k: k + n] * factors[k]
    whole = texts[:n] == texts[size - 1: size - 1 + n]
    runs, owners = runs[whole], texts[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        rest = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            rest[has] += words[first[short[has]] + k] * factors[k]
        runs = np.concatenate([runs, rest + counts[short].astype(np.uint64)])
        owners = np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        runs, owners = runs[order], owners[order]
    return mix(runs), owners
