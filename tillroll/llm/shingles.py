"""Sets of hashed word shingles, computed on whole Arrow text columns.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text's set holds a 64-bit hash of each distinct run of ``width`` words;
a shorter text is one shingle of all its words, and a text without words (or a
null) has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Bytes hashed at once; bounds the working memory, whatever a text's length.
PIECE = 1 << 20

_rng = np.random.default_rng(20240229)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]
_LETTER[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, PIECE + 4096)
        _powers[:] = [
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]), dtype=np.uint64)
            for b in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(29))


def _words(text: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every word; a word also ends where a text begins."""
    space = _SPACE[text]
    first = np.empty(len(text), bool)
    first[:1] = True
    first[1:] = space[:-1]
    first[begins[begins < len(text)]] = True
    starts = np.flatnonzero(first & ~space)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE)))
        end = starts[to] if to < len(starts) else len(text)
        power, inverse = _power_tables(int(end - starts[at]))
        own = starts[at:to] - starts[at]
        hashes[at:to] = np.add.reduceat(_LETTER[text[starts[at] : end]] * power[: end - starts[at]], own) * inverse[own]
        at = to
    return _mixed(hashes), starts


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE)) - 1)
        text = data[offsets[row] : offsets[to]]
        begins = offsets[row : to + 1] - offsets[row]
        words, starts = _words(text, begins)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * _PLACE[k]
        runs = _mixed(runs)
        edges = np.searchsorted(starts, begins)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                yield _mixed((words[a:b] * _PLACE[width : width + b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
        row = to


def common_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of the intersection of every left set with every right set.

    The sets become rows of a 0/1 matrix with a column per shared hash, and
    the counts are a matrix product, ``width`` columns at a time.
    """
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    column, owner = (np.cumsum(held > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    counts = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        block = np.zeros((len(sets), min(width, int(column[-1]) + 1 - at)), np.float32)
        block[owner[part], column[part] - at] = 1
        counts += block[: len(left)] @ block[len(left) :].T
    return counts.astype(np.int64)


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Where the intersection is at least ``percent`` of the union."""
    common = common_counts(left, right)
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
    return 100 * common >= percent * (sizes - common)
