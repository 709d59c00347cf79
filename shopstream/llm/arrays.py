"""Whole Arrow columns of text as NumPy arrays: bytes, words, shingles, groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is a piece of its own.
PIECE_BYTES = 4 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes as they are.
EXACT = np.arange(256, dtype=np.uint8)
#: True for the bytes between words: space and the controls from tab to return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[32, *range(9, 14)]] = True


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with their text bytes and the bounds of each row; null is empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        own = bounds[row : end + 1]
        yield batch.slice(row, end - row), data[own[0] : own[-1]], own - own[0]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(n: int) -> np.ndarray:
    if n <= len(_PLACE):
        return _PLACE
    return np.concatenate([_PLACE, mix(np.arange(len(_PLACE), n, dtype=np.uint64)) | np.uint64(1)])


def find_words(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes lie in words, where each word begins, and the index of each row's first word.

    Words are the longest runs of bytes outside ``gap`` within one row.
    """
    inside = ~gap[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return inside, starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = WHITE, letters: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each row's first word; ``letters`` maps bytes that count as equal."""
    inside, starts, first = find_words(data, bounds, gap)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    held = letters[data[inside]]
    heads = (np.cumsum(inside, dtype=np.int64) - 1)[starts]
    lengths = np.diff(heads, append=len(held))
    place = np.arange(len(held)) - np.repeat(heads, lengths)
    with np.errstate(over="ignore"):
        return mix(np.add.reduceat(_BYTE[held] * _places(int(lengths.max()))[place], heads)), first


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Each row's sorted distinct ``width``-word shingles as 64-bit hashes.

    A row of fewer words has its whole sequence as its one shingle; a row
    without words has none.
    """
    words, first = word_hashes(data, bounds)
    with np.errstate(over="ignore"):
        runs = sum((words[k : max(len(words) - width + 1 + k, k)] * _PLACE[k] for k in range(width)), np.uint64(0))
        runs = mix(runs) if len(words) >= width else np.zeros(0, np.uint64)
        sets = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= width:
                sets.append(np.unique(runs[a : b - width + 1]))
            elif b > a:
                short = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mix(np.array([short], dtype=np.uint64)))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from batches in which equal keys are neighbours."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if waiting and keys[a] != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = keys[a]
    if waiting:
        yield pa.Table.from_batches(waiting)
