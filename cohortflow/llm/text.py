"""Words of Arrow text columns as arrays: positions, stable 64-bit hashes and word shingles.

The functions work on whole runs of documents at once, so a task spends its time in NumPy loops
and not on Python strings. Words are runs of bytes outside a separator set; since separators are
ASCII, byte positions never split a character. Hashes depend on the word alone, not on the batch,
the process or the machine, so they can be shuffled and compared between tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import shared_dir

SLICE_BYTES = 2_000_000
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int) -> np.ndarray:
    steps = np.full(_PIECE + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_TABLES: dict[str, np.ndarray] = {}


def _tables() -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES:
        _TABLES["up"], _TABLES["down"] = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    return _TABLES["up"], _TABLES["down"]


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table under ``base_dir``."""
    shared_dir(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut into runs of rows with about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the byte offset at which each row starts, and the last ends."""
    values = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Byte spans, row numbers and hashes of all words, and the number of words per row."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANK, lower: bool = True) -> Words:
    """Words of every row; ``lower`` folds A-Z before hashing."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    hashes = hash_spans(_LOWER[data] if lower else data, starts, ends)
    return Words(starts, ends, rows, hashes, np.bincount(rows, minlength=len(offsets) - 1))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, from running sums of a polynomial."""
    up, down = _tables()
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        if ends[i] - base > _PIECE:
            out[i] = int.from_bytes(hashlib.blake2b(data[base : ends[i]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        j = int(np.searchsorted(ends, base + _PIECE, side="right"))
        part = data[base : ends[j - 1]].astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        out[i:j] = (total[ends[i:j] - base] - total[starts[i:j] - base]) * down[starts[i:j] - base]
        i = j
    return mix(out)


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hashes of given words, equal to those that ``find_words`` gives them."""
    data, offsets = text_bytes(pa.array([w.lower() for w in words], type=pa.string()))
    return hash_spans(data, offsets[:-1], offsets[1:])


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their number per row.

    A row with fewer words has one shingle, its whole word sequence; a row without words has none.
    """
    counts = words.counts
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.arange(number.sum()) + np.repeat(np.cumsum(counts) - counts - (np.cumsum(number) - number), number)
    length = np.repeat(np.minimum(counts, size), number)
    value = length.astype(np.uint64)
    last = len(words.hashes) - 1
    for j in range(size):
        value *= _SHINGLE_BASE
        value += np.where(j < length, words.hashes[np.minimum(at + j, last)], np.uint64(0))
    return mix(value), number


def code_points(data: np.ndarray) -> np.ndarray:
    """Number of characters before each byte, and of all."""
    total = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=total[1:])
    return total
