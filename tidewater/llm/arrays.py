"""Text columns as flat byte arrays: words, word hashes and shingles for whole Arrow batches.

The functions work on all texts of a batch slice at once, so the cost per word is a few
array operations instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of a membership bitmap: 1 MB, however many values it holds.
BITMAP_SLOTS = 1 << 23
#: Word shingles take about a hundred bytes of working memory for each byte of a slice.
SLICE_BYTES = 1 << 18
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text; a longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # the worker may wait or run other tasks next


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and where each row starts and ends; null rows are empty."""
    kind = pa.large_binary()
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(kind)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = int(_STEP)
    both = []
    for x in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, x, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and 64-bit hash of every word, and the index of each text's first word.

    ``fold`` maps each byte to the byte that stands for it, or to 0 where it parts words.
    """
    n = len(data)
    folded = fold[data]
    inside = folded > 0
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < n]] = False
    after[offsets[offsets > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = (p[:n] for p in _powers(1 << max(18, int(n).bit_length())))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[folded] * power, dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the index of each text's first run.

    A text with fewer words has one run, all of them; a text without words has none.
    """
    at = np.arange(len(hashes))
    counts = np.diff(first)
    last, begin = np.repeat(first[1:], counts), np.repeat(first[:-1], counts)
    runs = hashes
    for j in range(1, width):
        following = np.zeros_like(hashes)
        following[: len(hashes) - j] = hashes[j:]
        runs = mix(runs * _STEP + np.where(at + j < last, following, np.uint64(0)))
    whole = (at + width <= last) | (at == begin)
    return runs[whole], np.concatenate([[0], np.cumsum(whole)])[first]


def byte_fold(separators: bytes = b"\x20\t\n\x0b\x0c\r", lower: bool = True) -> np.ndarray:
    """A table for ``words``: A-Z as a-z, the separators as 0."""
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    fold[list(separators)] = 0
    return fold


def int_lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A list column from flat values and the end of each row's part."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values.view(np.int64)))


def row_identity(df: DataFrame) -> Column:
    """128 bits that tell the rows of a table apart; equal rows have equal ones.

    Hashes pass over nulls, so they also read which columns are null.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = [c.isNull() for c in columns]
    return F.struct(F.xxhash64(*nulls, *columns).alias("a"), F.xxhash64(F.lit("b"), *columns, *nulls).alias("b"))


def bitmap_slot(*values: Column) -> Column:
    """The slot of a value in a membership bitmap, from 1."""
    return F.pmod(F.xxhash64(*values), F.lit(BITMAP_SLOTS)) + 1


def bitmap(df: DataFrame, slot: str) -> np.ndarray:
    """Which slots occur in ``df``, as packed bits: at most 256 rows of 4 KB reach the driver."""
    rows = (
        df.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    bits = np.zeros((BITMAP_SLOTS >> 15, 4096), np.uint8)
    for part, found in rows:
        bits[part - 1] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def in_bitmap(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """True where the bitmap has the slot."""
    at = slots.astype(np.int64) - 1
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
