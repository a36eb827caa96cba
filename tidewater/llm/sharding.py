"""Shards of nearly equal size, cut from a sorted order of documents by a histogram sort.

Documents are ordered by a hash of their text and, among equal texts, by a hash of their id,
so copies lie side by side and a large group of them can still be cut. Shard boundaries are
found without sorting: tasks count the exact bytes between candidate keys, candidates move
closer to the wanted boundaries, and when all are near enough each document is sent to its
place in a single exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import store_table

#: Candidate keys that a round counts for each boundary it looks for.
PROBES = 64
#: Bytes of documents that one task receives; larger shards are sorted by several tasks.
TASK_BYTES = 256 << 20
#: How far a cut between two tasks of one shard may be off, as a share of a task's bytes.
TASK_TOLERANCE = 0.1


def order_key(text: Column, id_: Column) -> Column:
    """A 63-bit key: 31 bits from the text, then 32 bits from the id."""
    high = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(0x7FFFFFFF << 32))
    return high.bitwiseOR(F.xxhash64(id_).bitwiseAND(F.lit(0xFFFFFFFF)))


def size_of(text: Column, overhead: int = 8) -> Column:
    """Bytes that a document takes up in a shard: its UTF-8 text and ``overhead``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def _count(keys: DataFrame, probes: np.ndarray) -> pd.DataFrame:
    """Exact bytes, rows, lowest and highest key of each non-empty range between ``probes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                key, size = (batch[c].to_numpy() for c in ("key", "size"))
                order = np.argsort(key)
                key, size = key[order], size[order]
                ranges, first = np.unique(np.searchsorted(probes, key, "right"), return_index=True)
                last = np.append(first[1:], len(key)) - 1
                yield pa.record_batch([*map(pa.array, (
                    ranges.astype(np.int64), np.add.reduceat(size, first), last - first + 1, key[first], key[last]))],
                    ["range", "bytes", "rows", "low", "high"])

    counted = keys.mapInArrow(run, "range long, bytes long, rows long, low long, high long")
    found = counted.groupBy("range").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.min("low").alias("low"), F.max("high").alias("high"))
    return pd.DataFrame([r.asDict() for r in found.collect()], columns=found.columns).astype("int64").sort_values("range", ignore_index=True)


@dataclass(frozen=True)
class Cuts:
    """``keys[i]`` is the first key of part ``i + 1``; ``rows[i]`` counts the documents before it."""

    keys: np.ndarray
    rows: np.ndarray


def find_cuts(keys: DataFrame, wanted: int, per_part: int, tolerance: float) -> Cuts:
    """Cut the documents of ``keys`` (key, size) into ``wanted`` shards of ``per_part`` parts each.

    A shard boundary is off by at most ``tolerance`` of a shard's bytes, or by half the size of
    the documents that share the key there. Ranges and probes, not documents, reach the driver.
    """
    ranges = _count(keys, np.empty(0, np.int64))
    parts = wanted * per_part
    if ranges.empty or parts == 1:
        return Cuts(np.zeros(parts - 1, np.int64), np.zeros(parts - 1, np.int64))
    total = int(ranges["bytes"].sum())
    at = np.arange(1, parts)
    targets = total * at / parts
    allowed = np.where(at % per_part == 0, tolerance * per_part, TASK_TOLERANCE) * total / parts
    while True:
        ends = np.concatenate([[0], np.cumsum(ranges["bytes"])])
        holds = np.minimum(np.searchsorted(ends, targets, "right") - 1, len(ranges) - 1)
        after = targets - ends[holds] > ends[holds + 1] - targets
        nearest = holds + after
        low, high = (ranges[c].to_numpy() for c in ("low", "high"))
        open_ = np.unique(holds[(np.abs(ends[nearest] - targets) > allowed) & (low[holds] < high[holds])])
        if not len(open_):
            starts = np.append(low, high[-1] + 1)
            return Cuts(starts[nearest], np.concatenate([[0], np.cumsum(ranges["rows"])])[nearest])
        each = max(2, PROBES * len(targets) // len(open_))
        finer = {int(low[r]) + -(-(int(high[r]) - int(low[r])) * i // each) for r in open_ for i in range(1, each + 1)}
        ranges = _count(keys, np.array(sorted(finer.union(low[1:].tolist())), np.int64))


def shard(df: DataFrame, shards: int = 24, text_col: str = "text", id_col: str = "doc_id", tolerance: float = 0.001) -> DataFrame:
    """Move each row into one of ``shards`` shards of nearly equal bytes; add ``shard`` and ``slot``.

    Slots count the rows of a shard from 0 without gaps. Rows of a shard lie in the partitions
    of the result in slot order, so writing it with ``partitionBy("shard")`` gives whole shards.
    Null texts count as empty. Rows equal in text and id share a key and stay together; with
    fewer rows than shards some shards are empty. Other columns are kept, and columns with the
    names of the results are replaced.
    """
    rows = df.drop("shard", "slot", "_place", "_key")
    keyed = rows.withColumn("_key", order_key(F.col(text_col), F.col(id_col)))
    keys = store_table(keyed.select(F.col("_key").alias("key"), size_of(F.col(text_col)).alias("size")), "keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_part = max(1, -(-total // (shards * TASK_BYTES)))
    cuts = find_cuts(keys, shards, per_part, tolerance)
    before = np.concatenate([[0], cuts.rows])
    before -= np.repeat(before[::per_part], per_part)

    @F.pandas_udf("part int, before long")
    def place(key: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(cuts.keys, key, "right")
        return pd.DataFrame({"part": part.astype("int32"), "before": before[part]})

    placed = keyed.withColumn("_place", place("_key")).repartitionById(shards * per_part, F.col("_place.part"))
    # The lower 33 bits of the generated id count the rows of a partition from 0.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return placed.sortWithinPartitions("_key", id_col).select(
        *rows.columns, F.expr(f"_place.part div {per_part}").cast("int").alias("shard"), (F.col("_place.before") + position).alias("slot"))
