"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact confirmation.

A document is its set of word shingles. Documents with equal sets form one class, so any
number of exact copies costs one class. Classes that share a band of MinHash values are
candidates. Of each MinHash value the last byte is
kept. The number of equal ones is read in batches, and a candidate is given
up as soon as the posterior probability that its similarity reaches the threshold falls
below the accepted miss probability. What survives is confirmed on the full shingle sets.

No bucket is expanded into all its pairs. First every class is compared with one pivot of
each bucket, the class of the smallest document; confirmed links form groups. Then classes of
buckets that still hold several groups are paired by their rarest shingles: with shingles
ordered by frequency, two similar sets have one in common near the start of both. In a large
group of edited copies the rarest shingles come from the edits, so only copies that share an
edit, or have hardly any, meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import arrays
from tidewater.llm.components import connected_components
from tidewater.session import store_table

BANDS, ROWS = 30, 5
HASHES = BANDS * ROWS
BATCH = 30
#: Counters of the frequency table that orders shingles: 1 MB, however many shingles there are.
COUNTERS = 1 << 18
_DRAW = np.random.default_rng(11)
_A = _DRAW.integers(0, 1 << 31, HASHES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_B = _DRAW.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]


def least_agreements(similarity: float, miss: float) -> dict[int, int]:
    """After n compared MinHash values, the fewest equal ones that keep a pair.

    With a uniform prior, the posterior probability that the similarity is at least ``s``
    after m of n equal values is P(Binomial(n + 1, s) <= m).
    """
    out = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out[n] = m
    return out


def _signature(sets: np.ndarray) -> np.ndarray:
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(sets), 4096):
        part = (sets[at : at + 4096] >> np.uint64(32)).astype(np.uint32)
        np.minimum(out, (part * _A + _B).min(axis=1), out=out)
    return out


def _class_id(sets: np.ndarray) -> int:
    """Equal for equal shingle sets, and for others with a probability of about 2**-64."""
    mixed = arrays.mix(sets)
    total = arrays.mix(np.array([mixed.sum(dtype=np.uint64) ^ np.uint64(len(sets))]))
    return int((total ^ np.bitwise_xor.reduce(mixed)).view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each text's sorted distinct shingle hashes."""
    fold = arrays.byte_fold()
    for batch in arrays.slices(batches, "text"):
        _, _, hashes, first = arrays.words(*arrays.flat(batch["text"]), fold)
        runs, first = arrays.shingles(hashes, first, width)
        yield batch, [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = arrays.mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch, sets in _sets(batches, width):
            signatures = np.stack([_signature(s) for s in sets])
            bands = np.broadcast_to(salt, (len(sets), BANDS)).copy()
            for j in range(ROWS):
                bands = arrays.mix(bands * np.uint64(0x9E3779B97F4A7C15) + signatures[:, j::ROWS])
            some = np.array([len(s) > 0 for s in sets])
            ends = np.cumsum(some * BANDS)
            yield pa.record_batch({
                "id": batch["id"],
                "class": pa.array([_class_id(s) if len(s) else None for s in sets], pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "signature": pa.array([x.tobytes() for x in signatures.astype(np.uint8)], pa.binary()),
                "bands": arrays.int_lists(bands[some].reshape(-1), ends),
            })
    return run


def _wanted_sets(width: int, bits: np.ndarray):
    """Shingle sets of the texts whose slot is in the bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(arrays.in_bitmap(bits, b["slot"].to_numpy()))) for b in batches)
        for _, sets in _sets(chosen, width):
            sets = [s for s in sets if len(s)]
            yield pa.record_batch({
                "class": pa.array([_class_id(s) for s in sets], pa.int64()),
                "shingles": arrays.int_lists(np.concatenate([np.empty(0, np.uint64), *sets]), np.cumsum([len(s) for s in sets], dtype=np.int64)),
            })
    return run


def _compare(least: dict[int, int]):
    """Count equal MinHash values batch by batch, giving up pairs that fall below the bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (arrays.flat(batch[c])[0].reshape(-1, HASHES) for c in ("x", "y"))
            agree, alive = np.zeros(len(x), np.int32), np.arange(len(x))
            for n, fewest in least.items():
                agree[alive] += (x[alive, n - BATCH : n] == y[alive, n - BATCH : n]).sum(axis=1, dtype=np.int32)
                alive = alive[agree[alive] >= fewest]
            likely = np.zeros(len(x), bool)
            likely[alive] = True
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "agree": pa.array(agree)}).filter(pa.array(likely))
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of this partition fall on each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        counts += np.bincount(pc.list_flatten(batch["shingles"]).to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"counter": pa.array(used, pa.int32()), "n": pa.array(counts[used])})


def _frequencies(sets: DataFrame) -> np.ndarray:
    """Counts of shingles by their last bits; the driver gets one row per counter at most."""
    found = sets.select("shingles").mapInArrow(_count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.uint32)
    counts[found["counter"].to_numpy()] = np.minimum(found["n"].to_numpy(), 0xFFFFFFFF)
    return counts


def _rarest(counts: np.ndarray, percent: int):
    """The shingles of each set, rarest first, of which any similar set has at least one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shingles = batch["shingles"][k].values.to_numpy()
                n = len(shingles)
                rare = shingles[np.lexsort((shingles, counts[shingles & (COUNTERS - 1)]))][: n - -(-n * percent // 100) + 1]
                yield pa.record_batch({
                    "class": pa.array(np.full(len(rare), batch["class"][k].as_py())),
                    "root": pa.array(np.full(len(rare), batch["root"][k].as_py())),
                    "n": pa.array(np.full(len(rare), n)), "place": pa.array(np.arange(len(rare))), "shingle": pa.array(rare),
                })
    return run


def _pairs_by_rarest(rarest: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes of different groups whose first common shingle leaves room for a link.

    Sets of x and y shingles are linked if they share at least ``percent * (x + y) / (100 + percent)``.
    Of the smaller set, the first common shingle therefore comes in its first ninth (for 80 %).
    """
    small, large = (rarest.select("shingle", *(F.col(c).alias(c + side) for c in ("class", "root", "n", "place"))) for side in "12")
    small = small.where((F.col("n1") - F.col("place1")) * (100 + percent) >= 2 * percent * F.col("n1"))
    left = F.least(F.col("n1") - F.col("place1"), F.col("n2") - F.col("place2"))
    return small.join(large, "shingle").where(
        (F.struct("n1", "class1") < F.struct("n2", "class2")) & (F.col("root1") != F.col("root2"))
        & (F.col("n1") * 100 >= F.col("n2") * percent) & (left * (100 + percent) >= (F.col("n1") + F.col("n2")) * percent)
    ).select(F.col("class1").alias("a"), F.col("class2").alias("b")).distinct()


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
    width: int = 5, percent: int = 80, miss: float = 1e-6,
) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are parted by ASCII white space, with A-Z in lower case; a text with fewer than
    ``width`` words is one shingle. One row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (it is that id).

    Repeated rows and repeated ids each get their row. Null, empty and blank texts have no
    shingles, link with nothing and keep their own id. A null id never becomes a group's
    smallest id unless all ids of the group are null; such rows are kept. Other columns are
    ignored.
    """
    spark = df.sparkSession
    id_type = df.schema[id_col].dataType
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = store_table(
        docs.mapInArrow(_describe(width), T.StructType([
            T.StructField("id", id_type), T.StructField("class", T.LongType()), T.StructField("n_shingles", T.LongType()),
            T.StructField("signature", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
        ])), "minhash")

    banded = described.select(F.explode("bands").alias("band"), "id", "class")
    buckets = (
        banded.groupBy("band")
        .agg(F.min(F.struct("id", "class"))["class"].alias("pivot"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low <> high").select("band", "pivot")
    )
    members = store_table(banded.join(buckets, "band").select("band", "pivot", "class").distinct(), "members")
    classes = members.select("class").distinct()
    signatures = store_table(
        described.join(classes, "class").groupBy("class")
        .agg(F.first("signature").alias("signature"), F.min("id").alias("id")), "signatures")

    bits = arrays.bitmap(signatures.select(arrays.bitmap_slot("id").alias("slot")), "slot")
    sets = store_table(
        docs.select("text", arrays.bitmap_slot("id").alias("slot"))
        .mapInArrow(_wanted_sets(width, bits), "class long, shingles array<long>")
        .join(classes, "class", "left_semi").groupBy("class").agg(F.first("shingles").alias("shingles")), "sets")

    least = least_agreements(percent / 100, miss)

    def compared(pairs: DataFrame) -> DataFrame:
        x = signatures.select(F.col("class").alias("a"), F.col("signature").alias("x"))
        y = signatures.select(F.col("class").alias("b"), F.col("signature").alias("y"))
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(
            _compare(least), "a long, b long, agree int")

    def confirmed(pairs: DataFrame) -> DataFrame:
        x = sets.select(F.col("class").alias("a"), F.col("shingles").alias("x"))
        y = sets.select(F.col("class").alias("b"), F.col("shingles").alias("y"))
        shared = F.size(F.array_intersect("x", "y"))
        return (
            pairs.join(x, "a").join(y, "b")
            .select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("both"))
            .where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b"))

    to_pivot = members.where("class <> pivot").select(F.col("class").alias("a"), F.col("pivot").alias("b")).distinct()
    best = compared(to_pivot).groupBy("a").agg(F.max_by("b", F.struct("agree", "b")).alias("b"))
    links = store_table(confirmed(best), "links")
    groups = connected_components(links)

    placed = (
        members.select("band", "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select("band", "class", F.coalesce("root", "class").alias("root")))
    divided = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    undecided = store_table(sets.join(placed.join(divided, "band").select("class", "root").distinct(), "class"), "undecided")
    rarest = undecided.mapInArrow(
        _rarest(_frequencies(undecided), percent), "class long, root long, n long, place long, shingle long")
    more = store_table(confirmed(compared(_pairs_by_rarest(store_table(rarest, "rarest"), percent)).select("a", "b")), "links")
    groups = connected_components(links.union(more))

    grouped = (
        described.where("class is not null").groupBy("class").agg(F.min("id").alias("first_id"))
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select("class", "first_id", F.coalesce("root", "class").alias("root")))
    component = grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("component")), "root").select("class", "component")
    found = described.join(component, "class", "left").select("id", "n_shingles", F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component")).alias("component_id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def deduplicate(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id, with all columns.

    Of equal rows one stays. Rows with a null id stay if no row of their group has an id and
    no other row without one comes before them.
    """
    row = arrays.row_identity(df)
    key = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), row.alias("row"))
    found = near_duplicates(df.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", width=width, percent=percent)
    kept = found.where("kept").select(F.col("key.row").alias("kept row")).distinct()
    marked = df.withColumn("kept row", row)
    return marked.join(kept, "kept row", "left_semi").dropDuplicates(["kept row"]).select(df.columns)
