"""Find benchmark items inside documents, also where they were slightly edited.

Words are the symbols of an edit distance. A CGK embedding walks through a passage and, at
each step, moves on or stays by a random bit that depends on the step and the current word;
two passages with a small edit distance then read the same word at most steps. Keys made of
a few sampled steps, over many independent walks, find close passages by equality, which
Spark joins. Every candidate is confirmed by its exact edit distance to the item.

Only passages that share enough word pairs with some item are embedded, since each edit
breaks at most two pairs. The pairs of all items are kept in a bitmap of fixed size. Passages
start where known pairs begin and, in longer runs of them, so often that one start falls on
each copy's first words, whatever stands before it. Items of a few words are found by a join on
their words, and with one edit by joins on their words with one left out.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import arrays
from tidewater.session import store_table

WALKS, SAMPLED = 48, 4
_DRAW = np.random.default_rng(5)
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_FOLD = arrays.byte_fold(_SEPARATORS)
#: Scripts written without spaces between words.
_UNSPACED = "".join(rf"\p{{{x}}}" for x in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))


@lru_cache(maxsize=1)
def _parting() -> str:
    """A pattern for characters that are words of their own, as its group, and for punctuation beyond ASCII."""
    marks = [c for c in range(128, sys.maxunicode + 1) if (kind := unicodedata.category(chr(c)))[0] in "PSZ" or kind == "Cc"]
    cuts = [0, *(k for k in range(1, len(marks)) if marks[k] > marks[k - 1] + 1), len(marks)]
    spans = "".join(rf"\x{{{marks[a]:X}}}-\x{{{marks[b - 1]:X}}}" for a, b in zip(cuts[:-1], cuts[1:], strict=True))
    return f"[{spans}]|([{_UNSPACED}])"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the index of each text's first word."""
    parted = pc.replace_substring_regex(texts.cast(pa.large_string()), _parting(), r" \1 ")
    return arrays.words(*arrays.flat(parted), _FOLD)[2:]


def _run_slots(hashes: np.ndarray, width: int) -> np.ndarray:
    """The bitmap slot of each run of ``width`` words."""
    runs = hashes[: max(len(hashes) - width + 1, 0)]
    for k in range(1, width):
        runs = arrays.mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)])
    return (runs % np.uint64(arrays.BITMAP_SLOTS)).astype(np.int64) + 1


def _next_pairs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bitmap slot of each word with the next one, and whether there is a next one in its text."""
    following = np.roll(hashes, -1)
    paired = np.ones(len(hashes), bool)
    ends = first[1:][first[1:] > 0] - 1
    paired[ends] = False
    slots = arrays.mix(hashes * np.uint64(0x9E3779B97F4A7C15) + following) % np.uint64(arrays.BITMAP_SLOTS)
    return slots.astype(np.int64) + 1, paired


def walk_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, scales: list[int]) -> np.ndarray:
    """For each passage, one key per walk and scale; scale s reads about 2**s words."""
    salts = np.random.default_rng(17).integers(0, 1 << 63, (2 << max(scales), WALKS), dtype=np.uint64)
    sampled = [np.argsort(np.random.default_rng(s).random((WALKS, 2 << s)), axis=1)[:, :SAMPLED] for s in scales]
    keys = np.stack([arrays.mix(np.arange(1, WALKS + 1, dtype=np.uint64) * np.uint64(64) + np.uint64(s)) for s in scales])
    keys = np.broadcast_to(keys, (len(starts), *keys.shape)).copy()
    at, ends = np.repeat(starts[:, None], WALKS, axis=1), ends[:, None]
    padded = np.append(hashes, np.uint64(0))
    for step, salt in enumerate(salts):
        word = np.where(at < ends, padded[np.minimum(at, len(hashes))], np.uint64(0))
        for k, steps in enumerate(sampled):
            if step < 2 << scales[k] and len(here := np.flatnonzero((steps == step).any(axis=1))):
                keys[:, k, here] = arrays.mix(keys[:, k, here] * np.uint64(0x9E3779B97F4A7C15) + word[:, here])
        at += (((word + salt) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(63)).astype(np.int64)
    return keys.reshape(len(starts), -1)


def _items(edits: float, min_words: int):
    """Each item's words, word pairs and the keys of its first positions; a short item has all its words as one run, and no keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            hashes, first = _words(batch["text"])
            slots, paired = _next_pairs(hashes, first)
            rows = []
            for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                if b - a >= min_words:
                    begins = np.arange(a, a + int(edits * (b - a)) + 1)
                    keys = walk_keys(hashes, begins, np.full(len(begins), b), [int(b - a).bit_length() - 1])
                    rows.append((i, hashes[a:b], slots[a:b][paired[a:b]], np.unique(keys)))
                elif b > a:
                    rows.append((i, hashes[a:b], _run_slots(hashes[a:b], b - a), hashes[:0]))
            if rows:
                chosen, *lists = zip(*rows, strict=True)
                yield pa.record_batch([batch["item"].take(pa.array(chosen)), *(
                    arrays.int_lists(np.concatenate(x), np.cumsum([len(y) for y in x])) for x in lists
                )], ["item", "item_words", "pairs", "item_keys"])
    return run


def _short_runs(bits: np.ndarray, widths: list[int]):
    """The runs of words of each text that may be a short item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            hashes, first = _words(batch["text"])
            for width in widths:
                at = np.flatnonzero(arrays.in_bitmap(bits, _run_slots(hashes, width)))
                text = np.searchsorted(first, at, "right") - 1
                whole = at + width <= first[text + 1]
                at, text = at[whole], text[whole]
                runs = hashes[at[:, None] + np.arange(width)].reshape(-1)
                yield pa.record_batch([batch["id"].take(pa.array(text)), arrays.int_lists(runs, np.arange(1, len(at) + 1) * width)], ["id", "item_words"])
    return run


def _key(words: list[np.ndarray]) -> np.ndarray:
    """One key for each row of words, given column by column."""
    keys = np.full(len(words[0]), len(words), np.uint64)
    for column in words:
        keys = arrays.mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def _keys_with_gap(words: np.ndarray) -> list[np.ndarray]:
    """The keys of rows of words with one word left out, for each place in turn."""
    columns = list(words.T)
    return [_key(columns[:j] + columns[j + 1 :]) for j in range(len(columns))]


def _short_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys by which a short item is found where one word was replaced, added or dropped, and its word pairs."""
    for batch in batches:
        for i, words in enumerate(batch["item_words"]):
            row = words.values.to_numpy().view(np.uint64)
            keys = np.unique(np.concatenate([_key(list(row[:, None])), *_keys_with_gap(row[None])]))
            yield pa.record_batch([*(batch[c].slice(i, 1) for c in ("item", "item_words")), *(
                arrays.int_lists(x, np.array([len(x)])) for x in (keys, _run_slots(row, 2)))], ["item", "item_words", "item_keys", "pairs"])


def _short_passages(pairs: np.ndarray, keys: np.ndarray, widths: list[int]):
    """The passages of each text that may hold a short item with one edit, with the key that tells."""
    whole, gapped = {*widths, *(w - 1 for w in widths)}, {*widths, *(w + 1 for w in widths)}
    reach = max(gapped)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            hashes, first = _words(batch["text"])
            slots, paired = _next_pairs(hashes, first)
            known = np.concatenate([[0], np.cumsum(paired & arrays.in_bitmap(pairs, slots))])
            # An edit breaks two of an item's pairs at most, and five words have four.
            starts = np.flatnonzero(known[np.minimum(np.arange(len(hashes)) + reach, len(hashes))] - known[:-1] >= 2)
            text = np.searchsorted(first, starts, "right") - 1
            for width in sorted(whole | gapped):
                inside = starts + width <= first[text + 1]
                at, of = starts[inside], text[inside]
                words = hashes[at[:, None] + np.arange(width)]
                found = [_key(list(words.T))] * (width in whole) + (_keys_with_gap(words) if width in gapped else [])
                for key in found:
                    hit = np.flatnonzero(arrays.in_bitmap(keys, (key % np.uint64(arrays.BITMAP_SLOTS)).astype(np.int64) + 1))
                    if len(hit):
                        yield pa.record_batch([batch["id"].take(pa.array(of[hit])), arrays.int_lists(words[hit].reshape(-1), np.arange(1, len(hit) + 1) * width),
                                               pa.array(key[hit].view(np.int64))], ["id", "words", "key"])
    return run


def _passages(bits: np.ndarray, edits: float, shortest: int, longest: int, scales: list[int]):
    """The passages of each text that may hold an item: their words and keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span, slack, stride = shortest - 1, int(edits * longest) + 1, int(edits * shortest) + 1
        for batch in arrays.slices(batches, "text"):
            hashes, first = _words(batch["text"])
            slots, paired = _next_pairs(hashes, first)
            hits = paired & arrays.in_bitmap(bits, slots)
            total = np.concatenate([[0], np.cumsum(hits)])
            at = np.flatnonzero(hits)
            text = np.searchsorted(first, at, "right") - 1
            begin, end = first[text], first[text + 1]
            dense = total[np.minimum(at + span, end)] - total[at] >= (1 - 2 * edits) * span
            opening = total[at] - total[np.maximum(at - 3, begin)] < 3
            opening |= (at - begin) % stride == 0
            at, text, begin, end = (x[dense & opening] for x in (at, text, begin, end))
            for low in range(0, len(at), 2048):
                s, t, b, e = (x[low : low + 2048] for x in (at, text, begin, end))
                keys = walk_keys(hashes, s, e, scales)
                parts = [hashes[x:y] for x, y in zip(np.maximum(s - slack, b), np.minimum(s + longest + slack, e), strict=True)]
                yield pa.record_batch([
                    batch["id"].take(pa.array(t)), arrays.int_lists(np.concatenate(parts), np.cumsum([len(p) for p in parts])),
                    arrays.int_lists(keys.reshape(-1), np.arange(1, len(s) + 1) * keys.shape[1]),
                ], ["id", "words", "keys"])
    return run


def least_edits(item: np.ndarray, passage: np.ndarray) -> int:
    """Edit distance in words between an item and the closest part of a passage."""
    place = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row[1:] + 1, row[:-1] + (passage != word))
        row = np.minimum.accumulate(np.concatenate([[i], new]) - place) + place
    return int(row.min())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["item_words"], batch["words"], strict=True)
        edits = [least_edits(a.values.to_numpy(), b.values.to_numpy()) for a, b in pairs]
        yield pa.record_batch([batch["id"], batch["item"], pa.array([len(x) for x in batch["item_words"]], pa.int32()),
                               pa.array(edits, pa.int32())], ["id", "item", "item_words", "edits"])


def _edited_copies(texts: DataFrame, known: DataFrame, out: T.StructType, edits: float) -> DataFrame:
    """Pairs of a text and an item with keys that it contains, also with edits; a pair can occur more than once."""
    longs = T.ArrayType(T.LongType())
    sizes = known.groupBy(F.floor(F.log2(F.size("item_words"))).cast("int").alias("scale")).agg(
        F.min(F.size("item_words")), F.max(F.size("item_words"))).collect()
    scales, shortest, longest = zip(*sorted(sizes), strict=True)
    bits = arrays.bitmap(known.select(F.explode("pairs").alias("pair")), "pair")

    passages = store_table(
        texts.mapInArrow(_passages(bits, edits, min(shortest), max(longest), list(scales)), T.StructType([
            T.StructField("id", out[0].dataType), T.StructField("words", longs), T.StructField("keys", longs)]))
        .withColumn("passage", F.monotonically_increasing_id()), "passages")
    numbered = store_table(known.select("item", "item_words", "item_keys", F.monotonically_increasing_id().alias("number")), "items")
    pairs = (
        passages.select("passage", F.explode("keys").alias("key"))
        .join(numbered.select("number", F.explode("item_keys").alias("key")), "key")
        .select("passage", "number").distinct())
    compared = (
        pairs.join(passages.select("passage", "id", "words"), "passage").join(numbered.select("number", "item", "item_words"), "number")
        .select("id", "item", "words", "item_words")
        .mapInArrow(_verify, T.StructType([T.StructField("id", out[0].dataType), T.StructField("item", out[1].dataType), *out[2:]])))
    return compared.where(F.col("edits") <= F.col("item_words") * edits)


def _short_edited(texts: DataFrame, short: DataFrame, out: T.StructType, edits: float) -> DataFrame:
    """Pairs of a text and a short item that it contains with one word edit."""
    longs = T.ArrayType(T.LongType())
    keyed = store_table(short.select("item", "item_words").mapInArrow(_short_keys, T.StructType([
        T.StructField("item", out[1].dataType), *(T.StructField(c, longs) for c in ("item_words", "item_keys", "pairs"))])), "short")
    widths = [r.width for r in keyed.select(F.size("item_words").alias("width")).distinct().collect()]
    # The number of slots is a power of two, so the lowest bits of a key are its remainder.
    slot = F.col("item_key").bitwiseAND(F.lit(arrays.BITMAP_SLOTS - 1)) + 1
    keys = arrays.bitmap(keyed.select(F.explode("item_keys").alias("item_key")).select(slot.alias("slot")), "slot")
    pairs = arrays.bitmap(keyed.select(F.explode("pairs").alias("pair")), "pair")
    passages = texts.mapInArrow(_short_passages(pairs, keys, widths), T.StructType([
        T.StructField("id", out[0].dataType), T.StructField("words", longs), T.StructField("key", T.LongType())])).distinct()
    compared = passages.join(keyed.select("item", "item_words", F.explode("item_keys").alias("key")), "key").select("id", "item", "words", "item_words").mapInArrow(
        _verify, T.StructType([T.StructField("id", out[0].dataType), T.StructField("item", out[1].dataType), *out[2:]]))
    return compared.where(F.col("edits") <= F.col("item_words") * edits)


def leaked_items(
    df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", *, edits: float = 0.2, min_words: int = 8,
) -> DataFrame:
    """Documents that contain a benchmark item with at most ``edits`` word edits per item word.

    One row per document id and item id: both ids, ``item_words`` and ``edits``, the smallest
    word edit distance found. Words are runs of letters and digits, A-Z in lower case, so
    punctuation, case and spacing don't hide a copy; in scripts without spaces each character
    is a word. Items with fewer than ``min_words`` words are found with one edit at most. Null
    and empty texts contain nothing and are contained nowhere; repeated rows and ids give one
    row; other columns are ignored.
    """
    out = T.StructType([T.StructField(id_col, df.schema[id_col].dataType), T.StructField(item_col, items.schema[item_col].dataType),
                        T.StructField("item_words", T.IntegerType()), T.StructField("edits", T.IntegerType())])
    longs = T.ArrayType(T.LongType())
    known = store_table(
        items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).mapInArrow(_items(edits, min_words), T.StructType([
            T.StructField("item", out[1].dataType), *(T.StructField(c, longs) for c in ("item_words", "pairs", "item_keys"))])), "items")
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = []
    short, known = (known.where(x) for x in (F.size("item_words") < min_words, F.size("item_words") >= min_words))
    if widths := [r.width for r in short.select(F.size("item_words").alias("width")).distinct().collect()]:
        bits = arrays.bitmap(short.select(F.explode("pairs").alias("pair")), "pair")
        runs = texts.mapInArrow(_short_runs(bits, widths), T.StructType([T.StructField("id", out[0].dataType), T.StructField("item_words", longs)]))
        found.append(runs.distinct().join(short.select("item", "item_words"), "item_words").select(
            "id", "item", F.size("item_words").alias("item_words"), F.lit(0).alias("edits")))
        editable = short.where(F.size("item_words") * edits >= 1)
        if not editable.isEmpty():
            found.append(_short_edited(texts, editable, out, edits))
    if not known.isEmpty():
        found.append(_edited_copies(texts, known, out, edits))
    if not found:
        return df.sparkSession.createDataFrame([], out)
    return (
        reduce(DataFrame.union, found).groupBy("id", "item")
        .agg(F.min_by("item_words", "edits").alias("item_words"), F.min("edits").alias("edits"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "item_words", "edits"))


def without_leaks(df: DataFrame, items: DataFrame, text_col: str = "text", **options: float) -> DataFrame:
    """The rows whose text contains none of the items, with all columns; options as for ``leaked_items``."""
    row = arrays.row_identity(df)
    leaks = leaked_items(df.select(row.alias("row"), F.col(text_col).alias("text")), items, "row", **options)
    leaking = store_table(leaks.select(F.col("row").alias("leaking row")).distinct(), "leaking")
    return df.withColumn("leaking row", row).join(leaking, "leaking row", "left_anti").select(df.columns)
