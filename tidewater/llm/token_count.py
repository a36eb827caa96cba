"""Token counts of texts under a byte-pair vocabulary, without producing tokens.

A word starts as one symbol per byte. The adjacent pair of lowest rank is merged until no
known pair is left: a heap holds the pairs by rank and place, and a linked list the symbols
that are left. The count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.byte_bpe import PIECES, REMEMBERED, byte_characters

#: How the vocabulary parts text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def count_merged(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Symbols left after merging; ``merges`` maps a pair to its rank and merged symbol."""
    size = left = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(*merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(heap)
    while heap:
        _, merged, i, pair = heappop(heap)
        j = after[i]
        if j >= size or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = merged, -1
        left -= 1
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            pair = merged, symbols[k]
            if pair in merges:
                heappush(heap, (*merges[pair], i, pair))
        h = before[i]
        if h >= 0:
            pair = symbols[h], merged
            if pair in merges:
                heappush(heap, (*merges[pair], h, pair))
    return left


class _Counts(dict):
    """Counts by key, worked out when first asked for."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, key: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[key] = n = self.count(key)
        return n


class TokenCounter:
    """Counts tokens as the tokenizers library does with the same vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        symbols = [vocabulary[c] for c in byte_characters()]
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        words = _Counts(lambda word: count_merged([symbols[b] for b in word.encode()], merges))
        self.pieces = _Counts(lambda piece: sum(words[w] for w in WORDS.findall(piece)))

    def count(self, text: str) -> int:
        """Each special string is one token; the texts between them are counted separately."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.pieces.__getitem__, PIECES.findall(p))) for p in parts)


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter for a vocabulary file, read once per worker."""
    return TokenCounter(path)


def token_count(text: Column, path: str) -> Column:
    """Tokens of a text under a byte-level BPE file in the tokenizers library's format; 0 for null."""
    @F.pandas_udf("long")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(path).count
        for part in texts:
            yield part.map(count).astype("int64")

    return counted(F.coalesce(text, F.lit("")))
