"""Byte-level BPE encoding and decoding of text columns with the tokenizers library.

Ranks come from a tiktoken rank file; the ids equal those of the tiktoken library. Texts are
cut at white space, where no token can cross, and each worker keeps the ids of the pieces it
has met, so the library encodes a repeated word once. Token ids are stored packed, as
little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewater.llm import arrays

#: A word with the white space before it. A token never crosses from other characters to
#: white space, so texts can be cut in front of white space.
_SPACE = "\t-\r \x85\xa0  -     　"
PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Pieces that a worker remembers; it starts afresh when there are more.
REMEMBERED = 400_000
#: The same for token ids, which take more memory, and only of pieces up to this many characters.
REMEMBERED_IDS, LONGEST = 100_000, 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it has one, else the next from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each id of a rank file, without building its tokenizer."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


@lru_cache(maxsize=2)
def load(path: str):
    """The tokenizer for a rank file."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    # Each Spark task has its own worker process, so threads inside one would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    ranks = read_ranks(path)
    characters = byte_characters()
    names = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = []
    for token, rank in ranks.items():
        splits = ((token[:k], token[k:]) for k in range(1, len(token)))
        merges += [(rank, ranks[a], ranks[b], names[a], names[b]) for a, b in splits if a in ranks and b in ranks]
    model = models.BPE({names[t]: r for t, r in ranks.items()}, [m[3:] for m in sorted(merges)], ignore_merges=True, cache_capacity=0)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


_known: dict[str, dict[str, bytes]] = {}


def encode_texts(texts: list[str], path: str) -> list[bytes]:
    """The packed token ids of each text."""
    tokenizer = load(path)
    pieces = [PIECES.findall(t) for t in texts]
    known = _known.setdefault(path, {})
    if len(known) > REMEMBERED_IDS:
        known.clear()
    new = {p for found in pieces for p in found if p not in known}
    for piece in new:  # one by one: the library's batch calls keep memory that they don't give back
        known[piece] = array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
    joined = [b"".join(map(known.__getitem__, found)) for found in pieces]
    for piece in new:
        if len(piece) > LONGEST:
            del known[piece]
    return joined


def character_starts(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all tokens of a batch of texts, the character of its text in which it starts, and whether it starts inside one."""
    opens = (data & 0xC0) != 0x80
    character = np.cumsum(opens) - 1
    ends = np.cumsum(lengths[ids])
    at = ends - lengths[ids]
    text = np.searchsorted(offsets, at, "right") - 1
    return character[at] - character[offsets[text]], ~opens[at]


_ENCODED = {"token_ids": T.BinaryType(), "token_starts": T.BinaryType(), "split_tokens": T.LongType()}
_DECODED = {"decoded": T.BinaryType()}
Batches = Iterator[pa.RecordBatch]


def _encoder(path: str, text_col: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        lengths = np.array([len(t) for t in token_bytes(path)])
        for batch in arrays.slices(batches, text_col):
            coded = encode_texts([t or "" for t in batch[text_col].to_pylist()], path)
            counts = np.array([len(c) // 4 for c in coded])
            starts, inside = character_starts(*arrays.flat(batch[text_col]), np.frombuffer(b"".join(coded), "<u4"), lengths)
            ends = np.cumsum(counts)
            packed = starts.astype("<u4").tobytes()  # Arrow never gives back slices of a memoryview
            within = np.concatenate([[0], np.cumsum(inside)])
            yield pa.record_batch([
                *batch.columns, pa.array(coded, pa.binary()),
                pa.array([packed[4 * (e - n) : 4 * e] for e, n in zip(ends, counts, strict=True)], pa.binary()),
                pa.array(within[ends] - within[ends - counts], pa.int64())], [*batch.schema.names, *_ENCODED])
        _known.clear()  # the worker may run other tasks next
    return run


def _decoder(path: str, ids_col: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        table = token_bytes(path)
        for batch in arrays.slices(batches, ids_col):
            decoded = [b"".join(map(table.__getitem__, array("I", x or b""))) for x in batch[ids_col].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, *_DECODED])
    return run


def _with_columns(df: DataFrame, run: Callable[[Batches], Batches], added: dict[str, T.DataType]) -> DataFrame:
    rest = df.drop(*added)
    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, *(T.StructField(c, t) for c, t in added.items())]))


def encode(df: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add packed ``token_ids``, packed ``token_starts`` (the character in which each token
    starts) and ``split_tokens``, the number of tokens that start inside a character.

    Special strings are ordinary text. Null and empty texts have no tokens. Rows are kept as
    they are, with all columns; columns with the names of the results are replaced.
    """
    return _with_columns(df, _encoder(path, text_col), _ENCODED)


def decode(df: DataFrame, path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes of packed token ids; null ids give no bytes.

    A character whose bytes are spread over tokens comes back whole, as bytes are joined
    before anything reads them as text.
    """
    return _with_columns(df, _decoder(path, ids_col), _DECODED)


def encode_and_decode(df: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """What ``decode`` gives for the result of ``encode``, in one Python process per task instead of two."""
    encoded, decoded = _encoder(path, text_col), _decoder(path, "token_ids")
    return _with_columns(df, lambda batches: decoded(encoded(batches)), _ENCODED | _DECODED)
