"""Marked spans of texts: their column type, digests and redaction.

A span has a kind and code point positions, the end exclusive.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Span = tuple[str, int, int]
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def joined(base: list[Span], extra: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Base spans and those extra spans that overlap no base span, by start and then by kind as listed."""
    free = [e for e in extra if all(e[2] <= b[1] or e[1] >= b[2] for b in base)] if base else extra
    return sorted({*base, *free}, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def as_array(rows: list[list[Span]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in rows], ARROW_SPANS)


def redact(text: str | None, spans: list[Span], mark: str = "[{}]") -> str | None:
    """The text with each run of overlapping spans replaced by the kind of its first span."""
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], mark.format(kind)]
        at = max(at, end)
    return "".join([*out, text[at:]])


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, (kind,))).cast("long")
