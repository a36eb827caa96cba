"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, from the left and from the right,
and gives every byte a probability for each language. A document's probability is the mean
over all its bytes. Training is backpropagation through time with numpy, on snippets from a
bounded number of labelled rows per language; prediction runs where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import arrays

WINDOW, UNITS = 64, 8
UNDETERMINED = "und"
_FOLD = arrays.byte_fold(b"\x00")


@dataclass
class LanguageModel:
    """Languages and weights. Per direction (left to right first): ``read`` maps a byte to its
    gate inputs (reset, update, candidate), ``recur`` the state to them, ``bias`` is added to the
    state's part of the candidate. ``label`` and ``prior`` turn both states into languages."""

    languages: list[str]
    read: np.ndarray
    recur: np.ndarray
    bias: np.ndarray
    label: np.ndarray
    prior: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.read, self.recur, self.bias, self.label, self.prior]


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte windows covering every text, which bytes are text and not padding, and each window's text."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[text] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    real = at < offsets[text + 1][:, None]
    return np.where(real, _FOLD[data][np.minimum(at, len(data) - 1)] if len(data) else 0, 0).astype(np.uint8), real, text


def _run(model: LanguageModel, way: int, x: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction after each byte, as (byte, unit, window)."""
    h = np.zeros((UNITS, x.shape[1]), np.float32)
    states = np.empty((WINDOW, *h.shape), np.float32)
    # A logistic gate is (1 + tanh(a / 2)) / 2, which numpy computes faster.
    half = np.repeat(np.float32([0.5, 0.5, 1]), UNITS)
    read, recur = model.read[way] * half, np.ascontiguousarray((model.recur[way] * half).T)
    rows, into = np.empty((x.shape[1], 3 * UNITS), np.float32), np.empty((3 * UNITS, x.shape[1]), np.float32)
    x = x.astype(np.intp)
    bias = model.bias[way][:, None]
    for t in range(WINDOW)[:: 1 - 2 * way]:
        np.copyto(into, read.take(x[t], axis=0, mode="clip", out=rows).T)
        back = recur @ h
        gates = into[: 2 * UNITS] + back[: 2 * UNITS]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        r, z = gates[:UNITS], gates[UNITS:]
        m = back[2 * UNITS :]
        m += bias
        n = r * m
        n += into[2 * UNITS :]
        np.tanh(n, out=n)
        if trace is not None:
            trace.append((t, h, r, z, m, n))
        h = np.subtract(h, n, out=states[t])
        h *= z
        h += n
    return states


def _label(model: LanguageModel, left: np.ndarray, right: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Language probabilities of each byte, as (byte, language, window); 0 for padding."""
    out = model.label[:UNITS].T @ left
    out += model.label[UNITS:].T @ right
    out += model.prior[:, None]
    np.exp(np.minimum(out, 60, out=out), out=out)
    out *= (real / out.sum(axis=1))[:, None]
    return out


def _gradients(model: LanguageModel, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean cross entropy over all real bytes, by backpropagation through time."""
    traces: tuple[list, list] = ([], [])
    states = [_run(model, way, x, traces[way]) for way in (0, 1)]
    error = _label(model, *states, real)
    error[:, y, np.arange(len(y))] -= real
    error /= real.sum()
    grads = [np.zeros_like(w) for w in model.weights()]
    read, recur, bias, label, prior = grads
    label += np.concatenate([np.tensordot(s, error, ((0, 2), (0, 2))) for s in states])
    prior += error.sum(axis=(0, 2))
    onehot = np.zeros((256, x.shape[1]), np.float32)
    place = np.arange(x.shape[1])
    for way in (0, 1):
        into = model.label[way * UNITS : (way + 1) * UNITS] @ error
        dh = np.zeros_like(into[0])
        for t, h, r, z, m, n in reversed(traces[way]):
            dh = dh + into[t]
            dn = dh * (1 - z) * (1 - n * n)
            dr, dz = dn * m * r * (1 - r), dh * (h - n) * z * (1 - z)
            state_part = np.concatenate([dr, dz, dn * r])
            onehot[x[t], place] = 1
            read[way] += onehot @ np.concatenate([dr, dz, dn]).T
            onehot[x[t], place] = 0
            recur[way] += h @ state_part.T
            bias[way] += (dn * r).sum(axis=1)
            dh = dh * z + model.recur[way] @ state_part
    return grads


def fit(texts: list[str], languages: list[str], *, steps: int = 240, batch: int = 192, rate: float = 0.02, seed: int = 3) -> LanguageModel | None:
    """Train on labelled snippets with Adam; None without labelled text."""
    names = sorted(set(languages))
    data = [t.encode() for t in texts]
    x, real, text = windows(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    if not len(x):
        return None
    y = np.array([names.index(n) for n in languages])[text]
    draw = np.random.default_rng(seed)
    shapes = ((2, 256, 3 * UNITS), (2, UNITS, 3 * UNITS), (2, UNITS), (2 * UNITS, len(names)), (len(names),))
    model = LanguageModel(names, *(draw.normal(0, 0.3, s).astype(np.float32) for s in shapes))
    of_language = [np.flatnonzero(y == k) for k in range(len(names))]
    of_language = [rows for rows in of_language if len(rows)]
    first, second = ([np.zeros_like(w) for w in model.weights()] for _ in range(2))
    for step in range(1, steps + 1):
        picked = np.array([draw.choice(of_language[k]) for k in draw.integers(0, len(of_language), batch)])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(model.weights(), _gradients(model, x[picked].T, real[picked].T, y[picked]), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _dealt(df: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int, *others: str) -> DataFrame:
    """Labelled rows dealt by a hash of their id into hands of about ``per_language`` rows of each language."""
    known = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), *others).where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().withColumn("share", F.lit(float(per_language)) / F.col("count")).drop("count")
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    return known.join(F.broadcast(counts), "lang").withColumn("hand", F.floor(part / F.col("share")))


def train(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *, per_language: int = 500, chars: int = 240) -> LanguageModel | None:
    """Train on one snippet of ``chars`` characters from about ``per_language`` rows of each language.

    Rows and the place of the snippet are chosen by a hash of the id. Rows with a null
    text or language are left out.
    """
    place = F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.length("text") - chars + 1, F.lit(1))) + 1
    rows = (
        _dealt(df, id_col, text_col, lang_col, per_language).where("hand = 0")
        .select("lang", F.substring("text", place.cast("int"), F.lit(chars)).alias("text")).orderBy("lang", "text").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def least_score(df: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *,
                lost: float = 0.001, per_language: int = 500) -> float:
    """The score that all but a share ``lost`` of texts in known languages reach.

    It is measured on the whole texts of all labelled rows that ``train`` did not see. A text in
    another language often stays below it. With a single language every text scores 1, and
    nothing can be told. Without such rows it is 0.
    """
    unseen = _dealt(df, id_col, text_col, lang_col, per_language).where("hand > 0")
    return _reached(identify(unseen.select("text"), model), lost)


def least_score_found(found: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *,
                      lost: float = 0.001, per_language: int = 500) -> float:
    """``least_score`` of rows that ``identify`` has scored already."""
    return _reached(_dealt(found, id_col, text_col, lang_col, per_language, "lang_pred", "score").where("hand > 0"), lost)


def _reached(scored: DataFrame, lost: float) -> float:
    scored = scored.where(F.col("lang_pred") != UNDETERMINED)
    return scored.agg(F.percentile_approx("score", lost, 10_000)).first()[0] or 0.0


def probabilities(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the mean over its bytes of the language probabilities; 0 for an empty text."""
    x, real, text = windows(data, offsets)
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    for low in range(0, len(x), 2048):
        part = slice(low, low + 2048)
        bytes_, kept = np.ascontiguousarray(x[part].T), real[part].T
        np.add.at(out, text[part], _label(model, _run(model, 0, bytes_), _run(model, 1, bytes_), kept).sum(axis=0).T)
    return out / np.maximum(np.diff(offsets), 1)[:, None]


def identify(df: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language and its probability.

    Every byte of a text counts. Null texts, texts without a letter and all texts when there
    is no model are ``und`` with score 0. Rows, repeated ones too, are kept as they are, with
    all columns; ``lang_pred`` and ``score`` replace columns of these names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text_col):
            names, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            if model:
                found = probabilities(model, *arrays.flat(batch[text_col]))
                scores = np.where(letters := batch["has_letter "].to_numpy(zero_copy_only=False), found.max(axis=1), 0.0)
                names = [model.languages[k] if some else UNDETERMINED for k, some in zip(found.argmax(axis=1), letters, strict=True)]
            kept = batch.select(columns)
            yield pa.record_batch([*kept.columns, pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0))], [*columns, "lang_pred", "score"])

    rest = df.drop("lang_pred", "score")
    columns = rest.columns
    schema = T.StructType([*rest.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rest.withColumn("has_letter ", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, schema)
