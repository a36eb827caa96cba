"""Secrets in texts: fixed patterns, and a linear-chain conditional random field over tokens.

The field tags each token as the begin of a secret, inside one, or outside. Its features are
the token's shape, the characters and words beside it and how code-like the text is. It is
trained with numpy on made-up lines that put random secrets and harmless look-alikes in
typical places. Scores for all tokens of a batch are table look-ups; Viterbi decoding runs
where they leave a choice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewater.llm import arrays
from tidewater.llm.spans import SPANS, Span, as_array, joined, redact

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "tagged")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

BEGIN, INSIDE, OUTSIDE = range(3)
_TOKEN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.-" + bytes(range(128, 256))
_FOLD = arrays.byte_fold(bytes(set(range(256)) - set(_TOKEN)))
_WORDS = 1 << 12
#: Values of each feature: joint shape, character before, character after, word before, word after, text.
_SIZES = (32 * 8 * 8, 8, 8, _WORDS, _WORDS, 4)


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of each fixed pattern; an assigned value counts from 12 characters."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return found


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte its shape flags (digit, upper case, lower case, letter beyond f, mark), and its group as a neighbour."""
    flags, group = np.zeros(256, np.uint8), np.full(256, 7, np.int64)
    for b in _TOKEN:
        c = chr(b)
        flags[b] = 1 if c in "0123456789" else 2 if "A" <= c <= "Z" else 4 if "a" <= c <= "z" else 16
        if b > 127 or c.lower() > "f":
            flags[b] |= 8
    for k, characters in enumerate((b" \t", b"\n\r", b"=", b":", b"\"'`", b"@&?#$%*!", b"()[]{}<>,;|")):
        group[list(characters)] = k
    return flags, group


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each token, its feature values (one column each) and each text's first token."""
    flags, group = _tables()
    starts, ends, hashes, first = arrays.words(data, offsets, _FOLD)
    if not len(starts):
        return starts, ends, np.empty((0, len(_SIZES)), np.int64), first
    kind = flags[data]
    shape = np.bitwise_or.reduceat(kind, starts).astype(np.int64)
    turns = np.zeros(len(data), np.uint8)
    turns[1:] = ((kind[1:] ^ kind[:-1]) & 7 > 0) & (kind[1:] > 0) & (kind[:-1] > 0)
    turns = np.minimum(np.add.reduceat(turns, starts, dtype=np.int64), 14) // 2
    length = np.minimum((ends - starts) // 5, 7)
    outer = np.concatenate([data, np.uint8([10])])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    before = np.where(starts > offsets[text], group[outer[starts - 1]], 1)
    after = np.where(ends < offsets[text + 1], group[outer[ends]], 1)
    word = (hashes % np.uint64(_WORDS - 1)).astype(np.int64) + 1
    previous, following = np.zeros_like(word), np.zeros_like(word)
    previous[1:], following[:-1] = word[:-1], word[1:]
    previous[first[:-1][np.diff(first) > 0]] = 0
    following[first[1:][np.diff(first) > 0] - 1] = 0
    marks = np.concatenate([[0], np.cumsum(np.isin(group[data], (2, 3, 6)))])[offsets]
    coded = np.minimum(np.diff(marks) * 20 // np.maximum(np.diff(offsets), 1), 3)[text]
    return starts, ends, np.stack([(shape * 8 + length) * 8 + turns, before, after, previous, following, coded], axis=1), first


def _line(draw: np.random.Generator) -> list[tuple[str, bool]]:
    """A made-up line as parts, each with whether it is a secret."""
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def pick(*options: str) -> str:
        return options[draw.integers(len(options))]

    def chars(alphabet: str, low: int, high: int) -> str:
        return "".join(alphabet[k] for k in draw.integers(0, len(alphabet), draw.integers(low, high)))

    def number(low: int, high: int) -> str:
        return chars(digits, low, high)

    def word() -> str:
        return pick(chars(lower, 1, 9), chars(lower, 1, 9).capitalize(), chars(lower, 8, 26), chars(upper, 2, 18)) + pick("", "", "", ",", ".", "!!", "###", " |")

    def prose(low: int, high: int) -> str:
        return " ".join(word() for _ in range(draw.integers(low, high)))

    mixed = lower + upper + digits
    if draw.random() < 0.4:
        secret = pick(chars(mixed, 20, 60), chars(mixed, 24, 44) + "+/" + chars(mixed, 4, 20), pick("ghp_", "sk_live_", "xoxb-", "glpat-") + chars(mixed, 20, 40),
                      f"eyJ{chars(mixed, 20, 40)}.eyJ{chars(mixed, 30, 60)}.{chars(mixed, 30, 44)}", f"{chars(mixed, 8, 12)}!{chars(mixed, 8, 12)}${chars(mixed, 6, 10)}")
        name = pick("Authorization: Bearer ", "client_secret: ", "secret_key = ", "access_token=", "private_key: ", "auth: ", "pwd: ", "credential = ", "api-key: ", "key=", "bearer ") + pick("", '"', "'")
        return [(prose(0, 6) + " " + name, False), (secret, True), (pick("", '"', "'") + " " + prose(0, 6), False)]
    harmless = pick(prose(1, 4), number(1, 20), f"{chars(lower, 3, 9)}.{number(2, 3)}@mail{number(1, 2)}.{chars(lower, 4, 12)}.com", f"https://www.{chars(lower, 5, 14)}.org/{chars(lower, 2, 9)}/{number(1, 6)}.html",
                    f"{number(1, 4)}.{number(1, 4)}.{number(1, 4)}.{number(1, 4)}", f"20{number(2, 3)}-{number(2, 3)}-{number(2, 3)}T{number(2, 3)}:{number(2, 3)}", f"+{number(1, 3)} ({number(3, 4)}) {number(3, 4)}-{number(4, 5)}",
                    f"{chars(lower, 3, 9)}_{chars(lower, 3, 9)}_{chars(lower, 3, 9)}", f"{chars(lower, 3, 9)}{chars(lower, 3, 9).capitalize()}{chars(lower, 3, 9).capitalize()}", f"{chars(lower, 3, 9)}/{chars(lower, 3, 9)}-{number(1, 3)}.{number(1, 3)}.txt",
                    f"commit {chars('abcdef' + digits, 40, 41)}", f"{chars(upper, 2, 4)}-{number(3, 8)}")
    return [(prose(0, 8) + pick(" ", " ", ": ", " = ") + harmless + " " + prose(0, 8), False)]


@lru_cache(maxsize=1)
def model(lines: int = 1500, steps: int = 80, seed: int = 9) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature and transition weights, fitted by the likelihood of made-up lines."""
    draw = np.random.default_rng(seed)
    parts = [_line(draw) for _ in range(lines)]
    data = [b"".join(p.encode() for p, _ in line) for line in parts]
    secret = np.concatenate([np.repeat([s for _, s in line], [len(p.encode()) for p, _ in line]) for line in parts])
    starts, _, values, first = features(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    tagged = secret[starts]
    opens = tagged & ~np.concatenate([[False], tagged[:-1]])
    labels = np.where(opens, BEGIN, np.where(tagged, INSIDE, OUTSIDE))
    counts = np.diff(first)
    longest = counts.max()
    at = np.minimum(first[:-1, None] + np.arange(longest), len(starts) - 1)
    real = np.arange(longest) < counts[:, None]
    truth = np.eye(3)[labels]
    weights, moves = [np.zeros((n, 3)) for n in _SIZES], np.zeros((3, 3))
    state = [(np.zeros_like(w), np.zeros_like(w)) for w in (*weights, moves)]
    steps_in = np.zeros((3, 3))
    inner = real[:, 1:].reshape(-1)
    np.add.at(steps_in, (labels[at[:, :-1]].reshape(-1)[inner], labels[at[:, 1:]].reshape(-1)[inner]), 1)
    for step in range(1, steps + 1):
        score = sum(w[values[:, k]] for k, w in enumerate(weights))[at]
        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(real[:, t + 1, None], np.logaddexp.reduce(moves + (score[:, t + 1] + back[:, t + 1])[:, None], axis=2), 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        wrong = np.exp(ahead + back - total)[real] - truth
        pair = np.exp(ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None] - total[..., None])[real[:, 1:]].sum(axis=0)
        grads = [np.stack([np.bincount(values[:, k], wrong[:, y], n) for y in range(3)], axis=1) for k, n in enumerate(_SIZES)]
        for w, g, (m, v) in zip((*weights, moves), (*grads, pair - steps_in), state, strict=True):
            g = g + 0.3 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.15 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return weights, moves


def viterbi(score: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best labels of a run of tokens that has outside tokens on both sides."""
    best, came = moves[OUTSIDE] + score[0], []
    for s in score[1:]:
        ways = best[:, None] + moves
        came.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + s
    labels = [int((best + moves[:, OUTSIDE]).argmax())]
    for back in reversed(came):
        labels.append(int(back[labels[-1]]))
    return np.array(labels[::-1])


def tagged_spans(data: np.ndarray, offsets: np.ndarray, weights: list[np.ndarray], moves: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Byte spans, within their text, of the secrets that the field finds, by text number.

    A token is outside on every best path when its score as outside leads by more than two
    transitions can make up for. Only the runs between such tokens are decoded, which gives
    the labels of decoding each whole text.
    """
    starts, ends, values, first = features(data, offsets)
    score = sum(w[values[:, k]] for k, w in enumerate(weights)) if len(values) else np.empty((0, 3))
    open_ = np.flatnonzero(score[:, OUTSIDE] - score[:, :OUTSIDE].max(axis=1, initial=-np.inf) <= 2 * np.ptp(moves))
    text = np.searchsorted(first, open_, "right") - 1
    found: dict[int, list[tuple[int, int]]] = {}
    for run in np.split(np.arange(len(open_)), np.flatnonzero((np.diff(open_) > 1) | (np.diff(text) > 0)) + 1):
        if len(run):
            labels = viterbi(score[open_[run]], moves)
            for k, label in zip(run, labels, strict=True):
                spans, at = found.setdefault(int(text[k]), []), offsets[text[k]]
                if label == BEGIN or label == INSIDE and not (k > run[0] and labels[k - run[0] - 1] != OUTSIDE):
                    spans.append((int(starts[open_[k]] - at), int(ends[open_[k]] - at)))
                elif label == INSIDE:
                    spans[-1] = (spans[-1][0], int(ends[open_[k]] - at))
    return found


def find_secrets(df: DataFrame, text_col: str = "text", *, redacted: str | None = None) -> DataFrame:
    """Add ``secrets``, the spans of secrets in each whole text.

    Kinds: ``assign`` (a value of 12 or more characters given to a name like password or
    token), ``access`` (an access key id), ``hex`` (16 or more hexadecimal digits) and
    ``tagged`` (found by the field alone; it overlaps none of the others). With ``redacted``,
    a column of that name has the text with each secret replaced by its kind. Null and empty
    texts have no secrets; rows are kept as they are; columns named as results are replaced.
    """
    weights, moves = model()
    added = {"secrets": SPANS} | ({redacted: T.StringType()} if redacted else {})
    rest = df.drop(*({*added} - {text_col}))
    columns = [c for c in rest.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text_col):
            tagged = tagged_spans(*arrays.flat(batch[text_col]), weights, moves)
            texts, spans = batch[text_col].to_pylist(), []
            for i, text in enumerate(texts):
                extra = []
                if i in tagged:
                    raw = text.encode()
                    extra = [("tagged", *(len(raw[:at].decode(errors="ignore")) for at in span)) for span in tagged[i]]
                spans.append(joined(base_spans(text) if text else [], extra, KINDS))
            out = [*batch.select(columns).columns, as_array(spans)]
            if redacted:
                out.append(pa.array([redact(t, s) for t, s in zip(texts, spans, strict=True)], pa.string()))
            yield pa.record_batch(out, [*columns, *added])

    return rest.mapInArrow(run, T.StructType([*(rest.schema[c] for c in columns), *(T.StructField(c, t) for c, t in added.items())]))
