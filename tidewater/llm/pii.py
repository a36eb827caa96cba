"""Personal data in texts: fixed formats, and boosted trees over generously proposed spans.

Generators propose every span that might be personal data, overlapping ones too. Trees
boosted on the span's format and the words around it give each a score, which is calibrated
to a probability; the span is kept above a threshold chosen for its generator on lines held
out of training. Training uses made-up lines with personal data and look-alikes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.llm.spans import SPANS, Span, joined

BASE_KINDS = ("email", "ip", "card", "phone")
#: Generators of candidates, by the kind that their spans get.
GENERATORS = {
    "contact": re.compile(r"(?a)(?<![\w.])[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]| at ) ?\w[\w-]{0,62}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?\w[\w-]{0,62}){1,4}"),
    "number": re.compile(r"(?<![0-9A-Za-z.])[(+]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,21}(?![0-9A-Za-z])"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
}
KINDS = (*BASE_KINDS, *GENERATORS)
_HINT = re.compile(r"[0-9@]| at |\(at\)|\[at\]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
#: Words before a span that speak for personal data, and words that speak against it.
_FOR = re.compile(r"(?i)\b(phone|call|tel|mobile|cell|fax|ssn|social security|passport|iban|account|contact|mail|reach|write to|card)\b")
_AGAINST = re.compile(r"(?i)\b(version|order|isbn|invoice|ticket|page|total|price|date|model|serial|released|issue|build|on|in)\b")


def luhn(digits: str) -> bool:
    """True if the check digit is right."""
    doubled = "0246813579"
    return sum(int(d if i % 2 == 0 else doubled[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of each fixed format; a match that fails its check is passed over."""
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        # The name before an @ can't reach over an earlier @ or match, so this stays linear.
        name, domain = _LOCAL.search(text, _name_start(text, done, at), at), _DOMAIN.match(text, at + 1)
        done = at + 1
        if name and domain:
            found.append(("email", name.start(), domain.end()))
            done = domain.end()
        at = text.find("@", done)
    if not _DIGITS.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def _name_start(text: str, low: int, at: int) -> int:
    while at > low and (text[at - 1] in "._%+-" or text[at - 1].isascii() and text[at - 1].isalnum()):
        at -= 1
    return at


def candidates(text: str) -> list[Span]:
    """Spans of all generators, overlapping ones too."""
    return [(kind, *m.span()) for kind, pattern in GENERATORS.items() for m in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    kind, start, end = span
    s, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 2]
    digits = "".join(c for c in s if "0" <= c <= "9")
    groups = [len(g) for g in re.findall(r"[0-9]+", s)] or [0]
    rest = "".join(str(int(c, 36)) for c in (s[4:] + s[:4]).replace(" ", "")) if kind == "account" else "0"
    return [
        list(GENERATORS).index(kind), len(s), len(digits), len(groups), groups[0], groups[-1], max(groups),
        s.count("-"), s.count("."), s.count("/"), s.count(" "), s[0] == "+", "(" in s, "@" in s,
        bool(re.search(r"[(\[](at|dot)[)\]]", s)), " at " in s and " dot " in s, luhn(digits) if digits else 0, int(rest) % 97 == 1,
        bool(_FOR.search(before)), bool(_AGAINST.search(before)), before[-1:] in "=/#$", after[:1] in "%/=:",
    ]


def _line(draw: np.random.Generator) -> tuple[str, bool]:
    """A made-up line with one span in braces, and whether it is personal data."""
    def pick(*options: str) -> str:
        return options[draw.integers(len(options))]

    def chars(alphabet: str, low: int, high: int) -> str:
        return "".join(alphabet[k] for k in draw.integers(0, len(alphabet), draw.integers(low, high + 1)))

    def n(size: int) -> str:
        return chars("0123456789", size, size)

    def w() -> str:
        return chars("abcdefghijklmnoprstuvw", 2, 9)

    prose = " ".join(w() for _ in range(draw.integers(0, 5)))
    if draw.random() < 0.5:
        country, number = pick("DE", "GB", "FR", "ES"), n(18)
        check = 98 - int(number + "".join(str(int(c, 36)) for c in country) + "00") % 97
        iban = f"{country}{check:02d}{number}"
        span, cue = (
            (f"{w()}{pick('.', '')}{w()} {pick('(at)', '[at]')} {w()} {pick('(dot)', '[dot]')} {pick('com', 'org', 'net')}", pick("", "mail ", "contact: ")),
            (f"{w()} at {w()} dot {pick('com', 'org', 'net')}", pick("", "reach me: ", "mail ")),
            (f"({n(3)}) {n(3)}-{n(4)}", pick("", "call ", "phone: ")), (f"{n(3)}-{n(3)}-{n(4)}", pick("call ", "phone ", "tel. ", "cell: ")),
            (f"{n(3)}-{n(2)}-{n(4)}", pick("SSN ", "social security ", "ssn: ")), (f"0{n(3)} {n(3)} {n(4)}", pick("mobile ", "tel: ", "fax ")),
            (pick(iban, " ".join(iban[k : k + 4] for k in range(0, 22, 4))), pick("", "IBAN ", "account ")),
        )[draw.integers(7)]
        return f"{prose} {cue}{{{span}}} {w()}", True
    span, cue = (
        (f"{w()} at {w()}. {w().capitalize()}", ""), (f"{w()} at {w()}.{w()}", pick("", "look ")), (f"20{n(2)}-{n(2)}-{n(2)}", pick("", "on ", "date ")),
        (f"{n(2)}/{n(2)}/20{n(2)}", pick("", "on ")), (n(draw.integers(7, 22)), pick("", "order ", "id=", "#", "total ")), (f"{n(1)}.{n(2)}.{n(4)}.{n(2)}", "version "),
        (f"{n(3)}-{n(1)}-{n(2)}-{n(6)}-{n(1)}", "ISBN "), (f"20{n(2)}-{n(2)}-{n(2)} {n(2)}", ""), (f"{n(4)} {n(4)} {n(3)}", pick("", "total ", "page ")),
        (f"{chars('ABCDEFGH', 2, 2)}{n(2)} {chars('ABCDEFGHJKL0123456789', 4, 4)} {chars('ABCDEFGHJKL0123456789', 4, 4)}", pick("", "model ", "serial ")),
        (f"{n(3)}-{n(3)}-{n(4)}", pick("order ", "invoice ", "ticket ")), (f"{n(3)}.{n(3)}.{n(3)}", pick("", "price ")),
    )[draw.integers(12)]
    return f"{prose} {cue}{{{span}}} {w()}", False


class Boosted:
    """Gradient-boosted trees of depth 2 for a yes-or-no answer."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.3):
        self.cuts = [(k, c) for k in range(x.shape[1]) for c in np.unique(np.quantile(x[:, k], np.linspace(0, 1, 12), method="lower"))[:-1]]
        over = np.stack([x[:, k] > c for k, c in self.cuts])
        self.rate, self.trees = rate, []
        total = np.zeros(len(y))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-total))
            grad, weight = y - p, p * (1 - p)
            root, _ = self._split(over, grad, weight, np.ones(len(y), bool))
            tree = [root]
            for side in (~over[root], over[root]):
                leaf, values = self._split(over, grad, weight, side)
                tree.append((leaf, values))
                total += rate * np.where(side, np.where(over[leaf], values[1], values[0]), 0)
            self.trees.append(tree)

    @staticmethod
    def _split(over: np.ndarray, grad: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[int, tuple[float, float]]:
        """The cut that lowers the loss most, and the step on either side."""
        g, h = (over & rows) @ grad, (over & rows) @ weight
        g_low, h_low = grad[rows].sum() - g, weight[rows].sum() - h
        best = int((g * g / (h + 1) + g_low * g_low / (h_low + 1)).argmax())
        return best, (g_low[best] / (h_low[best] + 1), g[best] / (h[best] + 1))

    def score(self, x: np.ndarray) -> np.ndarray:
        over = np.stack([x[:, k] > c for k, c in self.cuts])
        out = np.zeros(len(x))
        for root, low, high in self.trees:
            step = [np.where(over[leaf], values[1], values[0]) for leaf, values in (low, high)]
            out += self.rate * np.where(over[root], step[1], step[0])
        return out


@lru_cache(maxsize=1)
def model(lines: int = 6000, precision: float = 0.99, seed: int = 4) -> tuple[Boosted, tuple[float, float], dict[str, float]]:
    """The trees, the calibration of their scores, and each generator's least probability.

    The threshold is the lowest with which at least ``precision`` of the generator's accepted
    spans in held-out lines are personal data.
    """
    draw = np.random.default_rng(seed)
    rows, truth, kinds = [], [], []
    for _ in range(lines):
        line, personal = _line(draw)
        start, end = line.index("{"), line.index("}") - 1
        text = line.replace("{", "").replace("}", "")
        for span in candidates(text):
            if span[1] < end and span[2] > start:
                rows.append(features(text, span))
                truth.append(personal and span[1] >= start - 1 and span[2] >= end - 1)
                kinds.append(span[0])
    x, y, kinds = np.array(rows, float), np.array(truth, float), np.array(kinds)
    held = np.arange(len(x)) % 3 == 0
    trees = Boosted(x[~held], y[~held])
    score, slope, offset = trees.score(x[held]), 1.0, 0.0
    for _ in range(200):
        wrong = 1 / (1 + np.exp(-(slope * score + offset))) - y[held]
        slope, offset = slope - 0.05 * (wrong * score).mean(), offset - 0.05 * wrong.mean()
    chance, least = 1 / (1 + np.exp(-(slope * score + offset))), {}
    for kind in GENERATORS:
        mine = kinds[held] == kind
        order = np.argsort(-chance[mine])
        right = np.cumsum(y[held][mine][order]) / np.arange(1, mine.sum() + 1)
        good = np.flatnonzero(right >= precision)
        least[kind] = max(0.5, float(chance[mine][order][good[-1]])) if len(good) else 1.1
    return trees, (slope, offset), least


def personal_spans(text: str, fitted: tuple[Boosted, tuple[float, float], dict[str, float]]) -> list[Span]:
    """All base spans, and the proposed spans that the trees accept; of overlapping ones the likeliest."""
    if not _HINT.search(text):
        return []
    base, proposed = base_spans(text), candidates(text)
    chosen: list[Span] = []
    if proposed:
        trees, (slope, offset), least = fitted
        chance = 1 / (1 + np.exp(-(slope * trees.score(np.array([features(text, s) for s in proposed], float)) + offset)))
        taken: list[Span] = []
        for k in np.argsort(-chance, kind="stable"):
            kind, start, end = proposed[k]
            if chance[k] >= least[kind] and all(end <= a or start >= b for _, a, b in taken):
                taken.append(proposed[k])
        chosen = taken
    return joined(base, chosen, KINDS)


def find_personal_data(text: Column) -> Column:
    """The spans of personal data in each whole text, an array of kind, start and end.

    Base kinds: ``email``, ``ip``, ``card`` (12 to 19 digits with a right check digit) and
    ``phone`` (international). ``contact``, ``number`` and ``account`` spans are those that the
    trees accept; they overlap no base span. Null and empty texts have none.
    """
    fitted = model()

    @F.pandas_udf(SPANS)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(lambda t: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in personal_spans(t, fitted)])

    return found(F.coalesce(text, F.lit("")))
