"""Personal data in texts: fixed patterns, and a conditional random field for other forms.

The patterns find addresses, network addresses, card numbers and international phone
numbers.  The linear-chain field labels tokens by the shapes of themselves and their
neighbours; it is trained on the small table ``LABELLED`` and finds forms that the
patterns leave out, such as national phone numbers.  Tokens without a digit or an at
sign are never personal data here, so a text falls apart into short runs of tokens,
whose best labels Viterbi's algorithm finds for many runs at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.tables import table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Invented lines.  [kind text] marks what is personal data; all else isn't.
LABELLED = """
call [phone (555) 010-2233] after six
phone [phone (212) 555-0147], ask for the desk
ring me at [phone (030) 555-7788] or write
home [phone 555-010-2234] work [phone 555-014-9921]
mobile [phone 415-555-0199] for questions
fax [phone 303.555.0142] or mail
tel [phone 602.555.0188], weekdays
or [phone +1 (838) 555-9577] in the evening
or [phone +44 20 5550 1234] in london
or [phone +49 30 5550123] in berlin
write to [email jane.doe@mail.example.com] soon
write to [email sales@example.org], please
both [email a.b7@example.net] and [email c_d@example.com] work
server [ip 10.20.30.40] is down
from [ip 192.0.2.17] to [ip 198.51.100.200] today
card [card 4111 1111 1111 1111] was charged
card [card 4111-1111-1111-1111] was refused
card [card 4111111111111111] has expired
on 2024-03-15 at 10:30 we met
on 15.03.2024 the shop closed
from 12/05/2023 to 14/05/2023 only
it cost 1,299.00 or 1.299,00 then
it cost 25 and not 250 or 2500
order 555-0147 has 3 parts
order 20240315-0012 was sent
part 123-45-678 fits 12-34
isbn 978-3-16-148410-0 is a book
version 4.2.1 follows 4.2.0 and 3.9
chapter 12 page 345 line 6
the years 1998 1999 2000 2001 were dry
scores 555 010 2233 and 17 4 2024
row 12 340 5600 78000 910000 of it
id 12345678901 or 1234567890 in the list
token = "a5a6b8714a59bfca3cab47224b862a3bee98dc2b" is old
meet @ 7 or @home with @user99
about 50% of 1,000,000 is 500,000
range 100-200 or 1000-2000 or 10000-20000
room (12) seat (345) or (6789)
it took 3:45:10 and 00:12:59.123
code 2.0 by cc 4.0 and apache 2.0
""".strip().splitlines()

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the ones before it."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def valid(kind: str, text: str) -> bool:
    """Whether text in the form of ``kind`` can be such data."""
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in text.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    if kind == "card":
        return 16 <= len(digits := _digits(text)) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """The spans that the fixed patterns find, by kind and start."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:  # an address has one at sign, and its name reaches back to the first other character
        before = text[end:at]
        start = end + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


_AROUND = "\"'<>[],;:!?"

# The field.  Labels: 0 is other text; 2k+1 begins and 2k+2 continues data of kind k.
_LABELS = 1 + 2 * len(KINDS)


def shape(token: str) -> str:
    """A token with digits as 9 and letters as a or A, without punctuation at its ends, cut to 24 characters."""
    token = token[:24].strip(_AROUND).rstrip(".")
    return re.sub("[^\x00-\x7f]", "a", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]", "9", token))))


def _features(shapes: list[str], i: int) -> list[str]:
    short = [re.sub("9+", "9", s) for s in shapes[max(0, i - 1) : i + 2]]
    before, own, after = ("" if i == 0 else short[0]), short[min(i, 1)], ("" if i + 1 == len(shapes) else short[-1])
    return [f"s{shapes[i]}", f"c{own}", f"b{before}|{own}", f"a{own}|{after}", f"w{shapes[i - 1] if i else ''}|{shapes[i]}", f"x{shapes[i]}|{shapes[i + 1] if i + 1 < len(shapes) else ''}"]


@dataclass
class Tagger:
    """Weights of features by label, and of label pairs."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, shapes: list[str]) -> np.ndarray:
        """Label scores of a run of tokens; a token without a digit or at sign is other text."""
        found = np.zeros((len(shapes), _LABELS))
        for i, own in enumerate(shapes):
            known = [at for f in _features(shapes, i) if (at := self.features.get(f)) is not None]
            found[i] = self.weights[known].sum(axis=0)
            if not _SIGN.search(own):
                found[i, 1:] = -1e9
        return found

    def labels(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each run of scores, by Viterbi's algorithm over runs of equal length together."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(runs)
        by_length: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            by_length.setdefault(len(run), []).append(i)
        for length, at in by_length.items():
            scores = np.stack([runs[i] for i in at])
            best, back = scores[:, 0] + self.steps[0], []
            for t in range(1, length):
                ways = best[:, :, None] + self.steps
                back.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + scores[:, t]
            path = [best.argmax(axis=1)]
            for step in reversed(back):
                path.append(step[np.arange(len(at)), path[-1]])
            for i, labels in zip(at, np.stack(path[::-1], axis=1)):
                out[i] = labels
        return out


def _allowed() -> np.ndarray:
    steps = np.zeros((_LABELS, _LABELS))
    for k in range(2, _LABELS, 2):  # only data of the same kind can be continued
        steps[:, k] = -1e9
        steps[k - 1 : k + 1, k] = 0
    return steps


def learn_tagger(labelled: Iterable[str] = LABELLED, rounds: int = 120, rate: float = 0.6, decay: float = 0.02) -> Tagger:
    """Train the field on lines in the form of ``LABELLED`` by gradient ascent on their likelihood."""
    lines = []
    for line in labelled:
        shapes, labels = [], []
        for kind, marked, other in re.findall(r"\[(\w+) ([^\]]+)\]\S*|(\S+)", line):
            for i, token in enumerate((marked or other).split()):
                shapes.append(shape(token))
                labels.append(0 if other else 2 * KINDS.index(kind) + 1 + bool(i))
        lines.append((shapes, labels))
    names = sorted({f for shapes, _ in lines for i in range(len(shapes)) for f in _features(shapes, i)})
    tagger = Tagger({f: i for i, f in enumerate(names)}, np.zeros((len(names), _LABELS)), _allowed())
    lines = [
        (np.array([[tagger.features[f] for f in _features(shapes, i)] for i in range(len(shapes))]),
         np.array([[0 if k == 0 or _SIGN.search(s) else -1e9 for k in range(_LABELS)] for s in shapes]), labels)
        for shapes, labels in lines
    ]
    for _ in range(rounds):
        slope, step_slope = -decay * tagger.weights, np.zeros_like(tagger.steps)
        for features, barred, labels in lines:
            scores, n = tagger.weights[features].sum(axis=1) + barred, len(labels)
            ahead, behind = np.zeros((n, _LABELS)), np.zeros((n, _LABELS))
            ahead[0] = scores[0] + tagger.steps[0]
            for t in range(1, n):
                ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, None] + tagger.steps, axis=0) + scores[t]
            for t in range(n - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(tagger.steps + scores[t + 1] + behind[t + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            missing = -np.exp(ahead + behind - total)
            missing[np.arange(n), labels] += 1
            np.add.at(slope, features, missing[:, None])
            for t in range(1, n):
                step_slope -= np.exp(ahead[t - 1][:, None] + tagger.steps + scores[t] + behind[t] - total)
                step_slope[labels[t - 1], labels[t]] += 1
        tagger.weights += rate * slope / 4
        tagger.steps += np.where(tagger.steps > -1e8, rate * step_slope / len(lines), 0)
    return tagger


def _runs(text: str) -> Iterator[tuple[list[tuple[int, int]], list[str]]]:
    """Runs of tokens with a digit or at sign, each with the token before and after."""
    start = 0
    while (sign := _SIGN.search(text, start)) is not None:
        line, end = text.rfind("\n", start, sign.start()) + 1 or start, text.find("\n", sign.start())
        end = len(text) if end < 0 else end
        run: list[re.Match] = []
        last, signed = None, False
        for token in re.finditer(r"\S+", text[line:end]):
            if _SIGN.search(token[0]):
                run, signed = run or ([last] if last else []), True
                run.append(token)
            elif signed:
                run.append(token)
                yield [(line + t.start(), line + t.end()) for t in run], [shape(t[0]) for t in run]
                run, signed = [], False
            last = token
        if signed:
            yield [(line + t.start(), line + t.end()) for t in run], [shape(t[0]) for t in run]
        start = end


def find_spans(texts: Iterable[str | None], tagger: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text the spans of the patterns, and all spans, both by kind and start."""
    texts = [text or "" for text in texts]
    runs = [(i, places, shapes) for i, text in enumerate(texts) for places, shapes in _runs(text)]
    more: dict[int, list[Span]] = {}
    for first in range(0, len(runs), 5000):
        part = runs[first : first + 5000]
        for (i, places, _), labels in zip(part, tagger.labels([tagger.scores(shapes) for _, _, shapes in part])):
            for begin in np.flatnonzero(labels % 2 == 1):
                last = begin
                while last + 1 < len(labels) and labels[last + 1] == labels[begin] + 1:
                    last += 1
                start, end = places[begin][0], places[last][1]
                inner = texts[i][start:end]
                start, end = start + len(inner) - len(inner.lstrip(_AROUND)), end - len(inner) + len(inner.rstrip(_AROUND + "."))
                kind = KINDS[(labels[begin] - 1) // 2]
                if kind != "phone" or 10 <= len(_digits(texts[i][start:end])):
                    more.setdefault(i, []).append((kind, start, end))
    for i, text in enumerate(texts):
        base = pattern_spans(text)
        added = [
            (kind, start, end) for kind, start, end in more.get(i, [])
            if _FORMS[kind].fullmatch(text, start, end) and valid(kind, text[start:end])
            and all(end <= a or b <= start for _, a, b in base)
        ]
        yield base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


#: What a span that the field adds must look like as a whole.
_FORMS = {
    "email": re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+"), "ip": re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9][0-9\x20-]+[0-9]"), "phone": re.compile(r"[+(]?[0-9][\x20().0-9-]+[0-9]"),
}


def span_text(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


_FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, masked string"


def find_private_data(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Add a struct ``private`` with the personal data in each whole text.

    It holds the number of spans of each kind, ``base_sha256`` (a digest of the
    spans that the patterns find), ``spans`` (all spans as kind:start:end, in code
    points) and ``masked``, the text with the spans replaced.  A null text counts
    as empty, but its ``masked`` is null.  An existing ``private`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(_FOUND)
    def found(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in columns:
            rows = []
            for text, (base, spans) in zip(column, find_spans(column, shared.value)):
                counts = [sum(s[0] == kind for s in spans) for kind in KINDS]
                digest = hashlib.sha256(span_text(base).encode()).hexdigest()
                rows.append((*counts, digest, span_text(spans), masked(text, spans) if text is not None else None))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in _FOUND.split(", ")])

    return docs.withColumn("private", found(F.col(text_col)))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document."""
    found = find_private_data(table(spark, root, "documents").select("doc_id", "text"), learn_tagger())
    return found.select("doc_id", "private.*").drop("masked")
