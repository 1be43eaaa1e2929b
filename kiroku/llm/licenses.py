"""Licence wording in texts, matched by templates with optional and replaceable regions.

All templates are compiled into one automaton over words.  It starts anew at every word
that can begin a template, and accepts where the mandatory wording was met exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.llm.license_templates import TEMPLATES
from kiroku.llm.plain_words import word_blocks
from kiroku.tables import table

#: Names of licences that are looked for wherever they stand, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_MARKUP = re.compile(r'<<(beginOptional|endOptional|var;match="([^"]*)")>>')
_MANY = re.compile(r"\.\{(\d+),(\d+)\}")
#: Stands for every word that no template names.
_OTHER = b""


def _words(text: str) -> list[bytes]:
    return [word for block in word_blocks(text.encode()) for word in block]


@dataclass
class Automaton:
    """Words lead from sets of places in the templates to other sets, which are numbered as they are met.

    ``steps`` lists for each place the words that lead on, None for any word, and
    ``skips`` the places that may follow without a word.
    """

    steps: list[list[tuple[bytes | None, int]]] = field(default_factory=list)
    skips: list[list[int]] = field(default_factory=list)
    ends: dict[int, int] = field(default_factory=dict)
    words: set[bytes] = field(default_factory=set)
    numbers: dict[frozenset[int], int] = field(default_factory=dict)
    sets: list[frozenset[int]] = field(default_factory=list)
    moves: list[dict[bytes, int]] = field(default_factory=list)
    accepts: list[tuple[int, ...]] = field(default_factory=list)

    def place(self) -> int:
        self.steps.append([])
        self.skips.append([])
        return len(self.steps) - 1

    def add_words(self, at: int, words: list[bytes | None]) -> int:
        """Places for ``words`` in a row after ``at``; returns the last."""
        for word in words:
            after = self.place()
            self.steps[at].append((word, after))
            at = after
        self.words.update(word for word in words if word is not None)
        return at

    def add(self, number: int, template: str, start: int) -> None:
        """Add a template that begins at the place ``start``."""
        at, opened, done = start, [], 0
        for mark in _MARKUP.finditer(template):
            at, done = self.add_words(at, _words(template[done : mark.start()])), mark.end()
            if mark[1] == "beginOptional":
                opened.append(at)
            elif mark[1] == "endOptional":
                before, inner, at = opened.pop(), at, self.place()
                self.skips[before].append(at)
                self.skips[inner].append(at)
            else:
                before, at = at, self.place()
                many = _MANY.fullmatch(mark[2])
                if many:
                    least, most = int(many[1]), int(many[2])
                    before = self.add_words(before, [None] * least)
                    for _ in range(most - least):
                        self.skips[before].append(at)
                        before = self.add_words(before, [None])
                    self.skips[before].append(at)
                else:
                    for wording in mark[2].split("|"):
                        self.skips[self.add_words(before, _words(wording))].append(at)
        at = self.add_words(at, _words(template[done:]))
        if opened:
            raise ValueError("an optional region isn't ended")
        self.ends[at] = number

    def number(self, places: set[int]) -> int:
        """The number of a set of places with all that may follow without a word; -1 if it is empty."""
        if not places:
            return -1
        todo, every = list(places), set(places)
        while todo:
            new = set(self.skips[todo.pop()]) - every
            every |= new
            todo += new
        key = frozenset(every)
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            self.accepts.append(tuple(sorted({self.ends[place] for place in key & self.ends.keys()})))
        return self.numbers[key]

    def after(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to, -1 if no template goes on with it."""
        moves = self.moves[state]
        if word not in self.words:
            word = _OTHER
        if word not in moves:
            moves[word] = self.number({to for place in self.sets[state] for own, to in self.steps[place] if own is None or own == word})
        return moves[word]


@dataclass
class Scanner:
    """The automaton of phrases and templates, with their labels, phrases first."""

    labels: list[str]
    n_phrases: int
    automaton: Automaton
    start: int
    first: set[bytes]

    def scan(self, text: bytes | None) -> tuple:
        """The numbers and labels of one whole text, as ``find_licenses`` names them."""
        after, accepts, first = self.automaton.after, self.automaton.accepts, self.first
        n_words, longest, places, found = 0, 0, (0, None, None), set()
        going: list[tuple[int, int]] = []  # where the runs that reach the next block started, and their states
        for words in word_blocks(text):
            runs = [(start, state, 0) for start, state in going]
            runs += [(n_words + at, self.start, at) for at, word in enumerate(words) if word in first]
            going = []
            for start, state, at in runs:
                while at < len(words) and (state := after(state, words[at])) >= 0:
                    at += 1
                    for number in accepts[state]:
                        found.add(number)
                        longest = max(longest, n_words + at - start)
                        if number < self.n_phrases:
                            n, least, most = places
                            places = n + 1, min(start, least) if n else start, max(start, most) if n else start
                if state >= 0:
                    going.append((start, state))
            n_words += len(words)
        base, every = ({self.labels[i] for i in found if i < most} for most in (self.n_phrases, len(self.labels)))
        return n_words, *places, ",".join(sorted(base)), ",".join(sorted(every)), longest / max(1, n_words)


def compile_licenses(phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> Scanner:
    """Compile phrases with their labels, and labels with their templates in the markup of ``TEMPLATES``.

    Each must begin with a mandatory or listed word, not with words of any kind.
    """
    automaton = Automaton()
    root = automaton.place()
    for number, template in enumerate([*phrases, *(template for _, template in templates)]):
        automaton.add(number, template, root)
    start = automaton.number({root})
    if automaton.accepts[start] or any(word is None for place in automaton.sets[start] for word, _ in automaton.steps[place]):
        raise ValueError("a template must begin with wording of its own")
    first = {word for place in automaton.sets[start] for word, _ in automaton.steps[place]}
    return Scanner([*phrases.values(), *(label for label, _ in templates)], len(phrases), automaton, start, first)


_FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def find_licenses(docs: DataFrame, scanner: Scanner, text_col: str = "text") -> DataFrame:
    """Add a struct ``licenses`` with the licence wording in each whole text.

    ``n_base`` counts the places where phrases stand; ``first_word`` and ``last_word``
    are the first and last of them, in words from 0, or null.  ``base_labels`` has the
    labels of the phrases, ``labels`` those of the templates too, each once, sorted and
    parted by commas.  ``score`` is the share of the text's ``n_words`` words that its
    longest match covers: 1 for a text that is a licence and nothing else, 0 without a
    match.  A null text counts as empty.  An existing ``licenses`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    @F.pandas_udf(_FOUND)
    def found(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in _FOUND.split(", ")]
        for column in columns:
            frame = pd.DataFrame([shared.value.scan(text) for text in column], columns=names)
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("licenses", found(F.col(text_col).cast("binary")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence wording in every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return find_licenses(docs, compile_licenses()).select("doc_id", "licenses.*")
