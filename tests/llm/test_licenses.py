import random
import re

import pytest

from kiroku.llm import licenses, plain_words
from kiroku.llm.license_templates import TEMPLATES


@pytest.fixture(scope="module")
def scanner():
    return licenses.compile_licenses()


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def as_expression(template):
    """A template as a regular expression over words that each end in a space."""
    found, done = "", 0
    literal = lambda text: "".join(re.escape(w) + " " for w in words_of(text))
    for mark in re.finditer(r'<<(?:(begin|end)Optional|var;match="([^"]*)")>>', template):
        found += literal(template[done : mark.start()])
        done = mark.end()
        if mark[1]:
            found += "(?:" if mark[1] == "begin" else ")?"
        elif many := re.fullmatch(r"\.(\{\d+,\d+\})", mark[2]):
            found += f"(?:[^ ]+ ){many[1]}"
        else:
            found += "(?:" + "|".join(map(literal, mark[2].split("|"))) + ")"
    return found + literal(template[done:])


def brute(text, phrases, templates):
    """Tries every phrase and template at every word."""
    words = words_of(text)
    ends = ["".join(w + " " for w in words[i:]) for i in range(len(words))]
    base = [(i, label) for phrase, label in phrases.items() for i, end in enumerate(ends) if end.startswith(phrase + " ")]
    places = [i for i, _ in base]
    more = {label for label, template in templates if any(re.match(as_expression(template), end) for end in ends)}
    labels = {label for _, label in base}
    join = lambda names: ",".join(sorted(names))
    return len(words), len(base), min(places, default=None), max(places, default=None), join(labels), join(labels | more)


@pytest.mark.parametrize("block", [5, 1 << 18])
def test_matches_every_place_tried(monkeypatch, block):
    monkeypatch.setattr(plain_words, "BLOCK", block)
    phrases = {"a b": "ab", "b a b": "bab", "c": "c"}
    templates = [
        ("one", 'a <<beginOptional>>b c<<beginOptional>>d<<endOptional>><<endOptional>> d a'), ("two", 'b <<var;match=".{1,3}">> b b'),
        ("three", '<<var;match="a c|d|">> b <<var;match="c|a a">> c'), ("four", 'd <<var;match=".{0,2}">>'), ("ab", "c d c"),
    ]
    scanner = licenses.compile_licenses(phrases, templates)
    rng = random.Random(11)
    for _ in range(1500):
        text = rng.choice([" ", ", "]).join(rng.choices(["a", "B", "c", "d", "é", "A"], k=rng.randrange(14)))
        assert scanner.scan(text.encode())[:6] == brute(text, phrases, templates)


def test_license_texts(scanner):
    # Statements as projects write them.
    cases = {
        "Released under the MIT License.": "MIT,mit",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only,gpl",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0,cc-by",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0,apache",
        "licensed under the Apache Licence 2.0": "",
        "the mit licensed work": "",
    }
    for text, labels in cases.items():
        assert scanner.scan(text.encode())[5] == labels
    whole = re.sub("<<.*?Optional>>", "", re.sub('<<var;match=".{1,20}">>', "THE AUTHORS", TEMPLATES[0][1].replace(".{1,12}", ".{1,20}")))
    found = scanner.scan(f"Copyright 2024, A. Writer\n{whole}".encode())
    assert found[5] == "MIT" and 0.95 < found[6] < 1
    assert scanner.scan(whole.replace("sublicense", "sell").encode())[5] == ""


def test_rejects_templates_without_a_beginning():
    for template in ('<<var;match=".{0,2}">> a', "", "<<beginOptional>>a<<endOptional>>", "a <<beginOptional>> b"):
        with pytest.raises(ValueError):
            licenses.compile_licenses({}, [("x", template)])


def test_documents(spark, scanner):
    long = "word " * 300_000 + "MIT License " * 3
    rows = [(1, "cc by, CC-BY"), (2, None), (3, ""), (1, "cc by, CC-BY"), (4, long), (None, "... ")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, licenses string")
    got = sorted(licenses.find_licenses(docs, scanner).select("doc_id", "licenses.*").collect(), key=str)
    nothing = (0, 0, None, None, "", "", 0.0)
    one = (4, 2, 0, 2, "cc-by", "cc-by", 0.5)
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, *one), (1, *one), (2, *nothing), (3, *nothing), (None, *nothing), (4, 300_006, 3, 300_000, 300_004, "mit", "mit", 2 / 300_006)], key=str
    )
    assert licenses.find_licenses(docs.limit(0), scanner).count() == 0
