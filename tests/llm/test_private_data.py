import hashlib
import random
import re

import numpy as np
import pytest

from kiroku.llm import private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger():
    return private_data.learn_tagger()


def test_patterns_match_plain_regular_expressions():
    rng = random.Random(7)
    for _ in range(4000):  # made-up text, dense in characters that matter
        text = "".join(rng.choice(["1", "23", "4", ".", "-", " ", "@", "a", "b_", "+", "(", "%", "é", "255", "4111111111111111"]) for _ in range(rng.randrange(40)))
        wanted = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if private_data.valid(k, m[0])]
        assert private_data.pattern_spans(text) == wanted


def test_field_adds_forms_that_patterns_lack(tagger):
    # Invented numbers.
    lines = ["Please call (917) 555-0163, thanks.", "so 646-555-0177 it is", "It was 2021-11-30 at 12:45 for 1,250.00", "the plain words only", "order 555-0199 of 77 parts"]
    found = [[text[a:b] for _, a, b in spans] for text, (_, spans) in zip(lines, private_data.find_spans(lines, tagger))]
    assert found == [["(917) 555-0163"], ["646-555-0177"], [], [], []]


def test_tokens_shaped_like_addresses_with_letters(tagger):
    class Eager(private_data.Tagger):
        """Calls every token with a digit an address."""

        def labels(self, runs):
            return [np.full(len(run), 2 * private_data.KINDS.index("ip") + 1) for run in runs]

    eager = Eager(tagger.features, tagger.weights, tagger.steps)
    lines = ["at 10.20.phf.4 or 1.2.3.x9, not 10.20.30.40", "v1.2 ٣.٣.٣.٣ 1.2.3.²"]
    found = [[text[a:b] for _, a, b in spans] for text, (_, spans) in zip(lines, private_data.find_spans(lines, eager))]
    assert found == [["10.20.30.40"], []]


def test_documents(spark, tagger):
    text = "é a.b@mail.example.com and 10.0.0.256 or 10.0.0.25 with 4111 1111 1111 1111, +1 (838) 555-9577"
    rows = [(1, text), (2, None), (3, ""), (1, text), (4, "x" * 400_000 + "1" * 400_000 + "@" * 20_000), (5, "9 " * 100_000)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, private string")
    got = {r.doc_id: r.private for r in private_data.find_private_data(docs, tagger).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 1, 1)
    assert got[1].masked == "é [email] and 10.0.0.256 or [ip] with [card], [phone]"
    assert got[1].base_sha256 == hashlib.sha256(got[1].spans.encode()).hexdigest()
    assert got[2].masked is None and got[3].masked == "" and got[2].spans == got[3].spans == ""
    assert got[4].spans == ""
    assert private_data.find_private_data(docs.limit(0), tagger).count() == 0
