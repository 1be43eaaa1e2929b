import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kiroku.llm import plain_words, resampling


def features_of(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute(docs, target, percent, least, seed, buckets, longest):
    """The definition, row by row."""
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    own = Counter(bucket(f) for _, text in docs for f in features_of(text, longest)[1])
    wanted = Counter(bucket(f) for text in target for f in features_of(text, longest)[1])
    s, t = own.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t)))
    rows = []
    for key, text in docs:
        n_words, features = features_of(text, longest)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([key, len(features), weight, score, n_words])
    fit = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(fit[: percent * len(fit) // 100])}
    return Counter((*r[:4], ranks.get(id(r))) for r in rows)


def invented(n, seed=1):
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gamma's", "éclair", "日本", "x1", "-", "3,5", "İ", "z" * 300, "\x85a\xa0b"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(n)]
    return [*enumerate(texts), (n, None), (n + 1, ""), (n + 2, " .\n"), (7, texts[7]), (7, texts[7]), (None, texts[9])]


def test_checksums_match_zlib():
    rng = random.Random(3)
    texts = [rng.randbytes(rng.choice([0, 1, 2, 5, 5, 30, 300])) for _ in range(500)]
    assert resampling.checksums(texts).tolist() == [zlib.crc32(t) for t in texts]
    assert len(resampling.checksums([])) == 0


def test_blocks_hold_all_features(monkeypatch):
    monkeypatch.setattr(plain_words, "BLOCK", 12)
    for _, text in invented(40, 5):
        for longest in (1, 2, 4):
            blocks = list(resampling.feature_blocks(text.encode() if text is not None else None, longest))
            n, wanted = features_of(text, longest)
            assert sum(b[0] for b in blocks) == n
            assert Counter(f.decode() for b in blocks for f in b[1]) == Counter(wanted)


@pytest.mark.parametrize("held", [10, 500_000])
def test_draw_matches_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(resampling, "_HELD", held)
    docs, target = invented(200), ["alpha beta x1 x1", "日本 alpha", None, ""]
    frame = spark.createDataFrame([(*d, 0, "old") for d in docs], "doc_id long, text string, rank int, weight string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for settings in ({}, {"percent": 50, "least_words": 5, "seed": 9, "buckets": 64, "longest": 3}):
        got = resampling.resample(frame, wanted, **settings)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        full = {"percent": 10, "least_words": 20, "seed": 2024, "buckets": 10_000, "longest": 1} | settings
        assert Counter(map(tuple, got.collect())) == brute(docs, target, *full.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20), (2, None)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none, percent=100).orderBy("doc_id").collect()] == [1, None]
    assert np.array_equal(resampling.bucket_gains(none, none, buckets=5), np.zeros(5))
