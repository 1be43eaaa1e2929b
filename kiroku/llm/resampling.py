"""Importance resampling of documents towards a target distribution.

Texts are bags of hashed word runs.  A bucket gains what the logarithms of its shares
in the target and in the documents differ by.  A document's weight is the mean gain of
its features; with Gumbel noise on top, the highest scores are a draw without
replacement in proportion to the exponents of the weights.

Buckets are checksums.  The distinct features of a batch are grouped by length into
matrices of bytes, and one step updates the checksums of a whole matrix by one column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.llm.plain_words import word_blocks
from kiroku.operators.ordering import dense_sequence
from kiroku.tables import checkpoint_base, table

BUCKETS = 10_000
SEED = 2024
#: Features that a task holds before it hashes them.
_HELD = 100_000
#: Longer features fill no matrix worth a step for each column.
_LONG = 256


def _crc_steps() -> np.ndarray:
    """What each low byte adds to a CRC-32 that is shifted by eight bits."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def checksums(features: Iterable[bytes]) -> np.ndarray:
    """The CRC-32 of every feature."""
    features = list(features)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    found = np.empty(len(features), np.uint32)
    for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if features else []:
        length = lengths[at[0]]
        if length > _LONG:
            found[at] = [zlib.crc32(features[i]) for i in at]
            continue
        rows = np.frombuffer(b"".join(map(features.__getitem__, at.tolist())), np.uint8).reshape(len(at), length)
        crcs = np.full(len(at), 0xFFFFFFFF, np.uint32)
        for column in rows.T:
            crcs = _STEPS[(crcs ^ column) & 0xFF] ^ (crcs >> 8)
        found[at] = ~crcs
    return found


def feature_blocks(text: bytes | None, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """Numbers of words with the runs of 1 to ``longest`` words that end in them, joined by spaces."""
    last: list[bytes] = []
    for words in word_blocks(text):
        features = list(words)
        for n in range(2, longest + 1):
            run = last[len(last) - n + 1 :] + words if len(last) >= n else last + words
            features += map(b" ".join, zip(*(run[i:] for i in range(n))))
        yield len(words), features
        last = (last + words)[-longest + 1 :] if longest > 1 else []


def bucketed(texts: Iterable[bytes | None], buckets: int, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The features of texts as buckets, in pieces that hold about ``_HELD`` of them.

    Each piece has an array of text numbers, the words and features that these add, and
    the buckets of all the features.  A long text may go on in the next piece.
    """

    def hashed(held: list[tuple[int, int, list[bytes]]]) -> tuple[np.ndarray, ...]:
        at, n_words, features = zip(*held)
        every = list(chain.from_iterable(features))
        distinct = list(dict.fromkeys(every))
        bucket = dict(zip(distinct, (checksums(distinct) % buckets).tolist()))
        sizes = np.fromiter(map(len, features), np.int64, len(features))
        return np.array(at), np.array(n_words), sizes, np.fromiter(map(bucket.__getitem__, every), np.int64, len(every))

    held, size = [], 0
    for at, text in enumerate(texts):
        for n_words, features in feature_blocks(text, longest):
            held.append((at, n_words, features))
            size += len(features)
            if size > _HELD:
                yield hashed(held)
                held, size = [], 0
    if held:
        yield hashed(held)


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """(bucket, n): how many features of all whole texts fall into each bucket that has any."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for frame in frames:
            for *_, found in bucketed(frame["text"], buckets, longest):
                totals += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": filled, "n": totals[filled]})

    rows = texts.select(F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """By bucket, a thousand times the logarithm of its share in ``target`` over that in ``docs``.

    Every count is raised by one.  The result has ``buckets`` numbers, whatever the input.
    """

    def counts(texts: DataFrame) -> list[int]:
        found = [0] * buckets
        for row in bucket_counts(texts, text_col, buckets, longest).collect():
            found[row["bucket"]] = row["n"]
        return found

    own, wanted = counts(docs), counts(target)
    own_total, wanted_total = sum(own) + buckets, sum(wanted) + buckets
    gains = [math.floor(1000 * math.log((t + 1) * own_total / ((s + 1) * wanted_total))) for s, t in zip(own, wanted)]
    return np.array(gains, np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text", longest: int = 1) -> DataFrame:
    """Add a struct ``weighed`` of ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the features.

    A text without words, or null, has weight 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gains = shared.value
        for column in columns:
            n_words, n_features, total = np.zeros((3, len(column)), np.int64)
            for at, words, sizes, found in bucketed(column, len(gains), longest):
                sums, ends = np.concatenate([[0], np.cumsum(gains[found])]), np.cumsum(sizes)
                np.add.at(n_words, at, words)
                np.add.at(n_features, at, sizes)
                np.add.at(total, at, sums[ends] - sums[ends - sizes])
            yield pd.DataFrame({"n_words": n_words, "n_features": n_features, "weight": total // np.maximum(n_features, 1)})

    return docs.withColumn("weighed", weighed(F.col(text_col).cast("binary")))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = SEED,
    buckets: int = BUCKETS, longest: int = 1, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, likest to ``target`` first.

    Returns a row for each row of ``docs``: its id, ``n_features``, ``weight``, ``score``
    and ``rank``, which counts from 1 in order of score and is null where a document
    isn't drawn.  Ties go to the smaller id, a null id first.  The noise depends on
    ``seed`` and the id alone: rows that repeat an id have the same noise, and a null
    id counts as an empty one.  Null texts have no features.  Other columns of
    ``docs`` are neither read nor returned.
    """
    checkpoint_base(docs.sparkSession)
    gains = bucket_gains(docs, target, text_col, buckets, longest)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(place)))
    scored = weigh(rows, gains, longest=longest).select("id", "weighed.*", (F.col("weighed.weight") + noise).alias("score"))
    # Written once, as sorting by range reads its input twice.  Row numbers part rows that are equal in all else.
    scored = scored.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    fit = F.col("n_words") >= least_words
    drawn = scored.filter(fit).count() * percent // 100
    ranked = dense_sequence(scored, [(~fit).asc(), F.col("score").desc(), F.col("id").asc(), F.col("_row").asc()], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
