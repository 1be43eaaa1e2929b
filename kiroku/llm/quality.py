"""Text quality by a vote of the nearest labelled texts in a latent-semantic space.

A text is counted as terms: frequent words, runs of punctuation, and signs of its
make-up such as words in capitals or words repeated at once.  A truncated singular
value decomposition of the labelled texts gives the space.  Every text is compared
with every labelled one, in blocks, and the nearest vote with their similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.llm.language import held_out
from kiroku.tables import table

#: Labelled texts learnt from at most.  With their vectors of ``SIZE`` numbers they are broadcast.
SAMPLE = 4000
SIZE = 48
TERMS = 3000
NEIGHBOURS = 15
THRESHOLD = 0.3
_PUNCTUATION = re.compile(r"[^\w\s]+")


def terms(text: str | None) -> Counter[str]:
    """The terms of a whole text with their counts."""
    words = text.split() if text else []
    found = Counter(words)
    found.update(f" {run[:3]}" for run in _PUNCTUATION.findall(text or ""))
    found[" again"] = sum(map(eq, words, words[1:]))
    found[" capitals"] = sum(map(str.isupper, words))
    found[" lines"] = text.count("\n") if text else 0
    found[" words"] = len(words)
    return found


@dataclass
class Voters:
    """The terms and their weights, the space, and the labelled texts in it."""

    at: dict[str, int]
    weights: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def placed(self, counts: list[Counter[str]]) -> np.ndarray:
        """Unit vectors of texts given by their terms."""
        found = np.zeros((len(counts), len(self.at)), np.float32)
        for row, count in enumerate(counts):
            for term in count.keys() & self.at.keys():
                found[row, self.at[term]] = count[term]
            found[row] /= max(1, count[" words"])
        return _unit(_unit(np.sqrt(found) * self.weights) @ self.space)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts, weighted by similarity."""
        near = self.placed([terms(text) for text in texts]) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, axis=1).astype(np.float64), 1e-6) ** 4
        return (votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Voters | None:
    """Learn from at most ``SAMPLE`` labelled documents, chosen by a hash of their ids.

    Rows without an id, label or text teach nothing; None if no row is left.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    # An id may repeat in either table; it teaches once, so the sample stays as small as it was chosen.
    rows = rows.dropna().groupBy("id").agg(F.min(F.struct("text", "label")).alias("row")).select("id", "row.*")

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = [terms(text) for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "term": [list(c) for c in counts], "n": [list(c.values()) for c in counts]})

    counts = rows.mapInPandas(counted, "id long, label double, term array<string>, n array<long>").persist()
    usual = counts.select(F.explode("term").alias("term")).groupBy("term").count().orderBy(F.desc("count"), "term").limit(TERMS).collect()
    if not usual:
        return None
    at = {row["term"]: i for i, row in enumerate(usual)}

    def known(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept = [{t: int(n) for t, n in zip(*row) if t in at} for row in zip(frame["term"], frame["n"])]
            yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "terms": kept})

    sample = counts.mapInPandas(known, "id long, label double, terms map<string,long>").orderBy("id").collect()
    counts.unpersist()
    weights = np.log(1 + len(sample) / np.array([row["count"] for row in usual])).astype(np.float32)
    voters = Voters(at, weights, np.eye(len(at), dtype=np.float32), np.empty(0), np.array([row["label"] for row in sample]))
    placed = voters.placed([Counter(row["terms"]) for row in sample])
    values, vectors = np.linalg.eigh((placed.T @ placed).astype(np.float64))
    voters.space = vectors[:, np.argsort(-values)[:SIZE]].astype(np.float32)
    voters.vectors = _unit(placed @ voters.space)
    return voters


def score_quality(docs: DataFrame, voters: Voters | None, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row; without voters it is 0.5.

    Null and empty texts are scored like texts without any term.  An existing
    ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def scored(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            texts = list(column)
            blocks = [shared.value.scores(texts[i : i + 500]) for i in range(0, len(texts), 500)] if shared.value else [np.full(len(texts), 0.5)]
            yield pd.Series(np.concatenate(blocks) if blocks else np.empty(0))

    return docs.withColumn("score", scored(F.col(text_col)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learnt from the labels of four fifths of them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    voters = learn_quality(docs, table(spark, root, "labels").filter(~held_out("doc_id")))
    scored = score_quality(docs, voters)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
