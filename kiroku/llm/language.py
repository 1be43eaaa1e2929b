"""Language identification: known words first, then shorter and shorter character n-grams.

A model is learnt from labelled texts.  A word of a new text is scored by its
frequency in each language; a word that the model lacks is scored by its longest
known character n-grams, of ``GRAM`` characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiroku.tables import table

#: Labelled documents learnt from for each language, in expectation.
SAMPLE = 1000
#: Room for words and n-grams in the model, in equal parts for each language, of at least ``SHARE`` each.
WORDS = 40_000
GRAMS = 60_000
SHARE = 500
GRAM = 4
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies: a row for each word and n-gram, a column for each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def held_out(id_col: str) -> Column:
    """Whether a document is kept apart from learning: a fifth of all, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for language, texts in frame.groupby("lang")["text"]:
            counts: Counter[str] = Counter()
            for text in texts:
                counts.update(_WORD.findall(text.lower()))
            yield pd.DataFrame({"lang": language, "word": list(counts), "n": list(counts.values())})


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``SAMPLE`` whole texts of every language.

    Rows without text or language teach nothing.  The model holds the most frequent
    words and n-grams of each language, so that rare languages keep theirs and the
    model stays small enough to be broadcast.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).filter("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, SAMPLE / totals[lang]))])
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    words = sample.select("text", "lang").mapInPandas(_counted, "lang string, word string, n long")
    words = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
    length = F.explode(F.sequence(F.lit(1), F.lit(GRAM))).alias("length")
    grams = words.select("lang", F.concat(F.lit("^"), "word", F.lit("$")).alias("word"), "n", length).select(
        "lang", "n", F.explode(F.expr("transform(sequence(1, greatest(1, length(word) - length + 1)), i -> substr(word, i, length))")).alias("word")
    ).groupBy("lang", "word").agg(F.sum("n").alias("n"))

    def table_of(counts: DataFrame, most: int) -> tuple[dict[str, int], np.ndarray]:
        at = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("lang")).cast("int") - 1
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
        kept = counts.withColumn("place", F.when(F.col("n") > 1, place)).groupBy("word").agg(
            F.min("place").alias("place"), F.collect_list(F.struct(at.alias("at"), "n")).alias("each")
        )
        kept = kept.filter(F.col("place") <= max(SHARE, most // len(languages))).collect()
        found = np.zeros((len(kept), len(languages)))
        for i, row in enumerate(kept):
            for each in row["each"]:
                found[i, each["at"]] = each["n"]
        return {row["word"]: i for i, row in enumerate(kept)}, found

    word_rows, word_counts = table_of(words, WORDS)
    gram_rows, gram_counts = table_of(grams, GRAMS)
    words.unpersist()
    scores = [np.log((c + 0.5) / (c.sum(axis=0) + 0.5 * len(c) + 1)) for c in (word_counts, gram_counts)]
    grams_at = {gram: i + len(word_rows) for gram, i in gram_rows.items()}
    return LanguageModel(languages, word_rows, grams_at, np.concatenate(scores).astype(np.float32))


def _longest_known(word: str, grams: dict[str, int]) -> list[int]:
    """The rows of the longest n-grams of ``word`` that the model knows."""
    marked = f"^{word}$"
    for n in range(min(GRAM, len(marked)), 0, -1):
        part = marked if n > 1 else word
        known = [at for i in range(len(part) - n + 1) if (at := grams.get(part[i : i + n])) is not None]
        if known:
            return known
    return []


def judge(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of a text and its probability among the model's languages."""
    counts = Counter(_WORD.findall(text.lower())) if text else {}
    if not model.languages or not any(c.isalpha() for word in counts for c in word):
        return UNDETERMINED, 0.0
    known, times, rows, sizes, weights = [], [], [], [], []
    for word, n in counts.items():
        at = model.words.get(word)
        if at is not None:
            known.append(at)
            times.append(n)
        elif grams := _longest_known(word, model.grams):
            rows += grams
            sizes.append(len(grams))
            weights.append(n / len(grams))
    total = np.array(times, np.float64) @ model.scores[known] if known else np.zeros(len(model.languages))
    if rows:
        total = total + np.repeat(weights, sizes) @ model.scores[rows]
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability, to every row.

    Only the text is looked at, and all of it.  Null texts and texts without a
    letter are ``und`` with score 0, as is everything if the model knows no
    language.  Existing columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judged(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in columns:
            yield pd.DataFrame([judge(text, shared.value) for text in column], columns=["lang_pred", "score"])

    found = docs.withColumn("lang_pred", judged(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("lang_pred.lang_pred"), "score": F.col("lang_pred.score")})


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    docs = table(spark, root, "documents")
    model = learn_languages(docs.filter(~held_out("doc_id")))
    judged = identify_languages(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
