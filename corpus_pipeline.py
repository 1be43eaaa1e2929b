"""Prepare a corpus of documents for training a language model.

``STAGES`` names the steps in order.  Each takes (spark, docs, sf_dir) and returns a
DataFrame that is written as Parquet and read again for the next one.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.llm import language, mixing, near_duplicates, private_data, subwords
from kiroku.tables import table, work_dir

#: Below this probability no language fits a text well enough.
LANGUAGE_SCORE = 0.5
#: Documents that share so many of their five-word shingles are near duplicates.
SHARED_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language stays open."""
    model = language.learn_languages(docs)
    judged = language.identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model)
    sure = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LANGUAGE_SCORE)
    return judged.filter(sure).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    Rows are judged one by one, since an id may repeat with the same text or another.
    """
    path = work_dir(spark, "numbered-documents")  # written, as the numbers could change when computed again
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered.write.option("compression", "zstd").parquet(path)  # a second copy of all texts, so it is kept small
    rows = spark.read.parquet(path).select("row", "doc", "doc.doc_id", "doc.text")
    found = near_duplicates.near_duplicates(rows, "row", percent=SHARED_PERCENT).select("row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    best = found.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order)["row"].alias("best"), F.count("*").alias("n"))
    dropped = work_dir(spark, "near-duplicate-rows")  # once written, its size tells Spark whether the texts must be shuffled
    found.join(best.filter("n > 1"), "component_id").filter("row <> best").select("row").write.parquet(dropped)
    return rows.join(spark.read.parquet(dropped), "row", "left_anti").select("doc.*")


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, as in ``[email]``."""
    found = private_data.find_private_data(docs.select(F.struct("*").alias("doc"), "text"), private_data.learn_tagger())
    masked = F.col("private.masked")
    changed = {"text": masked, "n_chars": F.length(masked).cast("long")}
    return found.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh as the square roots of their sizes, and shuffle them."""
    return mixing.mix_sources(docs, mixing.evened_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, with merge dropout that differs between its copies."""
    pieces = subwords.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    copy = F.struct("doc_id", F.monotonically_increasing_id())
    return subwords.encode_texts(docs, pieces, copy).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("private data", mask_private_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
