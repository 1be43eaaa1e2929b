"""Hard negatives by a vertical scan of vectors, dimension by dimension.

Rows are dealt into blocks that store each dimension as a column.  An anchor reads the
columns in the order of its own largest components.  After each few of them, what the
remaining ones can add at least and at most bounds every row's score, and rows that can't
be among the wanted ones leave the scan.  The scores of those that stay are exact.

A first pass finds each anchor's positives, the nearest rows of its label.  They set the
windows of scores in which a second pass looks for rows of other labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiroku.tables import checkpoint_base, table

#: Rows of a block, and anchors that are sent to it together.
BLOCK, GROUP = 8192, 512
#: Columns read between two looks at the bounds.
STEP = 8
_FOUND = "anchor long, positive long, row long, id long, score long"


class Block:
    """Some rows, with a column for each dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, labels: list[str], vectors: np.ndarray):
        self.ids, self.rows = ids, rows
        names = {label: i for i, label in enumerate(dict.fromkeys(labels))}
        self.names, self.labels = names, np.array([names[label] for label in labels])
        self.columns = np.ascontiguousarray(vectors.T)
        self.ends = np.stack([vectors.min(axis=0), vectors.max(axis=0)])

    def alike(self, label: str) -> np.ndarray:
        """Which rows have a label."""
        return self.labels == self.names.get(label, -1)

    def scan(self, query: np.ndarray, live: np.ndarray, stays: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The places from ``live`` that stay to the end, and their inner products with ``query``.

        ``stays`` is given the least and the greatest score that each row can still have.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        most = np.sort(self.ends * query, axis=0)[:, order]
        rest = np.zeros((2, len(query) + 1))
        rest[:, :-1] = np.cumsum(most[:, ::-1], axis=1)[:, ::-1]
        scores = np.zeros(len(live))
        for start in range(0, len(query), STEP):
            read = order[start : start + STEP]
            scores = scores + query[read] @ self.columns[np.ix_(read, live)]
            least, greatest = rest[:, min(start + STEP, len(query))]
            kept = stays(scores + least, scores + greatest)
            live, scores = live[kept], scores[kept]
        return live, scores

    def best(self, live: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(row, id, score) of the ``k`` highest scores, ties by id."""
        for i in np.lexsort((self.rows[live], self.ids[live], -scores))[:k]:
            yield int(self.rows[live[i]]), int(self.ids[live[i]]), int(scores[i])


def _kth(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf


def positives(block: Block, anchor: dict, k: int) -> Iterator[tuple]:
    """The block's ``k`` nearest rows of the anchor's label."""
    live = np.flatnonzero(block.alike(anchor["label"]) & (block.ids != anchor["id"]))
    live, scores = block.scan(np.array(anchor["vector"]), live, lambda least, greatest: greatest >= _kth(least, k))
    for found in block.best(live, scores, k):
        yield anchor["row"], None, *found


def negatives(block: Block, anchor: dict, k: int) -> Iterator[tuple]:
    """For each of the anchor's windows, given in hundredths, the block's ``k`` nearest rows of other labels in it."""
    windows = [(w["row"], -(-w["low"] // 100), w["high"] // 100) for w in anchor["windows"]]

    def stays(least, greatest):
        kept = np.zeros(len(least), bool)
        for _, low, high in windows:
            inside = least[(least >= low) & (greatest <= high)]
            kept |= (greatest >= max(low, _kth(inside, k))) & (least <= high)
        return kept

    live = np.flatnonzero(~block.alike(anchor["label"]) & (block.ids != anchor["id"]))
    live, scores = block.scan(np.array(anchor["vector"]), live, stays)
    for positive, low, high in windows:
        within = (scores >= low) & (scores <= high)
        for found in block.best(live[within], scores[within], k):
            yield anchor["row"], positive, *found


def _searched(search: Callable[[Block, dict, int], Iterator[tuple]], k: int):
    """Rows of (size, block, anchors, row, id, label, vector), each block's own rows first, to what ``search`` finds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(2)] + [batch.column(2).is_valid().to_numpy(zero_copy_only=False)])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            for start, end in zip(edges, edges[1:]) if len(batch) else []:
                size, number, asks = keys[:, start].tolist()
                if key != (size, number):
                    key, held, block = (size, number), [], None
                part = batch.slice(start, end - start)
                if not asks:
                    vectors = part.column(6).flatten().to_numpy().reshape(-1, size)
                    held.append((part.column(4).to_numpy(), part.column(3).to_numpy(), part.column(5).to_pylist(), vectors))
                elif held or block:
                    if held:
                        ids, rows, labels, vectors = zip(*held)
                        block = Block(np.concatenate(ids), np.concatenate(rows), sum(labels, []), np.concatenate(vectors))
                        held = []
                    for anchors in part.column(2):
                        found = [row for anchor in anchors.as_py() for row in search(block, anchor, k)]
                        columns = list(zip(*found)) or [()] * 5
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f.split()[0] for f in _FOUND.split(", ")])

    return run


def hard_negatives(
    vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10, least: int = 30, most: int = 90,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """For the rows where ``anchors`` holds, hard negatives beside each of their positives.

    Scores are inner products of vectors of whole numbers, exact below 2**53.  An
    anchor's positives are the ``n_positives`` rows of its label with the highest
    scores.  The negatives of each are the highest rows of other labels with ``least``
    to ``most`` percent of the positive's score.  Ties go to the smaller id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score);
    a positive without negatives has no row.  Rows with a null id, label or vector, an
    empty vector, or a component that is null or not finite take no part.  Equal rows
    count once, while an id with two labels or vectors is two rows, neither of them
    compared with the other.  Only vectors of equal length are compared.
    """
    spark = vectors.sparkSession
    checkpoint_base(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"), anchors.alias("asks"))
    rows = rows.filter("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    rows = rows.distinct().withColumn("row", F.monotonically_increasing_id()).withColumn("size", F.size("vector").cast("long")).checkpoint()
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asks")).first()
    n_blocks, n_groups = -(-counts["n"] // BLOCK), max(1, -(-counts["asks"] // GROUP))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n_blocks)) if n_blocks else F.lit(0).cast("long"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, n_blocks - 1)).cast("long"))).alias("block")

    def found(asking: DataFrame, search: Callable, k: int) -> DataFrame:
        """The ``k`` best that ``search`` finds for each anchor, or each of its windows, over all blocks."""
        anchor = F.struct("row", "id", "label", "vector", "windows")
        groups = asking.groupBy("size", F.pmod(F.xxhash64("row"), F.lit(n_groups)).alias("group")).agg(F.collect_list(anchor).alias("anchors"))
        both = dealt.select("size", "block", F.lit(None).cast(groups.schema["anchors"].dataType).alias("anchors"), "row", "id", "label", "vector").unionByName(
            groups.select("size", every_block, "anchors"), allowMissingColumns=True
        )
        both = both.repartition(parts, "size", "block").sortWithinPartitions("size", "block", F.col("anchors").isNotNull())
        place = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id", "row"))
        return both.mapInArrow(_searched(search, k), _FOUND).withColumn("rank", place).filter(F.col("rank") <= k)

    asking = rows.filter("asks")
    window = "struct<row: long, low: long, high: long>"
    near = found(asking.withColumn("windows", F.lit(None).cast(f"array<{window}>")), positives, n_positives).drop("positive", "rank").checkpoint()
    windows = near.groupBy("anchor").agg(F.collect_list(F.struct("row", (least * F.col("score")).alias("low"), (most * F.col("score")).alias("high"))).alias("windows"))
    hard = found(asking.join(windows.withColumnRenamed("anchor", "row"), "row"), negatives, n_negatives)
    near = near.select("anchor", F.col("row").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    hard = hard.select("anchor", "positive", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = hard.join(near, ["anchor", "positive"]).join(asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, in 256ths.

    Every seventh embedding is given the next label, so that some labels are wrong, as in real data.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = table(spark, root, "embeddings").filter("forall(embedding, x -> abs(x) < float('infinity'))")
    return hard_negatives(rows.select("vec_id", label.alias("label"), whole.alias("embedding")), F.col("vec_id") % 100 == 0)
