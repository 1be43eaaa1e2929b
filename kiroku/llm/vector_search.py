"""Largest inner products, by shifted space-filling curves and the bounds they give.

Vectors are projected to a few dimensions and sorted along several shifted Hilbert
curves, range-partitioned by key.  Each query is compared with the windows of keys
around its own on every curve, and the merged and reranked finds give a score that
its other neighbours must reach.  A last pass visits the blocks of the first curve
that can hold such a vector, and no others: on clustered vectors these are few, on
vectors without any structure all.  So nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.tables import checkpoint_base, table

CURVES = 4
DIMENSIONS, BITS = 8, 7
#: Rows of a window, and rows and queries that a block of the last pass holds.
WINDOW, BLOCK, GROUP = 512, 4096, 1024
_MATCHES = "array<struct<less: double, id: bigint>>"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of rows of coordinates from 0 to 2**bits - 1 (Skilling's transform)."""
    x = np.array(points.T, dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        q, low = 1 << bit, (1 << bit) - 1
        for i in range(len(x)):
            inverted = (x[i] & q) > 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= turned
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << 1) | ((row >> bit) & 1)
    return keys


def _keyed(size: int):
    rng = np.random.default_rng(size)
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :DIMENSIONS] for _ in range(CURVES)]
    shifts = rng.random((CURVES, DIMENSIONS)) / 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(2).flatten().to_numpy().reshape(-1, size)
            unit = rows / np.abs(rows).max(axis=1, keepdims=True)  # first, as squares could overflow
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            raw = pa.array([row.tobytes() for row in rows], pa.binary())
            for curve, (turn, shift) in enumerate(zip(turns, shifts)):
                at = (unit @ turn * np.sqrt(size) / 8 + 0.375 + shift[: turn.shape[1]]) * (1 << BITS)
                keys = hilbert_keys(np.clip(at, 0, (1 << BITS) - 1).astype(np.int64))
                columns = [pa.array(np.full(len(rows), curve, np.int32)), pa.array(keys), batch.column(0), batch.column(1), raw]
                yield pa.RecordBatch.from_arrays(columns, ["curve", "key", "id", "asks", "vector"])

    return run


def nearest(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, floors: np.ndarray | None = None) -> list[list[dict]]:
    """Per query its k best rows, without its own id, that reach its floor, as (minus score, id).

    Fast products choose the rows; the scores are then summed row by row, so equal
    vectors have equal scores wherever they lie.
    """
    near, found = queries @ vectors.T, []
    slack = 1e-9 * (np.abs(near).max(initial=0) + 1e-300)
    for i, query in enumerate(queries):
        row = np.where(ids == own[i], -np.inf, near[i])
        least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
        least = max(least, floors[i] if floors is not None else -np.inf) - slack
        at = np.flatnonzero((row >= least) & (row > -np.inf))
        scores = (vectors[at] * query).sum(axis=1)
        best = np.lexsort((ids[at], -scores))[:k]
        found.append([{"less": -s, "id": j} for s, j in zip(scores[best].tolist(), ids[at][best].tolist())])
    return found


def _matches(rows: list[tuple[int, list[dict]]]) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("less", pa.float64()), ("id", pa.int64())]))
    rows = [row for row in rows if row[1]]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], kind)], ["query", "matches"])


def _pieces(batches: Iterator[pa.RecordBatch], size: int, rows: int) -> Iterator[tuple]:
    """(curve, ids, asks, vectors, floors) of consecutive rows of one curve."""
    held: list[tuple] = []
    for batch in batches:
        floors = batch.column(5) if batch.num_columns > 5 else batch.column(1)
        for row in zip(batch.column(0).to_pylist(), *(batch.column(i).to_pylist() for i in (2, 3, 4)), floors.to_pylist()):
            if held and (len(held) == rows or held[-1][0] != row[0]):
                yield _piece(held, size)
                held = []
            held.append(row)
    if held:
        yield _piece(held, size)


def _piece(held: list[tuple], size: int) -> tuple:
    curve, ids, asks, vectors, floors = zip(*held)
    return curve[0], np.array(ids), np.array(asks, bool), np.frombuffer(b"".join(vectors)).reshape(-1, size), np.array(floors, float)


def _windows(size: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for curve, ids, asks, vectors, _ in _pieces(batches, size, WINDOW):
            rows = list(zip(ids[asks].tolist(), nearest(vectors[asks], ids[asks], ids, vectors, k)))
            if last and last[0] == curve:
                for (own, asking, queries), (others, found) in (((last[1], last[2], last[3]), (ids, vectors)), ((ids, asks, vectors), (last[1], last[3]))):
                    rows += zip(own[asking].tolist(), nearest(queries[asking], own[asking], others, found, k))
            yield _matches(rows)
            last = (curve, ids, asks, vectors)

    return run


_BLOCK_COLUMNS = "name string, center array<double>, norm double, radius double, floor double, ids binary, vectors binary, floors binary"


def _packed(size: int, rows: int):
    """Blocks of consecutive vectors, each with a centre and the distance that all lie within."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, _, vectors, floors in _pieces(batches, size, rows):
            center = vectors.mean(axis=0)
            radius = float(np.linalg.norm(vectors - center, axis=1).max())
            row = {
                "name": f"{ids[0]}-{ids[-1]}-{len(ids)}", "center": center.tolist(), "norm": float(np.linalg.norm(center)), "radius": radius,
                "floor": float(floors.min()), "ids": ids.tobytes(), "vectors": vectors.tobytes(), "floors": floors.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], pa.schema([("name", pa.string()), ("center", pa.list_(pa.float64())), *((n, pa.float64()) for n in ("norm", "radius", "floor")), *((n, pa.binary()) for n in ("ids", "vectors", "floors"))]))

    return run


def _compared(size: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own, queries, floors, ids, vectors = (np.frombuffer(batch.column(i)[row].as_buffer(), t) for i, t in enumerate((np.int64, float, float, np.int64, float)))
                yield _matches(list(zip(own.tolist(), nearest(queries.reshape(-1, size), own, ids, vectors.reshape(-1, size), k, floors))))

    return run


def largest_products(vectors: DataFrame, asks: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``asks`` holds.

    Returns (query_id, rank, vec_id, score), ranks from 1, ties by the smaller id.  A
    row isn't compared with its own id.  Null or zero vectors, vectors with null or
    non-finite components, rows without an id and vectors of another length than
    most take no part.  Rows that repeat an id and vector count once.
    """
    spark = vectors.sparkSession
    checkpoint_base(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), F.col(vector_col).cast("array<double>").alias("v")
    ).filter("id is not null and forall(v, x -> x is not null and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    # Before any cut to k rows, where repeated ones would take the places of others.
    rows = rows.groupBy("id", "v").agg(F.max("asks").alias("asks")).select("id", "asks", "v").checkpoint()
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], schema)
    size = usual["size"]
    keyed = rows.filter(F.size("v") == size).mapInArrow(_keyed(size), "curve int, key long, id long, asks boolean, vector binary")
    order = ["curve", "key", "id"]
    windows = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_windows(size, k), f"query long, matches {_MATCHES}")

    def merged(found: DataFrame) -> DataFrame:
        every = F.array_distinct(F.flatten(F.collect_list("matches")))
        return found.groupBy("query").agg(F.slice(F.sort_array(every), 1, k).alias("matches"))

    near = merged(windows).checkpoint()
    floor = F.when(F.size("matches") == k, -F.element_at("matches", -1)["less"]).otherwise(float("-inf"))
    first = keyed.filter("curve = 0")
    floors = first.filter("asks").join(near.select(F.col("query").alias("id"), floor.alias("floor")), "id", "left").select(*order, "asks", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    # As many tasks as blocks, so that all blocks are full however many partitions there are.
    blocks, groups = (
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order).coalesce(count // n + 1)
        .mapInArrow(_packed(size, n), _BLOCK_COLUMNS).checkpoint()
        for df, n, count in (
            (first, BLOCK, usual["count"]), (floors.select("curve", "key", "id", "asks", "vector", "floor"), GROUP, near.count()),
        )
    )
    about = ["name", "center", "norm", "radius"]
    q, b = groups.select(*about, "floor").alias("q"), blocks.select(*about).alias("b")
    product = F.aggregate(F.zip_with("q.center", "b.center", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    bound = product + F.col("q.norm") * F.col("b.radius") + F.col("b.norm") * F.col("q.radius") + F.col("q.radius") * F.col("b.radius")
    pairs = q.join(b, bound * (1 + 1e-9) + 1e-9 >= F.col("floor")).select(F.col("q.name").alias("group"), F.col("b.name").alias("block"))
    cells = pairs.join(groups.select(F.col("name").alias("group"), F.col("ids").alias("own"), F.col("vectors").alias("queries"), "floors"), "group")
    cells = cells.join(blocks.select(F.col("name").alias("block"), "ids", "vectors"), "block").select("own", "queries", "floors", "ids", "vectors")
    more = cells.mapInArrow(_compared(size, k), f"query long, matches {_MATCHES}")
    found = merged(near.unionByName(more)).select(F.col("query").alias("query_id"), F.posexplode("matches").alias("at", "match"))
    return found.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("match.id").alias("vec_id"), (-F.col("match.less")).alias("score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return largest_products(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
