"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Each text becomes its set of word shingles and a signature of minima.  Texts
   with equal sets form one class, and only classes are compared.
2. A tree of the forest is a sorted order of the signatures, read from another
   place on.  Signatures that share a long enough prefix are neighbours.  A region
   of many neighbours is cut at longer prefixes until it fits in a task.
3. Neighbours whose signatures agree often enough form a group; groups that
   several trees find are kept once.  The whole shingle sets of a group confirm
   its links, of which only those that span the group's components are kept.
4. Longer prefixes can part similar texts.  Those of a crowded region that are not
   yet connected are joined on their rarest shingles, which misses no link.
5. Components over all links give the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.llm.components import connected_components
from kiroku.llm.shingles import jaccard_at_least, shingle_sets
from kiroku.tables import checkpoint_base, table, work_dir

TREES = 16
#: Minima that neighbours share at least.  At a similarity of 0.80 all trees miss a pair once in 96,000 times.
DEPTH = 3
VALUES = TREES * DEPTH
#: Agreeing minima of which a similarity of 0.80 falls short once in 290,000 times.
AGREEING = 25
#: Classes compared with each other in one place, before a longer prefix separates them.
REGION = 4096
#: Texts whose shingles tell which are common, about.
SAMPLE = 16384
_FACTORS = np.random.default_rng(85).integers(0, 1 << 63, VALUES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """``VALUES`` minima of a shingle set under different orders, each known by 16 of its bits.

    All trees carry whole signatures, so short ones save most of the disk that a shuffle
    needs.  The upper bits of a minimum say little, as they are zeros in large sets.
    Different minima seldom look alike, and the shingle sets confirm every link.
    """
    least = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[start : start + 2048, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(16)).astype(np.uint16).astype(">u2")


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            classes.append(_digest(shingles) if len(shingles) else None)
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(signatures, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "class", "signature"])


def _runs(labels: np.ndarray, depth: int) -> Iterator[tuple[int, int]]:
    """Ranges of sorted ``labels`` that share a prefix, no longer than ``REGION``.

    A run that is too long is cut where the next value changes.  Labels that agree
    in every value are cut into pieces that overlap in one row, which links them.
    """
    change = (labels[1:, :depth] != labels[:-1, :depth]).any(axis=1)
    cuts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(labels)]])
    wide = np.flatnonzero(np.diff(cuts) > 1)
    for start, stop in zip(cuts[wide].tolist(), cuts[wide + 1].tolist()):
        if stop - start <= REGION:
            yield start, stop
        elif depth < labels.shape[1]:
            for a, b in _runs(labels[start:stop], depth + 1):
                yield start + a, start + b
        else:
            for a in range(start, stop - 1, REGION - 1):
                yield a, min(a + REGION, stop)


def _alike(labels: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of labels that are linked by agreeing in ``AGREEING`` values or more."""
    left = np.arange(len(labels))
    while len(left) > 1:
        group, todo, left = [left[:1]], [left[0]], left[1:]
        while todo and len(left):
            near = np.count_nonzero(labels[left] == labels[todo.pop()], axis=1) >= AGREEING
            if near.any():
                group.append(left[near])
                todo.extend(left[near].tolist())
                left = left[~near]
        if len(group) > 1:
            yield np.concatenate(group)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of similar signatures in rows sorted by tree and label."""
    ids, labels = np.empty(0, np.int64), np.empty((0, VALUES + 1), ">u2")

    def groups(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        names, members = [], []
        for start, stop in _runs(labels, DEPTH + 1):
            for at in _alike(labels[start:stop, 1:]):
                found = np.sort(ids[start + at])
                names += [_digest(found)] * len(found)
                members.append(found)
        found = np.concatenate(members) if members else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(found)], ["group", "id"])

    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u2").reshape(-1, VALUES + 1)
        ids, labels = np.concatenate([ids, batch.column(0).to_numpy()]), np.concatenate([labels, rows])
        if len(ids) < 8 * REGION:
            continue
        # The last run may go on in the next batch, unless it is all there is.
        ahead = np.flatnonzero((labels[:, : DEPTH + 1] != labels[-1, : DEPTH + 1]).any(axis=1))
        keep = int(ahead[-1]) + 1 if len(ahead) else len(ids) - 1
        yield groups(ids[:keep], labels[:keep])
        ids, labels = ids[keep:], labels[keep:]
    if len(ids):
        yield groups(ids, labels)


def _member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each group of a text's class, with the whole shingle set."""
    for batch in batches:
        rows: list[tuple[bytes, int, bytes]] = []
        for key, wanted, groups, shingles in zip(
            batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist(), shingle_sets(batch.column(1))
        ):
            if _digest(shingles) == wanted:  # an id may repeat with another text
                rows += [(group, key, shingles.tobytes()) for group in groups]
        for start in range(0, len(rows), 1000):
            part = rows[start : start + 1000]
            columns = [pa.array(c, t) for c, t in zip(zip(*part), (pa.binary(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["group", "id", "shingles"])


def spanning_links(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(id, smallest id) for the sets that links of ``percent`` similarity connect.

    The sizes of a set's intersections with all others are counted at once, from
    the places where each of its shingles occurs.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    owners, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    parts, unseen = np.split(shingle, np.cumsum(sizes)[:-1]), np.ones(len(sets), dtype=bool)
    for start in range(len(sets)):
        if not unseen[start]:
            continue
        unseen[start], todo, members = False, [start], [start]
        while todo and unseen.any():
            own = parts[at := todo.pop()]
            counts = first[own + 1] - first[own]
            places = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            both = np.bincount(owners[places], minlength=len(sets))
            found = np.flatnonzero(unseen & (100 * both >= percent * (sizes[at] + sizes - both)))
            unseen[found] = False
            todo += found.tolist()
            members += found.tolist()
        least = min(ids[m] for m in members)
        yield from ((ids[m], least) for m in members if ids[m] != least)


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []
        for batch in batches:
            found = []
            for name, key, shingles in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if name != group:
                    found += spanning_links(ids, sets, percent) if len(ids) > 1 else []
                    group, ids, sets = name, [], []
                if not ids or ids[-1] != key:
                    ids.append(key)
                    sets.append(np.frombuffer(shingles, np.uint64))
            yield _link_rows(found)
        yield _link_rows(list(spanning_links(ids, sets, percent)) if len(ids) > 1 else [])

    return run


def _link_rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _crowd_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole shingle set of each text that has the wanted class."""
    for batch in batches:
        rows = [
            (key, component, len(shingles), shingles.tobytes())
            for key, wanted, component, shingles in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), shingle_sets(batch.column(1)))
            if _digest(shingles) == wanted
        ]
        columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "component", "size", "shingles"])


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shingles in batch.column(0).to_pylist():
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(shingles, np.int64))], ["shingle"])


def rarest(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The rarest shingles of a set, their counts, and how many of them matter to larger sets.

    Two sets of ``percent`` similarity share one of these shingles, and the smaller
    set has it among the first.  That holds for any order of shingles that all sets
    follow, so ``counts`` of the sorted ``common`` ones may be estimates.
    """
    n, at = len(shingles), np.searchsorted(common, shingles)
    at[at == len(common)] = 0
    count = np.where(common[at] == shingles, counts[at], 0) if len(common) else np.zeros(n, np.int64)
    order = np.lexsort((shingles, count))[: n - -(-percent * n // 100) + 1]
    return shingles[order], count[order], n - -(-2 * percent * n // (100 + percent)) + 1


def _rare_shingles(common: np.ndarray, counts: np.ndarray, percent: int, smaller: bool):
    """Rows to join on (shingle, salt); a common shingle's smaller sets are dealt over several salts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, component, size, shingles in zip(*(batch.column(i).to_pylist() for i in range(4))):
                rare, count, first = rarest(np.frombuffer(shingles, np.int64), common, counts, percent)
                place, salts = np.arange(len(rare)), count // REGION + 1
                if smaller:
                    rare, place, salt = rare[:first], place[:first], key % salts[:first]
                else:
                    rare, place = np.repeat(rare, salts), np.repeat(place, salts)
                    salt = np.arange(len(rare)) - np.repeat(np.cumsum(salts) - salts, salts)
                same = [np.full(len(rare), value, np.int64) for value in (key, component, size)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rare, salt, place, *same)], ["shingle", "salt", "place", "id", "component", "size"])

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _link_rows([
                (a, b) for a, b, x, y in zip(*(batch.column(i).to_pylist() for i in range(4)))
                if jaccard_at_least(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
            ])

    return run


def _crowd_links(texts: DataFrame, crowd: DataFrame, percent: int) -> DataFrame:
    """All links between texts of ``crowd`` (id, class, component) in different components."""
    sets = texts.join(crowd, "id").select("id", "text", "class", "component").mapInArrow(
        _crowd_sets, "id long, component long, size long, shingles binary"
    ).dropDuplicates(["id"]).checkpoint()
    share = sets.count() // SAMPLE + 1
    seen = sets.filter(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("shingles").mapInArrow(_each_shingle, "shingle long")
    often = seen.groupBy("shingle").count().filter("count > 2").orderBy(F.desc("count"), "shingle").limit(1 << 20).toArrow().sort_by("shingle")
    common, counts = often["shingle"].to_numpy(), often["count"].to_numpy() * share
    a, b = (
        sets.mapInArrow(_rare_shingles(common, counts, percent, smaller), "shingle long, salt long, place long, id long, component long, size long").alias(name)
        for name, smaller in (("a", True), ("b", False))
    )
    # The last condition holds for the rarest shingle that a linked pair shares.
    near = (
        (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.salt") == F.col("b.salt")) & (F.col("a.component") != F.col("b.component"))
        & (F.struct("a.size", "a.id") < F.struct("b.size", "b.id")) & (100 * F.col("a.size") >= percent * F.col("b.size"))
        & ((100 + percent) * F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) >= percent * (F.col("a.size") + F.col("b.size")))
    )
    pairs = a.join(b, near).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    left, right = (sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set")) for name in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set").mapInArrow(_confirmed(percent), "a long, b long")


def _grouped(labels: DataFrame) -> DataFrame:
    return labels.select("id", "label").sortWithinPartitions("label", "id").mapInArrow(_neighbours, "group binary, id long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Per document its shingle count, component and whether it is the one to keep.

    Documents are linked when 100 * common shingles >= ``percent`` * all their
    shingles; ``percent`` is 80 or more, which is what the forest is laid out for.
    Returns (id_col, n_shingles, component_id, kept): ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the document with that id.

    Null or wordless texts have no shingles and are linked with nothing.  Rows
    without an id are linked with nothing either: their component is null and
    they are kept.  Rows that repeat an id belong to the same document and are
    judged alike.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_base(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_signed, "id long, n_shingles long, class binary, signature binary").checkpoint()

    classes = signed.filter("id is not null and class is not null").groupBy("class").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature")
    )
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    turn = F.col("tree") * (2 * DEPTH)
    label = F.concat(
        F.unhex(F.lpad(F.hex("tree"), 4, "0")),
        F.col("signature").substr(turn + 1, F.lit(2 * VALUES)),
        F.col("signature").substr(F.lit(1), turn),
    )
    run = F.col("label").substr(1, 2 * (DEPTH + 1))
    labels = classes.select("id", "signature", tree).select("id", label.alias("label")).withColumn("run", run)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, "crowded-runs")  # once written, its size tells Spark how to join it
    labels.groupBy("run").count().filter(F.col("count") > REGION).select("run").write.parquet(path)
    crowded = spark.read.parquet(path)
    # A run stays in one partition, so that no neighbours are parted.  Only crowded ones are dealt by the whole label.
    dealt = labels.join(crowded, "run", "left_anti").repartition(parts, "run")
    groups, crowds = _grouped(dealt), None
    if not crowded.isEmpty():
        crowds = labels.join(crowded, "run", "left_semi")
        groups = groups.unionByName(_grouped(crowds.repartitionByRange(parts, "label")))
    groups = groups.distinct()
    # At most one group of each tree for a class.
    wanted = groups.groupBy("id").agg(F.collect_list("group").alias("groups"))
    wanted = wanted.join(classes.select("id", "class"), "id")
    sets = texts.join(wanted, "id").select("id", "text", "class", "groups").mapInArrow(
        _member_sets, "group binary, id long, shingles binary"
    )
    links = sets.repartition(parts, "group").sortWithinPartitions("group", "id").mapInArrow(_links(percent), "a long, b long")
    found = connected_components(links)
    if crowds is not None:
        own = crowds.select("run", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
        own = own.select("run", "id", F.coalesce("component", "id").alias("component"))
        parted = own.groupBy("run").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
        crowd = own.join(parted, "run", "left_semi").select("id", "component").distinct().join(classes.select("id", "class"), "id")
        more = _crowd_links(texts, crowd, percent)
        found = connected_components(more.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    owners = classes.select("class", F.col("id").alias("node")).join(found, "node", "left")
    owners = owners.select("class", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.join(owners, "class", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, at 85 percent of shared five-word shingles."""
    return near_duplicates(table(spark, root, "documents"))
