"""Streaming jobs.

Each job reads its input as a file stream, keeps its progress in a
checkpoint and writes through a sink that makes a replayed micro-batch
harmless: the file sink's commit log for appends, and replacement of whole
source files in ``foreachBatch`` for loads.
Every job here runs to the end of the available input
(``availableNow``) and returns what its sink holds afterwards.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kiroku.functions.text import chunk
from kiroku.operators import reshape
from kiroku.operators.ordering import number_within
from kiroku.plans import dumps, extracts
from kiroku.sinks import tables as table_sinks
from kiroku.sources import lines as L
from kiroku.sources.growing import growing_file_stream
from kiroku.tables import is_folder, path_exists, table, work_dir

LINE_SCHEMA = "file_dir string, file_name string, line_no int, raw binary"


def _reader(spark: SparkSession, schema, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The parquet table ``<root>/<name>.parquet`` (a file, or a folder of
    parts) read as a file stream; ``files_per_batch`` bounds a micro-batch
    (all available files by default)."""
    schema = table(spark, root, name).schema
    path = os.path.join(root, f"{name}.parquet")
    reader = _reader(spark, schema, files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Line-table parquet files arriving in ``landing``; each arriving file
    holds whole source files, so a micro-batch never sees part of one."""
    delivery = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("delivery")
    return _reader(spark, LINE_SCHEMA, files_per_batch).parquet(landing).select("*", delivery)


def newest_deliveries(batch: DataFrame) -> DataFrame:
    """The lines of a micro-batch without those of source files that a later landing
    file of the same batch delivers again."""
    source = ["file_dir", "file_name"]
    newest = batch.groupBy(*source).agg(F.max("delivery").alias("delivery"))
    return batch.join(newest, [*source, "delivery"], "left_semi").drop("delivery")


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _paths(spark: SparkSession, purpose: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    return out or work_dir(spark, f"{purpose}-out"), checkpoint or work_dir(spark, f"{purpose}-checkpoint")


def stream_chunk_text(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, width: int = 14) -> DataFrame:
    """chunk_text over the sales rows as they arrive, appended as JSON text
    lines; the file sink's log keeps a restarted stream from writing a row
    twice."""
    out, checkpoint = _paths(spark, "stream_chunk_text", out, checkpoint)
    rows = table_stream(spark, root, "ledger").select("seq_no", chunk(F.col("remark"), width).alias("chunked"))
    _run(rows.writeStream.format("json").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema("seq_no bigint, chunked string").json(out)


def stream_new_records(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """find_new_records with the current load arriving as a stream and the
    previous load complete beforehand (a stream-static anti join); results
    are appended to a parquet folder."""
    out, checkpoint = _paths(spark, "stream_new_records", out, checkpoint)
    keys = ["branch", "slip_no", "line_no"]
    seen = table(spark, root, "ledger_prev").select(*keys).dropDuplicates()
    rows = table_stream(spark, root, "ledger").join(seen, keys, "left_anti").select("seq_no", "branch", "slip_no", "line_no", "amount")
    _run(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(rows.schema).parquet(out)


def stream_growing_files(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    """Every line of the ``schema_table.ext`` dump files in ``folder``, which are still being written.

    Each run delivers the lines that were ended since the last one, and returns all
    lines so far.  ``seq_no`` numbers the lines of a file by their place in it, so it
    doesn't change as the file grows.  Files without ``_`` in their name are skipped;
    ``.tsv`` files hold Windows-31J, others UTF-8.
    """
    L.allow_legacy_charsets(spark)
    lines = growing_file_stream(spark, folder)
    _run(lines.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    stored = spark.read.schema(lines.schema).parquet(out)
    name = F.substring_index("file_path", "/", -1)
    numbered = number_within(stored.filter(name.contains("_")), ["file_path"], "position", block_rows=1 << 26)
    return numbered.select(
        "file_path", F.col("seq_no").cast("long").alias("seq_no"), F.lower(F.substring_index(name, "_", 1)).alias("schema_name"),
        F.lower(F.regexp_extract(name, r"^[^_]*_([^_.]*)", 1)).alias("table_name"),
        F.when(F.lower(name).endswith(".tsv"), F.decode("raw", L.WINDOWS_31J)).otherwise(F.decode("raw", "UTF-8")).alias("line"),
    )


SALES_KEY = ("branch", "slip_no", "line_no")
#: Sales keys are judged in so many groups.  A stream keeps this number for as long as its checkpoint is used.
KEY_GROUPS = 4096


def _unseen(_group: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The current rows of a group of keys that come before the first row of the previous load with their key."""
    least, current, more = dict(state.get[0]) if state.exists else {}, [], False
    for frame in frames:
        for key, seq_no in zip(*(frame.loc[frame["previous"], c].tolist() for c in ("key", "seq_no"))):
            if key not in least or seq_no < least[key]:
                least[key], more = seq_no, True
        current.append(_before(frame[~frame["previous"]], least))
    if more:
        state.update((least,))
    for frame in current:
        yield _before(frame, least)[["seq_no", *SALES_KEY, "amount"]]


def _before(frame: pd.DataFrame, least: dict[str, int]) -> pd.DataFrame:
    early = [key not in least or seq_no < least[key] for key, seq_no in zip(frame["key"].tolist(), frame["seq_no"].tolist())]
    return frame[np.array(early, dtype=bool)]


def live_difference(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Current sales rows whose key the previous load has not delivered before them.

    Both inputs are streams that arrive in one order of ``seq_no``, the previous row first
    where it is equal.  State keeps the first ``seq_no`` of every key that the previous
    load has delivered, so the result doesn't depend on how arrivals are cut into
    micro-batches.  A key with a null equals nothing: its rows are always emitted.
    Many keys share a group, since a call for each key would cost more than judging it.
    """
    # One text for each key, null if a part is; the length tells where the branch ends.
    key = F.concat("line_no", F.lit(":"), F.length("branch"), F.lit(":"), "branch", "slip_no").alias("key")
    columns = ["seq_no", *SALES_KEY, F.col("amount").cast("decimal(11,2)").cast("string").alias("amount"), key]
    both = current.select(*columns, F.lit(False).alias("previous")).unionByName(
        previous.select(*columns, F.lit(True).alias("previous")).filter("key is not null")
    )
    group = F.pmod(F.xxhash64(F.coalesce("key", F.col("seq_no").cast("string"))), F.lit(KEY_GROUPS))
    schema = "seq_no long, branch string, slip_no string, line_no int, amount string"
    new = both.withColumn("key_group", group).groupBy("key_group").applyInPandasWithState(
        _unseen, schema, "least map<string, bigint>", "append", GroupStateTimeout.NoTimeout
    )
    return new.withColumn("amount", F.col("amount").cast("decimal(11,2)"))


def stream_live_difference(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """New sales rows while both loads still arrive, appended to a parquet folder.

    ``root`` holds the tables ``ledger`` and ``ledger_prev``, to which parts are added; what
    was emitted stays.  A restart goes on with the keys seen so far."""
    out, checkpoint = _paths(spark, "stream_live_difference", out, checkpoint)
    rows = live_difference(*(table_stream(spark, root, name, files_per_batch) for name in ("ledger", "ledger_prev")))
    _run(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(rows.schema).parquet(out)


STREAM_LIVE_DIFFERENCE_SQL = """
select seq_no, branch, slip_no, line_no, amount from ledger l
where not exists (
  select 1 from ledger_prev p
  where p.branch = l.branch and p.slip_no = l.slip_no and p.line_no = l.line_no and p.seq_no <= l.seq_no
)
"""


def _read_target(spark: SparkSession, target: str, schema: str, columns) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.parquet(target).select(*columns)


def stream_load(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    folders: list[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Dump files arriving in ``landing`` loaded into their targets.

    Each micro-batch is routed and typed as in ``ingest_folder`` and replaces
    the rows of its source files in ``target``, so a replayed batch or a file delivered again under the same
    path leaves one copy of its rows.  ``folders`` names the dump folders
    whose files are loaded (files in their subfolders are skipped).
    """
    def load(batch: DataFrame, _epoch: int) -> None:
        newest = newest_deliveries(batch)
        rows = dumps.ingest_rows(dumps.routed_lines(newest, folders))
        table_sinks.replace_rows(rows.drop("ext"), target, ["file_path"], L.file_paths(newest))

    _run(line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(load), checkpoint)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _ingest_schema(spark))
    return _read_target(spark, target, schema, dumps.OUTPUT_COLUMNS)


def _ingest_schema(spark: SparkSession):
    empty = spark.createDataFrame([], LINE_SCHEMA)
    return dumps.ingest_rows(dumps.routed_lines(empty, [])).select(*dumps.OUTPUT_COLUMNS).schema.fields


def stream_dump_files(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raw ``schema_table.ext`` dump files arriving in ``folder`` loaded into
    their targets, as ``stream_load`` does for line tables.

    Each micro-batch numbers the lines of its files, routes and types them,
    and replaces those files' rows in ``target``; files in subfolders of
    ``folder`` are skipped.  A path is read once: a file that changes later must
    arrive through ``stream_load`` or under a new name.
    """
    from kiroku.tables import qualified

    base = qualified(spark, folder).rstrip("/") + "/"

    def load(batch: DataFrame, _epoch: int) -> None:
        lines = L.raw_line_table(batch.withColumn("_pos", F.monotonically_increasing_id()), base)
        rows = dumps.ingest_rows(dumps.routed_lines(lines, [""]))
        table_sinks.replace_rows(rows.drop("ext"), target, ["file_path"], L.file_paths(lines))

    _run(L.text_file_stream(spark, folder, files_per_batch=files_per_batch).writeStream.foreachBatch(load), checkpoint)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _ingest_schema(spark))
    return _read_target(spark, target, schema, dumps.OUTPUT_COLUMNS)


STREAM_SHIPMENT_COLUMNS = (
    "file_path", "seq_no", "branch_code", "slip_no", "shipped_at", "sub_no", "shipper_code", "item_code",
    "quantity", "unit_price", "amount",
)


def stream_shipment_files(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    now: datetime.datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Shipment extract files arriving in ``landing`` loaded incrementally.

    Rows are numbered and repaired within their own file, so arrival order
    does not change any row; each micro-batch replaces its files' rows in
    ``target``.  With the same ``now`` the final
    table equals the batch load of the same files.
    """
    now = reshape.run_time(now)

    def load(batch: DataFrame, _epoch: int) -> None:
        newest = newest_deliveries(batch)
        rows = extracts.shipment_rows(L.read_kind(newest, L.I34), now).select(*extracts.SHIPMENT_OUTPUT)
        table_sinks.replace_rows(rows, target, ["file_path"], L.file_paths(newest, L.I34))

    _run(line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(load), checkpoint)
    empty = extracts.shipment_rows(L.read_kind(spark.createDataFrame([], LINE_SCHEMA), L.I34), now)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty.select(*STREAM_SHIPMENT_COLUMNS).schema.fields)
    return _read_target(spark, target, schema, STREAM_SHIPMENT_COLUMNS)


def stream_shipment_text_files(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    now: datetime.datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raw I34 shipment files arriving anywhere under ``folder`` loaded
    incrementally into ``target``, as ``stream_shipment_files`` does for line
    tables; file paths are relative to ``folder``.  A path is read once: a file that
    changes later must arrive through ``stream_shipment_files`` or under a new name."""
    from kiroku.tables import qualified

    now = reshape.run_time(now)
    base = qualified(spark, folder).rstrip("/") + "/"

    def load(batch: DataFrame, _epoch: int) -> None:
        lines = L.raw_line_table(batch.withColumn("_pos", F.monotonically_increasing_id()), base)
        rows = extracts.shipment_rows(L.read_kind(lines, L.I34), now).select(*extracts.SHIPMENT_OUTPUT)
        table_sinks.replace_rows(rows, target, ["file_path"], L.file_paths(lines, L.I34))

    _run(L.text_file_stream(spark, folder, files_per_batch=files_per_batch).writeStream.foreachBatch(load), checkpoint)
    empty = extracts.shipment_rows(L.read_kind(spark.createDataFrame([], LINE_SCHEMA), L.I34), now)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty.select(*STREAM_SHIPMENT_COLUMNS).schema.fields)
    return _read_target(spark, target, schema, STREAM_SHIPMENT_COLUMNS)
