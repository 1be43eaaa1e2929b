"""The manifest load: the main migration job.

A manifest lists, per entry, a file kind, a target table, file names, the folder
to search and a load mode.  A catalog lists the columns and types of the tables.
Every listed file is loaded by its kind's rules; a kind without a layout of its own
is loaded by the catalog, so that a new table needs only catalog and manifest rows.
"""

from __future__ import annotations

import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kiroku.functions import branches
from kiroku.functions.numbers import PLAIN_DECIMAL, implied_scale, plain_decimal
from kiroku.functions.text import field, split_fields, strip_ws
from kiroku.functions.times import fiscal_year_of_yymm, timestamp_nullable
from kiroku.operators import reshape
from kiroku.operators.ordering import number_within
from kiroku.plans import extracts
from kiroku.sinks import tables as table_sinks
from kiroku.sources import lines as L
from kiroku.tables import table, work_dir

BY_BRANCH, BY_YEAR, ALL_DAYS = "ADD_SEQ_AND_GROUP", "ADD_SEQ_AND_DATE", "ADD_SEQ_AND_JOIN_DAYS"
#: Kinds that hold their whole table, which each load replaces.
WHOLE_TABLE_KINDS = ("M03", "M04", "M32", "I34", "I28", "K11")
#: Kinds with a layout of their own.
OWN_LAYOUT_KINDS = ("I34", "R05", "R27", "K11", "M041")
REPORT_COLUMNS = ("entry_id", "table_name", "file_path", "status", "row_count", "tag")


def manifest_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all files that a manifest can name."""
    columns = ["file_dir", "file_name", "line_no", "raw"]
    return table(spark, root, "extract_lines").select(*columns).unionByName(table(spark, root, "master_lines").select(*columns))


def _year(kind: Column, name: Column) -> Column:
    """April-start fiscal year of the ``yyMM`` after the kind and a letter in a file name."""
    yymm = F.substring(name, F.length(kind) + 2, F.lit(4))
    return F.coalesce(fiscal_year_of_yymm(F.when(yymm.rlike(r"^[0-9]{4}\z"), yymm)).cast("string"), F.lit(""))


def find_files(manifest: DataFrame, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per entry, listed name and path found, or with status ``missing`` or
    ``no_table``; adds ``kind`` and ``mode`` in upper case to the report's columns."""
    listed = manifest.select(
        "entry_id", "table_name", "dir", F.upper("kind").alias("kind"), F.upper("mode").alias("mode"),
        F.explode(F.split("files", ",")).alias("name"),
    ).filter("name <> ''").withColumn("wanted", F.lower("name"))
    listed = listed.groupBy("entry_id", "table_name", "dir", "kind", "mode", "wanted").agg(F.min("name").alias("name"))
    tables = catalog.select("table_name").distinct()
    named = lines.withColumn("wanted", F.lower("file_name")).join(listed.select("wanted").distinct(), "wanted", "left_semi")
    files = named.groupBy("wanted", "file_dir", "file_name").agg(F.count(F.when(~L.is_eof_raw(F.col("raw")), 1)).alias("row_count"))
    here = (F.col("file_dir") == F.col("dir")) | ((F.col("mode") == ALL_DAYS) & F.col("file_dir").startswith(F.col("dir")))
    known = listed.join(tables, "table_name", "left_semi").alias("l")
    found = known.join(files.alias("f"), (F.col("l.wanted") == F.col("f.wanted")) & here, "left").drop("wanted")
    unknown = listed.join(tables, "table_name", "left_anti").drop("wanted").withColumn("status", F.lit("no_table"))
    every = found.withColumn("status", F.when(F.col("file_name").isNull(), "missing").otherwise("loaded"))
    every = every.unionByName(unknown, allowMissingColumns=True)
    name = F.coalesce("file_name", "name")
    letter = F.upper(F.substring(name, F.length("kind") + 1, F.lit(1)))
    tag = F.when(F.col("mode") == BY_BRANCH, branches.code_of_letter(letter)).when(F.col("mode") == BY_YEAR, _year(F.col("kind"), name))
    return every.select(
        "entry_id", "table_name", F.concat(F.coalesce("file_dir", "dir"), name).alias("file_path"), "status",
        F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce(tag, F.lit("")).alias("tag"), "kind", "mode",
    )


def _typed(column: Row, kind: str, default: int | None = 0) -> Column:
    """A text field as the type that the catalog gives it."""
    text = F.col(f"`{column.column_name}`")
    if column.data_type == "numeric":
        dtype = f"decimal({column.length},{column.num_scale})"
        if kind == "M03" and column.num_scale > 0:
            whole = F.substring_index(F.when(strip_ws(text).rlike(PLAIN_DECIMAL), strip_ws(text)), ".", 1)
            return implied_scale(whole, column.num_scale, dtype, truncate=True, default=default)
        return plain_decimal(text, dtype, default=default)
    return timestamp_nullable(text) if column.data_type.startswith("timestamp") else text


def catalog_fields(lines: DataFrame, columns: list[Row]) -> DataFrame:
    """The comma-separated fields of decoded lines under the catalog's column names, as
    text; the last column is the fiscal year ``load_year`` where that isn't null."""
    fields = [field(split_fields(F.col("line"), ","), c.position - 1) for c in columns]
    fields[-1] = F.coalesce("load_year", fields[-1])
    return lines.select("file_path", "line_no", *[f.alias(c.column_name) for f, c in zip(fields, columns)])


def failed_numbers(fields: DataFrame, columns: list[Row], kind: str) -> DataFrame:
    """Every field that isn't blank and was loaded as 0 because it is no valid number."""
    failed = []
    for c in (c for c in columns if c.data_type == "numeric"):
        text = F.col(f"`{c.column_name}`")
        bad = (strip_ws(text) != "") & _typed(c, kind, default=None).isNull()
        failed.append(F.when(bad, F.struct(F.lit(c.column_name).alias("column"), text.alias("raw"))))
    none = F.array().cast("array<struct<column:string,raw:string>>")
    return fields.select("file_path", "line_no", F.inline(F.array_compact(F.array(*failed)) if failed else none))


def _kind_rows(lines: DataFrame, columns: list[Row], kind: str, table_name: str, now: datetime.datetime, failures: str) -> DataFrame:
    own = {
        "I34": lambda: extracts.shipment_rows(lines, now).select(*extracts.SHIPMENT_OUTPUT),
        "R05": lambda: extracts.sales_rows(lines, now),
        "R27": lambda: extracts.settlement_rows(lines, now),
        "K11": lambda: extracts.buyer_rows(lines),
    }
    if kind in own:
        return own[kind]()
    if kind == "M041":
        catalog = columns_by_table(columns)
        return extracts.snapshot_rows(lines, catalog["mst_m04"], catalog[table_name])
    mine = [c for c in columns if c.table_name == table_name]
    fields = catalog_fields(lines, mine)
    failed_numbers(fields, mine, kind).write.mode("overwrite").parquet(f"{failures}/kind={kind}")
    typed = number_within(fields, ["file_path"], "line_no").select(
        "file_path", "seq_no", *[_typed(c, kind).alias(c.column_name) for c in mine]
    )
    return reshape.fill_audit_columns(typed, "manifest", table_name, now)


def columns_by_table(columns: list[Row]) -> dict[str, list[str]]:
    """Column names by table, in order of position."""
    return {name: [c.column_name for c in group] for name, group in groupby(columns, lambda c: c.table_name)}


def load_tables(found: DataFrame, columns: list[Row], lines: DataFrame, target_root: str, now: datetime.datetime) -> dict[tuple[str, str], DataFrame]:
    """Write each table of the found files once, to ``<target_root>/<table>``.

    Kinds in ``WHOLE_TABLE_KINDS`` replace the table, files loaded by year replace their
    years, and others replace their own earlier rows; a table may hold files of both
    sorts, told apart by ``loaded_as``.  A file listed both ways for one table is loaded
    by year.  Fields that are no valid numbers are logged in
    ``<target_root>/<table>_failures``.  Returns the stored rows by table and kind.
    """
    spark = lines.sparkSession
    year = F.when(F.col("mode") == BY_YEAR, F.col("tag"))
    files = found.filter("status = 'loaded'").groupBy("table_name", "kind", "file_path").agg(F.max(year).alias("load_year"))
    files = files.withColumn("loaded_as", F.coalesce(F.concat(F.lit("year "), "load_year"), "file_path"))
    # The lines are searched once; each table then reads those of its kinds.
    picked = work_dir(spark, "manifest-lines")
    named = lines.withColumn("file_path", F.concat("file_dir", "file_name")).join(files.select("kind", "file_path").distinct(), "file_path")
    named.drop("file_path").write.partitionBy("kind").parquet(picked)
    picked_lines = spark.read.schema(named.drop("file_path").schema).parquet(picked)
    # At most a row per kind and table of the catalog, which has a fixed size.
    jobs = files.select("table_name", "kind").distinct().orderBy("table_name", "kind").collect()
    stored = {}
    for table_name, group in groupby(jobs, lambda job: job.table_name):
        kinds, rows = [job.kind for job in group], None
        target, mine = f"{target_root.rstrip('/')}/{table_name}", files.filter(F.col("table_name") == table_name)
        for kind in kinds:
            own = mine.filter(F.col("kind") == kind).select("file_path", "load_year", "loaded_as")
            decoded = L.decode_lines(L.drop_eof_raw(picked_lines.filter(F.col("kind") == kind))).join(own.drop("loaded_as"), "file_path")
            part = _kind_rows(decoded, columns, kind, table_name, now, f"{target}_failures").join(own.drop("load_year"), "file_path")
            rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
        if any(kind in WHOLE_TABLE_KINDS for kind in kinds):
            table_sinks.write_table(rows, target, truncate=True)
        else:
            table_sinks.replace_rows(rows, target, ["loaded_as"], mine)
        for kind in kinds:
            stored[table_name, kind] = table_sinks.read_back(rows, target)
    return stored


def _found(spark: SparkSession, root: str, manifest: DataFrame | None, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    manifest = table(spark, root, "load_manifest") if manifest is None else manifest
    found, path = find_files(manifest, catalog, lines), work_dir(spark, "manifest-files")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def ingest_manifest(
    spark: SparkSession,
    root: str,
    manifest: DataFrame | None = None,
    catalog: DataFrame | None = None,
    lines: DataFrame | None = None,
    target_root: str | None = None,
    now: datetime.datetime | None = None,
) -> DataFrame:
    """Load every file that the manifest lists and report on each.

    ``manifest`` (by default ``load_manifest``) has entry_id, kind, table_name, files
    (names separated by commas), dir and mode; ``catalog`` is ``table_columns`` and
    ``lines`` all extract and master lines by default (``read_text_files`` makes such a
    table from a folder).  Names, kinds and modes match in any case.  Names are looked
    up in ``dir``, with mode ``ADD_SEQ_AND_JOIN_DAYS`` also below it.

    The report has a row per entry and file found (``loaded``, with its lines), or per
    name without a file (``missing``) or table (``no_table``).  ``tag`` is the branch
    or fiscal year of files grouped by these.
    """
    lines = manifest_lines(spark, root) if lines is None else lines
    catalog = table(spark, root, "table_columns") if catalog is None else catalog
    found = _found(spark, root, manifest, catalog, lines)
    columns = catalog.orderBy("table_name", "position").collect()
    load_tables(found, columns, lines, target_root or work_dir(spark, "manifest-tables"), reshape.run_time(now))
    return found.select(*REPORT_COLUMNS)


def load_catalog_tables(
    spark: SparkSession, root: str, target_root: str | None = None, now: datetime.datetime | None = None
) -> DataFrame:
    """Load the manifest's files of kinds without a layout of their own, by the catalog.

    Returns every stored value as text, with its entry, file, row and column.
    """
    lines, catalog = manifest_lines(spark, root), table(spark, root, "table_columns")
    found = _found(spark, root, None, catalog, lines).filter(~F.col("kind").isin(*OWN_LAYOUT_KINDS) & (F.col("mode") != BY_BRANCH))
    columns = catalog.orderBy("table_name", "position").collect()
    stored = load_tables(found, columns, lines, target_root or work_dir(spark, "catalog-tables"), reshape.run_time(now))
    entries = found.filter("status = 'loaded'").select("entry_id", "table_name", "kind", "file_path")
    out = spark.createDataFrame([], "entry_id long, table_name string, file_path string, seq_no int, position int, column_name string, value string")
    for (table_name, kind), rows in stored.items():
        values = [
            F.struct(
                F.lit(c.position).cast("int").alias("position"), F.lit(c.column_name).alias("column_name"),
                (F.date_format(c.column_name, "yyyy-MM-dd HH:mm:ss.SSS") if c.data_type.startswith("timestamp") else F.col(c.column_name).cast("string")).alias("value"),
            )
            for c in columns if c.table_name == table_name
        ]
        mine = entries.filter((F.col("table_name") == table_name) & (F.col("kind") == kind))
        out = out.unionByName(rows.join(mine, "file_path").select("entry_id", "table_name", "file_path", F.col("seq_no").cast("int"), F.inline(F.array(*values))))
    return out
