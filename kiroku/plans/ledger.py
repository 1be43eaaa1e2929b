"""Jobs over the sales table (``ledger``) and its previous load (``ledger_prev``):
reconciling the two loads, sequences, reloads, renderings and exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.functions import branches
from kiroku.functions.render import line_of
from kiroku.functions.text import chunk
from kiroku.functions.times import fiscal_year_of_period
from kiroku.operators import aggregate, reconcile
from kiroku.sources import tables as sources_tables
from kiroku.operators.ordering import dense_sequence
from kiroku.sinks import export, files, tables as table_sinks
from kiroku.tables import table, work_dir

TABLE_NAME = "trn_sales"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "ledger")


def _prev(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "ledger_prev")


# --- reconciling two loads ------------------------------------------------------

def _ledger_diff(spark: SparkSession, root: str, mode: str = "product") -> DataFrame:
    new = _ledger(spark, root)
    return reconcile.diff_tables(_prev(spark, root), new, reconcile.business_columns(new), mode=mode)


def reconcile_ledgers(spark: SparkSession, root: str, mode: str = "product", report: str | None = None) -> DataFrame:
    """Diff the previous load (old side) against the current one (new side) on
    all business columns; rows are labelled same, old or new.  With ``report``
    the diff is also written as a CSV report."""
    report = report or work_dir(spark, "reconcile-ledgers")
    out = _ledger_diff(spark, root, mode)
    write_report(out, report)
    return out


RECONCILE_LEDGERS_SQL = """
with k as (
  select branch, period, slip_no, line_no, shipper_code, buyer_code, item_code, quantity, unit_price, amount,
         booked_at, remark, file_name, sum(o)::bigint m, sum(n)::bigint n
  from (select *, 1 o, 0 n from ledger_prev union all select *, 0 o, 1 n from ledger) t
  group by all
)
select 'same' status, k.* exclude (m, n) from k, range(m * n) r(i) where m > 0 and n > 0
union all select 'old', k.* exclude (m, n) from k, range(m) r(i) where n = 0
union all select 'new', k.* exclude (m, n) from k, range(n) r(i) where m = 0
"""


def reconcile_ledgers_paired(spark: SparkSession, root: str) -> DataFrame:
    """The diff with duplicates paired one to one: a key found m times on
    the old side and n times on the new side gives min(m, n) same rows and
    the surplus as old or new rows."""
    return _ledger_diff(spark, root, "pairs")


RECONCILE_LEDGERS_PAIRED_SQL = """
with k as (
  select branch, period, slip_no, line_no, shipper_code, buyer_code, item_code, quantity, unit_price, amount,
         booked_at, remark, file_name, sum(o)::bigint m, sum(n)::bigint n
  from (select *, 1 o, 0 n from ledger_prev union all select *, 0 o, 1 n from ledger) t
  group by all
)
select 'same' status, k.* exclude (m, n) from k, range(least(m, n)) r(i)
union all select 'old', k.* exclude (m, n) from k, range(m - least(m, n)) r(i)
union all select 'new', k.* exclude (m, n) from k, range(n - least(m, n)) r(i)
"""


def changed_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales rows that only one of the two loads has, labelled old or new.

    Branches and periods whose checksums agree are not compared row by row, so a
    load that hardly changed is checked at little more than the cost of reading it.
    """
    return reconcile.changed_rows(_prev(spark, root), _ledger(spark, root), ["branch", "period"])


CHANGED_SALES_SQL = f"""
select * from ({RECONCILE_LEDGERS_SQL}) d where status <> 'same'
"""


def reconcile_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """How well the migration kept the sales rows: the diff's rows counted
    per (status, branch, period)."""
    counts = reconcile.diff_counts(_prev(spark, root), _ledger(spark, root))
    return counts.groupBy("status", "branch", "period").agg(F.sum("_c").alias("rows"))


RECONCILE_STATUS_COUNTS_SQL = f"""
select status, branch, period, count(*) "rows" from ({RECONCILE_LEDGERS_SQL}) d group by all
"""


def branch_period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and amount sums per (branch, period) on each load, with the
    differences; NULL is a group of its own."""
    return reconcile.side_totals(_ledger(spark, root), _prev(spark, root), ["branch", "period"], "amount")


BRANCH_PERIOD_TOTALS_SQL = """
select branch, period,
  count(*) filter (where s = 'n') new_rows, count(*) filter (where s = 'p') prev_rows,
  coalesce(sum(amount) filter (where s = 'n'), 0)::decimal(21,2) new_amount,
  coalesce(sum(amount) filter (where s = 'p'), 0)::decimal(21,2) prev_amount,
  count(*) filter (where s = 'n') - count(*) filter (where s = 'p') diff_rows,
  (coalesce(sum(amount) filter (where s = 'n'), 0) - coalesce(sum(amount) filter (where s = 'p'), 0))::decimal(22,2) diff_amount
from (select branch, period, amount, 'n' s from ledger union all select branch, period, amount, 'p' from ledger_prev)
group by branch, period
"""


def duplicate_business_rows(spark: SparkSession, root: str) -> DataFrame:
    """Business rows of the sales table that occur more than once."""
    df = _ledger(spark, root)
    dups = reconcile.duplicate_rows(df, reconcile.business_columns(df))
    return dups.select("first_seq", "copies", "slip_no", "line_no", "amount")


DUPLICATE_BUSINESS_ROWS_SQL = """
select min(seq_no) first_seq, count(*) copies, slip_no, line_no, amount
from ledger
group by branch, period, slip_no, line_no, shipper_code, buyer_code, item_code, quantity, unit_price, amount,
         booked_at, remark, file_name
having count(*) >= 2
"""


def find_new_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the current load whose (branch, slip_no, line_no) is absent from
    the previous load."""
    out = reconcile.new_records(_ledger(spark, root), _prev(spark, root), ["branch", "slip_no", "line_no"])
    return out.select("seq_no", "branch", "slip_no", "line_no", "amount")


FIND_NEW_RECORDS_SQL = """
select seq_no, branch, slip_no, line_no, amount from ledger l
where not exists (select 1 from ledger_prev p
                  where p.branch = l.branch and p.slip_no = l.slip_no and p.line_no = l.line_no)
"""


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of both loads tagged by origin."""
    cols = ["seq_no", "slip_no", "amount"]
    return (
        _ledger(spark, root).select(F.lit("new").alias("origin"), *cols)
        .unionByName(_prev(spark, root).select(F.lit("prev").alias("origin"), *cols))
    )


UNION_ALL_SQL = """
select 'new' origin, seq_no, slip_no, amount from ledger
union all select 'prev', seq_no, slip_no, amount from ledger_prev
"""


def update_from(spark: SparkSession, root: str) -> DataFrame:
    """Copy the buyer code of the previous load into current rows with the
    same (branch, slip_no, line_no), for the five branches, when the previous
    rows agree on exactly one non-NULL buyer code."""
    keys = ["branch", "slip_no", "line_no"]
    prev = (
        _prev(spark, root)
        .filter(F.col("branch").isin(*branches.CODES))
        .groupBy(*keys)
        .agg(F.count_distinct("buyer_code").alias("_k"), F.min("buyer_code").alias("_buyer"))
        .filter(F.col("_k") == 1)
    )
    cur = _ledger(spark, root)
    joined = cur.join(prev, keys, "left")
    hit = F.col("branch").isin(*branches.CODES) & F.col("_buyer").isNotNull()
    return joined.select(
        "seq_no",
        F.when(hit, F.col("_buyer")).otherwise(F.col("buyer_code")).alias("buyer_code"),
        hit.alias("updated"),
    )


UPDATE_FROM_SQL = """
with p as (
  select branch, slip_no, line_no, min(buyer_code) b from ledger_prev
  where branch in ('21','34','35','23','22')
  group by all having count(distinct buyer_code) = 1
)
select l.seq_no, coalesce(p.b, l.buyer_code) buyer_code, p.b is not null updated
from ledger l left join p on l.branch = p.branch and l.slip_no = p.slip_no and l.line_no = p.line_no
"""


# --- sequences ----------------------------------------------------------------

def sequence_high_water(spark: SparkSession, root: str) -> DataFrame:
    """The highest seq_no (0 for an empty table) and the row count."""
    return aggregate.high_water(_ledger(spark, root))


SEQUENCE_HIGH_WATER_SQL = "select coalesce(max(seq_no), 0)::bigint max_seq, count(*) row_count from ledger"


def high_water(df: DataFrame, col: str = "seq_no") -> int:
    """The highest value of ``col`` as a number, 0 when empty (one-row result)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def continue_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Number the previous load's rows gap-free after the current table's
    highest seq_no, in (period, slip_no, line_no, seq_no) order, NULLs first."""
    base = high_water(_ledger(spark, root))
    prev = _prev(spark, root).select("seq_no", "period", "slip_no", "line_no")
    order = [F.col(c).asc_nulls_first() for c in ("period", "slip_no", "line_no", "seq_no")]
    return dense_sequence(prev, order, out="new_seq", base=base).select("seq_no", "new_seq")


CONTINUE_SEQUENCE_SQL = """
select seq_no, (select coalesce(max(seq_no), 0) from ledger)
       + row_number() over (order by period nulls first, slip_no nulls first, line_no nulls first, seq_no) new_seq
from ledger_prev
"""


# --- scans, copies and renderings ---------------------------------------------------

def read_table(spark: SparkSession, root: str, low: int = 202304, high: int = 202403) -> DataFrame:
    """A column list and a period predicate, both pushed into the scan."""
    return sources_tables.read_table(
        spark, os.path.join(root, "ledger.parquet"), ["seq_no", "branch", "period", "amount"], F.col("period").between(low, high)
    )


READ_TABLE_SQL = "select seq_no, branch, period, amount from ledger where period between 202304 and 202403"


def copy_tables(spark: SparkSession, root: str, target: str | None = None, truncate: bool = True, jdbc: dict | None = None) -> DataFrame:
    """The sales rows in the target's columns, without the database-owned
    seq_no; NULLs stay NULL.  With ``target`` the rows are written there."""
    target = target or work_dir(spark, "copy-tables")
    out = _ledger(spark, root).drop("seq_no")
    table_sinks.write_table(out, target, truncate=truncate, jdbc=jdbc)
    return out


COPY_TABLES_SQL = "select * exclude (seq_no) from ledger"


def write_table(spark: SparkSession, root: str, target: str | None = None, truncate: bool = True, jdbc: dict | None = None) -> DataFrame:
    """Batched write of the sales rows into ``target`` (emptied first unless
    ``truncate`` is off); returns the target's content."""
    rows = _ledger(spark, root)
    target = target or work_dir(spark, "write-table")
    table_sinks.write_table(rows, target, truncate=truncate, jdbc=jdbc)
    if jdbc is not None:
        written = spark.read.format("jdbc").options(**jdbc).option("dbtable", target).load()
    else:
        written = spark.read.parquet(target)
    return written.select("seq_no", "slip_no", "amount")


WRITE_TABLE_SQL = "select seq_no, slip_no, amount from ledger"


def dump_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each row as a pipe-separated dump line (NULL as ``null``); with ``out``
    the lines are written in seq_no order as UTF-8 ``<out>/trn_sales.txt``
    (a folder whose part files follow that order), replacing an earlier dump."""
    out = out or work_dir(spark, "dump-tables")
    df = _ledger(spark, root)
    lines = df.select("seq_no", line_of(df, "|").alias("line"))
    files.write_ordered_lines(lines, os.path.join(out, f"{TABLE_NAME}.txt"), "seq_no")
    return lines


def dump_listed_tables(spark: SparkSession, root: str, tables: dict[str, str], out: str) -> None:
    """Dump each listed table (table name -> ``schema_table`` file stem) as
    pipe-separated UTF-8 ``<out>/<schema_table>.txt``, rows in the order of
    the table's first column."""
    for name, stem in tables.items():
        df = table(spark, root, name)
        lines = df.select(F.col(df.columns[0]).alias("_order"), line_of(df, "|").alias("line"))
        files.write_ordered_lines(lines, os.path.join(out, f"{stem}.txt"), "_order")


def copy_listed_tables(
    spark: SparkSession, root: str, tables: dict[str, str], target_root: str, truncate: bool = True,
    jdbc: dict | None = None, omit: tuple[str, ...] = ("seq_no",),
) -> None:
    """Copy each listed table (source name -> target name) in the target's
    columns, leaving out the database-owned ``omit`` columns; NULLs stay NULL."""
    for name, target in tables.items():
        df = table(spark, root, name)
        out = df.drop(*[c for c in omit if c in df.columns])
        dest = target if jdbc is not None else os.path.join(target_root, target)
        table_sinks.write_table(out, dest, truncate=truncate, jdbc=jdbc)


def write_delimited(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each row as a tab-separated line; with ``out`` written in Windows-31J
    with CRLF line ends, overwriting the folder."""
    out = out or work_dir(spark, "write-delimited")
    df = _ledger(spark, root)
    lines = df.select("seq_no", line_of(df, "\t").alias("line"))
    files.write_lines(lines, out, charset="windows-31j", line_sep="\r\n")
    return lines


def write_report_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each row as a CSV report line in which only character columns are quoted."""
    out = out or work_dir(spark, "write-report-csv")
    df = _ledger(spark, root)
    lines = df.select("seq_no", line_of(df, ",", quote_text=True).alias("line"))
    files.write_lines(lines, out)
    return lines


def write_report(df: DataFrame, out: str) -> None:
    """Write any DataFrame as a CSV report with only character columns quoted."""
    files.write_lines(df.select(line_of(df, ",", quote_text=True).alias("line")), out)


def partition_label(spark: SparkSession, root: str, prefix: str = "TKU0") -> DataFrame:
    """partition_flag as prefix + the row's yyMM; NULL period gives the
    upper-case table name."""
    df = _ledger(spark, root)
    return df.select("seq_no", label(F.col("period"), prefix).alias("partition_flag"))


def label(period, prefix: str):
    return F.when(period.isNull(), F.lit(TABLE_NAME.upper())).otherwise(
        F.concat(F.lit(prefix), F.lpad((period % 10000).cast("string"), 4, "0"))
    )


PARTITION_LABEL_SQL = """
select seq_no, case when period is null then 'TRN_SALES' else 'TKU0' || lpad((period % 10000)::varchar, 4, '0') end partition_flag
from ledger
"""


def chunk_text(spark: SparkSession, root: str, width: int = 14) -> DataFrame:
    """The remark cut into pieces of 14 characters joined by commas."""
    return _ledger(spark, root).select("seq_no", chunk(F.col("remark"), width).alias("chunked"))


def map_layout(spark: SparkSession, root: str) -> DataFrame:
    """A 12-column settlement record from sales fields, constants and blanks."""
    df = _ledger(spark, root)
    return df.select(
        "seq_no",
        F.lit("BH").alias("c1"),
        F.col("branch").alias("c2"),
        F.col("slip_no").alias("c3"),
        F.col("line_no").cast("string").alias("c4"),
        F.col("shipper_code").alias("c5"),
        F.col("buyer_code").alias("c6"),
        F.lit("").alias("c7"),
        F.col("item_code").alias("c8"),
        F.col("quantity").cast("string").alias("c9"),
        F.col("amount").cast("string").alias("c10"),
        F.lit("0").alias("c11"),
        F.lit("").alias("c12"),
    )


MAP_LAYOUT_SQL = """
select seq_no, 'BH' c1, branch c2, slip_no c3, line_no::varchar c4, shipper_code c5, buyer_code c6, '' c7,
       item_code c8, quantity::varchar c9, amount::varchar c10, '0' c11, '' c12
from ledger
"""


# --- exports ------------------------------------------------------------------------

def export_by_branch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One route per listed branch (``<token>_trn_sales``); rows of other
    branches are dropped.  With ``out`` each route becomes a folder of
    pipe-separated text with NULL as ``null``."""
    out = out or work_dir(spark, "export-by-branch")
    df = _ledger(spark, root)
    names = branches.branch_table(spark).select("code", "token")
    routed = export.route_by_key(df, "branch", names, "code", F.concat(F.col("token"), F.lit(f"_{TABLE_NAME}")))
    export.write_routes(routed, out, df.columns)
    return routed.select("route", "seq_no", "branch", "period", "slip_no", "amount")


EXPORT_BY_BRANCH_SQL = """
select b.token || '_trn_sales' route, seq_no, branch, period, slip_no, amount
from ledger join (values ('21','cho'),('34','fun'),('35','ich'),('23','nak'),('22','suz')) b(code, token)
  on ledger.branch = b.code
"""


def history_rules(spark: SparkSession, years=(2022, 2023), start_month: int = 4) -> DataFrame:
    """Routing rules (branch, low period, high period, route) per branch and
    fiscal year; bounds are inclusive."""
    rows = []
    for code, _letter, token, _name in branches.BRANCHES:
        for fy in years:
            lo = fy * 100 + start_month
            hi = (fy + 1) * 100 + start_month - 1 if start_month > 1 else fy * 100 + 12
            rows.append((code, lo, hi, f"{token}_{fy}"))
    return spark.createDataFrame(rows, "branch string, lo int, hi int, route string")


def export_history(spark: SparkSession, root: str, out: str | None = None, prefix: str = "SMUR") -> DataFrame:
    """Route rows by branch and fiscal-year period range to named outputs and
    relabel the partition flag with the row's yyMM."""
    out = out or work_dir(spark, "export-history")
    df = _ledger(spark, root)
    rules = history_rules(spark).withColumnRenamed("branch", "key")
    routed = export.route_by_rules(df, "branch", "period", rules)
    routed = routed.withColumn("partition_flag", F.concat(F.lit(prefix), F.lpad((F.col("period") % 10000).cast("string"), 4, "0")))
    export.write_routes(routed, out, df.columns)
    return routed.select("route", "seq_no", "branch", "period", "slip_no", "amount", "partition_flag")


EXPORT_HISTORY_SQL = """
select r.token || '_' || r.fy route, seq_no, branch, period, slip_no, amount,
       'SMUR' || lpad((period % 10000)::varchar, 4, '0') partition_flag
from ledger join (select * from (values ('21','cho'),('34','fun'),('35','ich'),('23','nak'),('22','suz')) b(code, token),
                  (values (2022), (2023)) y(fy)) r
  on ledger.branch = r.code and ledger.period between r.fy * 100 + 4 and (r.fy + 1) * 100 + 3
"""


# --- reloads --------------------------------------------------------------------------

def reload_by_file(spark: SparkSession, root: str, file_prefix: str = "I34_2403", target: str | None = None) -> DataFrame:
    """Reload the files starting with ``file_prefix`` from the current load into
    the previous one: rows of those files are replaced, all others survive.
    Only the buckets of ``target`` that hold reloaded files are rewritten; without
    a target, the previous load is first copied to a new table.  Returns the target's
    content."""
    incoming = _ledger(spark, root).filter(F.col("file_name").startswith(file_prefix)).withColumn("origin", F.lit("new"))
    if target is None:
        target, previous = work_dir(spark, "reload-by-file"), _prev(spark, root).withColumn("origin", F.lit("prev"))
        table_sinks.replace_rows(previous, target, ["file_name"], previous)
    table_sinks.replace_rows(incoming, target, ["file_name"], incoming)
    return table_sinks.read_back(incoming, target).select("origin", "seq_no", "file_name", "period", "amount")


RELOAD_BY_FILE_SQL = """
with inc as (select * from ledger where file_name like 'I34\\_2403%' escape '\\')
select 'prev' origin, seq_no, file_name, period, amount from ledger_prev
where file_name is null or file_name not in (select file_name from inc)
union all select 'new', seq_no, file_name, period, amount from inc
"""


def reload_by_period(spark: SparkSession, root: str, fiscal_year: int = 2023, target: str | None = None) -> DataFrame:
    """Reload one April-to-March fiscal year from the current load into the
    previous one, replacing all its rows of that year.  Only that year's
    partition of ``target`` (a parquet table partitioned by fiscal_year) is
    rewritten; without one, the previous load is first copied to a new table.
    Returns the target's content."""
    fy = fiscal_year_of_period(F.col("period"))
    incoming = _ledger(spark, root).withColumns({"fiscal_year": fy, "origin": F.lit("new")}).filter(F.col("fiscal_year") == fiscal_year)
    if target is None:
        target = work_dir(spark, "reload-by-period")
        table_sinks.replace_partitions(_prev(spark, root).withColumns({"fiscal_year": fy, "origin": F.lit("prev")}), target, ["fiscal_year"])
    table_sinks.replace_partitions(incoming, target, ["fiscal_year"])
    return table_sinks.read_back(incoming, target).select("origin", "seq_no", "period", "fiscal_year", "amount")


RELOAD_BY_PERIOD_SQL = """
with t as (
  select 'prev' origin, seq_no, period, amount from ledger_prev
  union all select 'new', seq_no, period, amount from ledger
), f as (
  select *, case when period % 100 < 4 then period // 100 - 1 else period // 100 end::int fiscal_year from t
)
select origin, seq_no, period, fiscal_year, amount from f
where (origin = 'new' and fiscal_year = 2023) or (origin = 'prev' and fiscal_year is distinct from 2023)
"""


# --- table row counts -----------------------------------------------------------------

MIGRATED_TABLES = (
    "extract_lines",
    "dump_lines",
    "ledger",
    "ledger_prev",
    "code_maps",
    "shipper_master",
    "sheet_rows",
    "conversion_requests",
    "delivery_rules",
    "postal_places",
    "place_rules",
)


def table_row_counts(spark: SparkSession, root: str, names=MIGRATED_TABLES) -> DataFrame:
    """Row-count report for the listed tables (repeated rows included)."""
    return reconcile.row_counts({n: table(spark, root, n) for n in names})


TABLE_ROW_COUNTS_SQL = " union all ".join(
    f"select '{n}' table_name, count(*) row_count from {n}" for n in MIGRATED_TABLES
)
