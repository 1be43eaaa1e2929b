"""Jobs over the legacy extract files (``extract_lines``): decoding, layouts,
typing, repair, numbering and the loaders of each file kind.

Kinds, by file name (ignoring case): ``I34_yyMMdd.csv`` shipment lines,
``R05<letter><yyMM>.csv`` monthly sales, ``R27_yyMMdd.csv`` / ``R27_yyMM.csv``
settlements and ``K11<letter><yyMM>.dat`` fixed-width buyer snapshots.  Files
are Windows-31J, comma-separated without quoting, and end with a 0x1A line.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.functions import branches
from kiroku.functions.numbers import implied_scale, plain_decimal
from kiroku.functions.text import field, join_fields, pad_left, replace_field, split_fields, strip_ws
from kiroku.functions.times import (
    fiscal_year_of_yymm,
    parse_slash_date,
    timestamp_nullable,
    with_timestamp_profiles,
)
from kiroku.operators import crosswalk, reshape
from kiroku.operators.ordering import DEFAULT_BLOCK_ROWS, number_within
from kiroku.sinks import files, tables as table_sinks
from kiroku.sources import lines as L
from kiroku.sources.records import fixed_width_columns
from kiroku.tables import table, work_dir

SHIPMENT_COLUMNS = (
    "branch_code", "slip_no", "shipped_at", "slip_line", "sub_no", "shipper_code",
    "shipper_name", "item_code", "quantity", "unit_price", "amount", "remark",
)
SALES_COLUMNS = (
    "branch_code", "slip_no", "sale_date", "buyer_code", "shipper_code", "item_code", "grade", "size",
    "quantity", "tax_kind", "unit_price", "amount", "fee_kind", "fee", "tax", "settle_date", "remark",
)
# Sales layouts by the yyMM of the file, beside the plain one of 17 fields.  The 30-field
# layout used from 2310 has no tax kind and fee kind, which are fixed at "0".
SALES_LAYOUTS = (reshape.Layout(2310, 30, (0, 1, 2, 3, 4, 5, 6, 7, 8, "0", 18, 19, "0", 20, 21, 25, 29)),)
SETTLEMENT_COLUMNS = ("branch_code", "buyer_code", "shipper_code", "item_code", "quantity", "amount", "remark")
BUYER_WIDTHS = (5, 10, 7, 12, 9)
BUYER_COLUMNS = ("buyer_code", "buyer_name", "postal_code", "phone", "credit_limit")


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "extract_lines")


def _kind(spark: SparkSession, root: str, kind) -> DataFrame:
    return L.read_kind(_extract(spark, root), kind)


def _fields(sep: str = ",") -> Column:
    return split_fields(F.col("line"), sep)


# --- decoding, file selection and numbering ------------------------------------------

def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every extract line decoded from Windows-31J with its file and position."""
    return L.decode_lines(_extract(spark, root)).select("file_path", "line_no", "line")


def scan_tree(spark: SparkSession, root: str, kind=("I34", r"^I34_.*\.csv$")) -> DataFrame:
    """Files under the tree whose name matches a kind, ignoring case; the same
    name in two folders stays two files.  Counts all lines of each file."""
    picked = L.of_kind(_extract(spark, root), kind)
    return picked.groupBy(F.concat("file_dir", "file_name").alias("file_path"), "file_name").agg(
        F.count(F.lit(1)).alias("line_count")
    )


def drop_eof_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines without the end-of-file byte 0x1A; blank lines stay."""
    kept = L.drop_eof_raw(_extract(spark, root))
    return kept.select(F.concat("file_dir", "file_name").alias("file_path"), "line_no")


def number_per_file(spark: SparkSession, root: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """A 1-based sequence per file over the lines kept after dropping 0x1A lines."""
    kept = L.drop_eof_raw(_extract(spark, root)).select(F.concat("file_dir", "file_name").alias("file_path"), "line_no")
    return number_within(kept, ["file_path"], "line_no", block_rows=block_rows).select("file_path", "line_no", "seq_no")


# --- layouts ----------------------------------------------------------------------------

def read_delimited(spark: SparkSession, root: str) -> DataFrame:
    """R27 settlement lines split on commas into seven columns by position."""
    lines = _kind(spark, root, L.R27_ANY)
    f = _fields()
    return lines.select("file_path", "line_no", *[field(f, i).alias(c) for i, c in enumerate(SETTLEMENT_COLUMNS)])


def read_fixed_width(spark: SparkSession, root: str) -> DataFrame:
    """K11 lines cut at character widths 5, 10, 7, 12, 9."""
    lines = _kind(spark, root, L.K11_ANY)
    return lines.select("file_path", "line_no", *fixed_width_columns(F.col("line"), BUYER_WIDTHS, BUYER_COLUMNS))


def project_versioned(spark: SparkSession, root: str, layouts: Sequence[reshape.Layout] = SALES_LAYOUTS) -> DataFrame:
    """R05 records reshaped to 17 fields by the layout of their month; others stay as they are."""
    lines = _kind(spark, root, L.R05_ANY)
    version = F.substring("file_name", 5, 4).try_cast("int")
    f = _fields()
    return lines.select(
        "file_path",
        "line_no",
        F.size(f).cast("int").alias("field_count"),
        F.coalesce(join_fields(reshape.versioned_fields(f, version, layouts), ","), "line").alias("record"),
    )


def file_date(name: Column) -> Column:
    """``yyMMdd`` from an R27 name; a name with only ``yyMM`` gets day 01."""
    d = F.regexp_extract(name, r"(?i)^R27_([0-9]{6}|[0-9]{4})\.", 1)
    return F.when(F.length(d) == 4, F.concat(d, F.lit("01"))).when(d != "", d)


def inject_file_date(spark: SparkSession, root: str) -> DataFrame:
    """R27 records with the file's date inserted before field f3."""
    lines = _kind(spark, root, L.R27_ANY)
    d = file_date(F.col("file_name"))
    f = _fields()
    rec = F.when(F.size(f) >= 4, join_fields(reshape.insert_field(f, 3, d), ",")).otherwise(F.col("line"))
    return lines.select("file_path", "line_no", d.alias("file_date"), rec.alias("record"))


def split_field(spark: SparkSession, root: str, index: int = 6, offset: int = 14) -> DataFrame:
    """Split shipment field f6 into two fields at character 14."""
    lines = _kind(spark, root, L.I34_ANY)
    f = _fields()
    has = F.size(f) > index
    head = F.when(has, F.substring(F.get(f, index), 1, offset))
    tail = F.when(has, F.substring(F.get(f, index), offset + 1, 1 << 30))
    rec = F.when(has, join_fields(replace_field(f, index, F.concat(head, F.lit(","), tail)), ",")).otherwise(F.col("line"))
    return lines.select("file_path", "line_no", head.alias("head"), tail.alias("tail"), rec.alias("record"))


def blank_field(spark: SparkSession, root: str, index: int = 29) -> DataFrame:
    """Empty field f29 of R05 records that have it."""
    lines = _kind(spark, root, L.R05_ANY)
    f = _fields()
    rec = F.when(F.size(f) > index, join_fields(replace_field(f, index, F.lit("")), ",")).otherwise(F.col("line"))
    return lines.select("file_path", "line_no", rec.alias("record"))


def rewrite_files(spark: SparkSession, root: str, out: str | None = None, index: int = 11, line_sep: str = "\r\n") -> DataFrame:
    """Every I34 file with the remark field f11 blanked, each file keeping its
    identity, line order and charset.  Short, blank and 0x1A lines pass
    unchanged.  With ``out`` each file is written, in Windows-31J, under the
    same relative path below ``out``."""
    out = out or work_dir(spark, "rewrite-files")
    lines = L.decode_lines(L.of_kind(_extract(spark, root), L.I34_ANY))
    f = _fields()
    whole = (F.size(f) > index) & ~F.contains(F.col("line"), F.lit("\x1a"))
    line = F.when(whole, join_fields(replace_field(f, index, F.lit("")), ",")).otherwise(F.col("line"))
    result = lines.select("file_dir", "file_name", "line_no", line.alias("line"))
    files.write_named_files(
        result.withColumn("_f", F.concat("file_dir", "file_name")), out, "_f", "line_no",
        charset=L.WINDOWS_31J, line_sep=line_sep,
    )
    return result


# --- conversions ------------------------------------------------------------------------

def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Shipment quantity f8 as DECIMAL(9,0) under both loader profiles."""
    lines = _kind(spark, root, L.I34_ANY)
    raw = field(_fields(), 8)
    return lines.select(
        "file_path",
        "line_no",
        raw.alias("raw"),
        plain_decimal(raw, "decimal(9,0)", trim=True).alias("q_nullable"),
        plain_decimal(raw, "decimal(9,0)", trim=False).alias("q_sentinel"),
    )


def apply_implied_scale(spark: SparkSession, root: str) -> DataFrame:
    """Unit price f9 as unscaled digits at scale 2, truncated and exact."""
    lines = _kind(spark, root, L.I34_ANY)
    raw = field(_fields(), 9)
    return lines.select(
        "file_path",
        "line_no",
        implied_scale(raw, 2, "decimal(11,2)", truncate=True).alias("truncated"),
        implied_scale(raw, 2, "decimal(11,2)", truncate=False).alias("exact"),
    )


def coerce_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Shipment time f2 under the nullable and sentinel profiles."""
    lines = _kind(spark, root, L.I34_ANY)
    staged = lines.select("file_path", "line_no", field(_fields(), 2).alias("raw"))
    return with_timestamp_profiles(staged, "raw", "ts_nullable", "ts_sentinel")


def fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    """April-start (and December-start) fiscal year of each R05 file."""
    picked = L.of_kind(_extract(spark, root), L.R05_ANY).select(
        F.concat("file_dir", "file_name").alias("file_path"), "file_name"
    ).dropDuplicates(["file_path"])
    yymm = F.substring("file_name", 5, 4)
    return picked.select(
        "file_path",
        yymm.alias("yymm"),
        fiscal_year_of_yymm(yymm).alias("fiscal_year"),
        fiscal_year_of_yymm(yymm, start_month=12).alias("fiscal_year_dec"),
    )


# --- repair ----------------------------------------------------------------------------

def repair_from_previous(spark: SparkSession, root: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Fill item ``00000`` of a continuation line (sub-number 01) from the
    previous kept line of the same file when that line has sub-number 00 and
    the same shipper.  A repaired line never donates (its sub-number is 01)."""
    lines = _kind(spark, root, L.I34_ANY)
    f = _fields()
    staged = lines.select(
        "file_path", "line_no",
        (F.size(f) >= 8).alias("full"), F.get(f, 4).alias("sub"), F.get(f, 5).alias("shipper"), F.get(f, 7).alias("item"),
    )
    numbered = number_within(staged, ["file_path"], "line_no", out="_seq", block_rows=block_rows, previous=["full", "sub", "shipper", "item"])
    fix = (
        F.col("full") & (F.col("sub") == "01") & (F.col("item") == "00000")
        & F.coalesce(F.col("prev_full"), F.lit(False)) & (F.col("prev_sub") == "00") & (F.col("prev_shipper") == F.col("shipper"))
    )
    fix = F.coalesce(fix, F.lit(False))
    return numbered.select(
        "file_path", "line_no",
        F.when(fix, F.col("prev_item")).otherwise(F.coalesce(F.col("item"), F.lit(""))).alias("item_code"),
        fix.alias("repaired"),
    )


# --- loaders ------------------------------------------------------------------------------

def _audit(df: DataFrame, table_name: str, now: datetime.datetime, columns=reshape.AUDIT_ORDER) -> DataFrame:
    return reshape.fill_audit_columns(df, "manifest", table_name, now, columns=columns)


def numeric_failures(df: DataFrame, key: list[str], checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Fields that failed numeric conversion: (key..., column, raw) for each
    non-blank raw text whose parse was invalid.  Blank is what the loaders trim."""
    out = None
    for name, (raw, parsed_ok) in checks.items():
        part = df.filter((strip_ws(raw) != "") & ~parsed_ok).select(*key, F.lit(name).alias("column"), raw.alias("raw"))
        out = part if out is None else out.unionByName(part)
    return out


def shipment_numbers(quantity: str, unit_price: str, amount: str, default: int | None = 0) -> dict[str, Column]:
    """The typed numbers of a shipment line from its raw text columns; invalid ones become ``default``."""
    return {
        "quantity": plain_decimal(F.col(quantity), "decimal(9,0)", default=default),
        "unit_price": implied_scale(F.col(unit_price), 2, "decimal(11,2)", truncate=True, default=default),
        "amount": implied_scale(F.col(amount), 2, "decimal(13,2)", truncate=True, default=default),
    }


def shipment_rows(lines: DataFrame, now: datetime.datetime, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Typed shipment rows of decoded I34 lines (0x1A lines already dropped).

    Numbered per file path, repaired from the previous row, quantities parsed,
    unit price and amount at implied scale 2 with the fraction dropped, the
    shipping time under the nullable profile, and audit columns filled."""
    f = _fields()
    staged = lines.select("file_path", "line_no", *[field(f, i).alias(c) for i, c in enumerate(SHIPMENT_COLUMNS)])
    numbered = number_within(
        staged, ["file_path"], "line_no", block_rows=block_rows, previous=["sub_no", "shipper_code", "item_code"]
    )
    fix = (
        (F.col("prev_sub_no") == "00") & (F.col("prev_shipper_code") == F.col("shipper_code"))
        & (F.col("sub_no") == "01") & (F.col("item_code") == "00000")
    )
    typed = numbered.select(
        "file_path",
        "seq_no",
        "branch_code",
        "slip_no",
        timestamp_nullable(F.col("shipped_at")).alias("shipped_at"),
        "slip_line",
        "sub_no",
        "shipper_code",
        "shipper_name",
        F.when(F.coalesce(fix, F.lit(False)), F.col("prev_item_code")).otherwise(F.col("item_code")).alias("item_code"),
        *[number.alias(name) for name, number in shipment_numbers("quantity", "unit_price", "amount").items()],
        "remark",
        F.col("quantity").alias("_q"),
        F.col("unit_price").alias("_p"),
        F.col("amount").alias("_a"),
    )
    return _audit(typed, "trn_shipment", now)


def conversion_failures(rows: DataFrame) -> DataFrame:
    """Shipment fields that failed numeric conversion (and were loaded as 0)."""
    raw = {"quantity": "_q", "unit_price": "_p", "amount": "_a"}
    typed = shipment_numbers(*raw.values(), default=None)
    return numeric_failures(rows, ["file_path", "seq_no"], {name: (F.col(raw[name]), typed[name].isNotNull()) for name in raw})


def shipment_conversion_failures(spark: SparkSession, root: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The conversion log of the shipment load: every non-blank quantity,
    unit price or amount of an I34 line that is not a valid number of its type, with
    the row's file path and sequence number."""
    return conversion_failures(shipment_rows(_kind(spark, root, L.I34), reshape.run_time(), block_rows))


SHIPMENT_OUTPUT = (
    "file_path", "seq_no", "branch_code", "slip_no", "shipped_at", "slip_line", "sub_no", "shipper_code",
    "shipper_name", "item_code", "quantity", "unit_price", "amount", "remark", *reshape.AUDIT_ORDER,
)


def load_shipment_lines(
    spark: SparkSession,
    root: str,
    now: datetime.datetime | None = None,
    target: str | None = None,
    failures: str | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Load every I34 extract into the typed shipment table.

    With ``target`` the rows of the loaded files replace their earlier rows, also
    where a file has none left, and other files' rows stay, so loading the same
    files twice equals loading once.  ``failures`` receives
    the fields that failed numeric conversion.
    """
    target = target or work_dir(spark, "load-shipment-lines-target")
    failures = failures or work_dir(spark, "load-shipment-lines-failures")
    rows = shipment_rows(_kind(spark, root, L.I34), reshape.run_time(now), block_rows)
    conversion_failures(rows).write.mode("overwrite").parquet(failures)
    out = rows.select(*SHIPMENT_OUTPUT)
    table_sinks.replace_rows(out, target, ["file_path"], L.file_paths(_extract(spark, root), L.I34))
    return table_sinks.read_back(out, target)


def sales_rows(
    lines: DataFrame, now: datetime.datetime, block_rows: int = DEFAULT_BLOCK_ROWS, layouts: Sequence[reshape.Layout] = SALES_LAYOUTS
) -> DataFrame:
    """Typed 17-column sales rows of decoded R05 lines, layout chosen by the
    file month."""
    version = F.substring("file_name", 5, 4).try_cast("int")
    f = F.coalesce(reshape.versioned_fields(_fields(), version, layouts), _fields())
    staged = lines.select("file_path", "line_no", *[field(f, i).alias(c) for i, c in enumerate(SALES_COLUMNS)])
    numbered = number_within(staged, ["file_path"], "line_no", block_rows=block_rows)
    num = {
        "quantity": "decimal(9,0)", "tax_kind": "decimal(1,0)", "unit_price": "decimal(11,0)", "amount": "decimal(13,0)",
        "fee_kind": "decimal(1,0)", "fee": "decimal(13,0)", "tax": "decimal(13,0)",
    }
    cols = []
    for c in SALES_COLUMNS:
        if c in num:
            cols.append(plain_decimal(F.col(c), num[c]).alias(c))
        elif c in ("sale_date", "settle_date"):
            cols.append(parse_slash_date(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    typed = numbered.select("file_path", "seq_no", *cols)
    return _audit(typed, "trn_sales", now, columns=("insert_user_id", "insert_sys_date", "partition_flag"))


def load_versioned_sales(
    spark: SparkSession, root: str, now: datetime.datetime | None = None, target: str | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS, layouts: Sequence[reshape.Layout] = SALES_LAYOUTS,
) -> DataFrame:
    """Load every R05 extract into the 17-column typed sales table; with
    ``target`` rows of the same source files are replaced.  A new file layout
    needs only a further entry in ``layouts``."""
    target = target or work_dir(spark, "load-versioned-sales")
    out = sales_rows(_kind(spark, root, L.R05), reshape.run_time(now), block_rows, layouts)
    table_sinks.replace_rows(out, target, ["file_path"], L.file_paths(_extract(spark, root), L.R05))
    return table_sinks.read_back(out, target)


def settlement_rows(lines: DataFrame, now: datetime.datetime, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Typed settlement rows of decoded R27 lines, the file date inserted as
    the fourth field."""
    d = file_date(F.col("file_name"))
    f = _fields()
    staged = lines.select(
        "file_path", "line_no",
        field(f, 0).alias("branch_code"), field(f, 1).alias("buyer_code"), field(f, 2).alias("shipper_code"),
        d.alias("file_date"), field(f, 3).alias("item_code"), field(f, 4).alias("quantity"),
        field(f, 5).alias("amount"), field(f, 6).alias("remark"),
    )
    numbered = number_within(staged, ["file_path"], "line_no", block_rows=block_rows)
    settled = parse_slash_date(
        F.concat(F.lit("20"), F.substring("file_date", 1, 2), F.lit("/"), F.substring("file_date", 3, 2), F.lit("/"), F.substring("file_date", 5, 2))
    ).cast("date")
    typed = numbered.select(
        "file_path", "seq_no", "branch_code", "buyer_code", "shipper_code", "file_date", settled.alias("settled_on"),
        "item_code", plain_decimal(F.col("quantity"), "decimal(9,0)").alias("quantity"),
        plain_decimal(F.col("amount"), "decimal(13,0)").alias("amount"), "remark",
    )
    return _audit(typed, "trn_settle", now, columns=("insert_user_id", "insert_sys_date", "partition_flag"))


def load_daily_settlements(
    spark: SparkSession, root: str, now: datetime.datetime | None = None, target: str | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Load every R27 extract with the file's date as the fourth field; with
    ``target`` rows of the same source files are replaced."""
    target = target or work_dir(spark, "load-daily-settlements")
    out = settlement_rows(_kind(spark, root, L.R27), reshape.run_time(now), block_rows)
    table_sinks.replace_rows(out, target, ["file_path"], L.file_paths(_extract(spark, root), L.R27))
    return table_sinks.read_back(out, target)


def buyer_rows(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Typed buyer snapshot rows of decoded K11 lines."""
    cut = lines.select("file_path", "file_name", "line_no", *fixed_width_columns(F.col("line"), BUYER_WIDTHS, BUYER_COLUMNS))
    numbered = number_within(cut, ["file_path"], "line_no", block_rows=block_rows)
    return numbered.select(
        "file_path",
        "seq_no",
        branches.code_of_letter(F.upper(F.substring("file_name", 4, 1))).alias("branch"),
        F.concat(F.lit("20"), F.substring("file_name", 5, 4)).try_cast("int").alias("period"),
        "buyer_code", "buyer_name", "postal_code", "phone",
        implied_scale(F.col("credit_limit"), 2, "decimal(9,2)", truncate=True).alias("credit_limit"),
    )


def load_fixed_width_buyers(
    spark: SparkSession, root: str, target: str | None = None, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Load K11 fixed-width buyer snapshots, branch from the file name's
    letter; with ``target`` the whole snapshot table is replaced."""
    target = target or work_dir(spark, "load-fixed-width-buyers")
    out = buyer_rows(_kind(spark, root, L.K11), block_rows)
    table_sinks.write_table(out, target, truncate=True)
    return table_sinks.read_back(out, target)


# --- inventories and searches ------------------------------------------------------------------

def extract_code_inventory(spark: SparkSession, root: str) -> DataFrame:
    """(branch, code, file) for every non-blank record of R05 and K11 files."""
    lines = L.decode_lines(L.drop_eof_raw(L.of_kinds(_extract(spark, root), L.R05_ANY, L.K11_ANY)))
    lines = lines.filter(F.col("line") != "")
    is_k11 = F.upper(F.substring("file_name", 1, 3)) == "K11"
    code = F.when(is_k11, F.substring("line", 1, 5)).otherwise(field(_fields(), 3))
    return lines.select(
        branches.code_of_letter(F.upper(F.substring("file_name", 4, 1))).alias("branch"),
        code.alias("code"), "file_path", "line_no",
    )


def tag_branch(spark: SparkSession, root: str) -> DataFrame:
    """The branch of each file of the extracts and crosswalks, by ordered
    rules on its name: kind letter, then branch token, then 99."""
    names = (
        _extract(spark, root).select("file_dir", "file_name")
        .unionByName(table(spark, root, "code_maps").select("file_dir", "file_name"))
        .dropDuplicates()
    )
    code, rule = reshape.branch_of_file_name(F.col("file_name"))
    return names.select(F.concat("file_dir", "file_name").alias("file_path"), code.alias("branch"), rule.alias("rule")).dropDuplicates(["file_path"])


# The shipper field of each record kind.
SHIPPER_FIELD = {"I34": 5, "R05": 4, "R27": 2}


def search_codes(spark: SparkSession, root: str) -> DataFrame:
    """Extract records whose shipper field is a wanted code (status OLD in the
    shipper master), exactly, across all folders."""
    lines = L.decode_lines(L.drop_eof_raw(L.of_kinds(_extract(spark, root), L.I34_ANY, L.R05_ANY, L.R27_ANY)))
    kind = F.upper(F.substring("file_name", 1, 3))
    f = _fields()
    code = None
    for k, i in SHIPPER_FIELD.items():
        code = F.when(kind == k, F.get(f, i)) if code is None else code.when(kind == k, F.get(f, i))
    wanted = table(spark, root, "shipper_master").filter(F.col("status") == "OLD").select(F.col("shipper_code").alias("code")).dropDuplicates()
    return lines.select("file_path", "line_no", code.alias("code"), "line").join(wanted, "code").select("file_path", "line_no", "code", "line")


def search_codes_scoped(spark: SparkSession, root: str, width: int = 8) -> DataFrame:
    """Shipment records whose (branch, zero-padded shipper code) is wanted."""
    lines = _kind(spark, root, L.I34_ANY)
    f = _fields()
    recs = lines.filter((F.size(f) >= 6) & F.get(f, 0).isin(*branches.CODES)).select(
        "file_path", "line_no", F.get(f, 0).alias("branch"), pad_left(strip_ws(F.get(f, 5)), width).alias("padded_code")
    )
    wanted = table(spark, root, "shipper_master").filter(F.col("status") == "OLD").select(
        F.col("branch_code").alias("branch"), pad_left(strip_ws(F.col("shipper_code")), width).alias("padded_code")
    ).dropDuplicates()
    return recs.join(wanted, ["branch", "padded_code"]).select("file_path", "line_no", "branch", "padded_code")


def unmapped_codes(spark: SparkSession, root: str) -> DataFrame:
    """Shipper codes of the shipment extracts that the branch's shipper
    crosswalk cannot translate, with their line counts."""
    lines = _kind(spark, root, L.I34_ANY)
    f = _fields()
    recs = lines.filter((F.size(f) >= 6) & F.get(f, 0).isin(*branches.CODES)).select(
        branches.token_of_code(F.get(f, 0)).alias("token"),
        F.get(f, 5).alias("shipper_code"),
        crosswalk.code_value(F.get(f, 5)).alias("old_value"),
    )
    known = crosswalk.pairs(table(spark, root, "code_maps"), crosswalk.SHIPPERS).select("token", "old_value").dropDuplicates()
    missing = recs.join(known, ["token", "old_value"], "left_anti")
    return missing.groupBy(F.col("token").alias("branch"), "shipper_code").agg(F.count(F.lit(1)).alias("line_count"))


# --- re-sent files -----------------------------------------------------------------------------

RESEND_FOLDER = "resend/"


def resent_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare each re-sent extract (a file in a ``resend/`` folder) with the
    file of the same name in the parent folder: line counts on each side, the
    number of line positions whose bytes differ or exist on one side only,
    and, comparing lines as a multiset whatever their positions, the lines
    found only in the original and only in the re-sent copy.

    Both sides are tagged and grouped once by (folder, name, line); only the
    files that have a re-sent copy take part (a semi join to the list of
    re-sent files)."""
    lines = _extract(spark, root)
    is_resend = F.col("file_dir").endswith(RESEND_FOLDER)
    parent = F.expr(f"substring(file_dir, 1, length(file_dir) - {len(RESEND_FOLDER)})")
    resent = lines.filter(is_resend).select(parent.alias("base_dir"), "file_name", "line_no", "raw", F.lit(True).alias("_r"))
    names = resent.select("base_dir", "file_name").dropDuplicates()
    originals = (
        lines.filter(~is_resend)
        .select(F.col("file_dir").alias("base_dir"), "file_name", "line_no", "raw", F.lit(False).alias("_r"))
        .join(names, ["base_dir", "file_name"], "left_semi")
    )
    both = resent.unionByName(originals)
    per_line = both.groupBy("base_dir", "file_name", "line_no").agg(
        F.count(F.when(~F.col("_r"), 1)).alias("_o"),
        F.count(F.when(F.col("_r"), 1)).alias("_n"),
        F.min(F.when(~F.col("_r"), F.col("raw"))).alias("_ob"),
        F.min(F.when(F.col("_r"), F.col("raw"))).alias("_nb"),
    )
    differs = (F.col("_o") == 0) | (F.col("_n") == 0) | (F.col("_ob") != F.col("_nb"))
    per_file = per_line.groupBy("base_dir", "file_name").agg(
        F.sum("_o").alias("original_lines"),
        F.sum("_n").alias("resent_lines"),
        F.count(F.when(differs, 1)).alias("differing_lines"),
    )
    # Content comparison: lines as a multiset, whatever their positions.
    per_text = both.groupBy("base_dir", "file_name", "raw").agg(
        F.count(F.when(~F.col("_r"), 1)).alias("_o"), F.count(F.when(F.col("_r"), 1)).alias("_n")
    )
    content = per_text.groupBy("base_dir", "file_name").agg(
        F.sum(F.greatest(F.col("_o") - F.col("_n"), F.lit(0))).alias("only_original"),
        F.sum(F.greatest(F.col("_n") - F.col("_o"), F.lit(0))).alias("only_resent"),
    )
    out = per_file.join(content, ["base_dir", "file_name"])
    return out.select(
        F.concat("base_dir", "file_name").alias("file_path"),
        F.concat("base_dir", F.lit(RESEND_FOLDER), "file_name").alias("resent_path"),
        "original_lines", "resent_lines", "differing_lines", "only_original", "only_resent",
        (F.col("differing_lines") == 0).alias("identical"),
    )


RESENT_FILE_CHECK_SQL = """
with r as (
  select substring(file_dir, 1, length(file_dir) - 7) base_dir, file_name, line_no, raw from extract_lines
  where suffix(file_dir, 'resend/')
), o as (
  select e.file_dir base_dir, e.file_name, e.line_no, e.raw from extract_lines e
  where not suffix(e.file_dir, 'resend/')
    and exists (select 1 from r where r.base_dir = e.file_dir and r.file_name = e.file_name)
), l as (
  select coalesce(o.base_dir, r.base_dir) base_dir, coalesce(o.file_name, r.file_name) file_name,
         o.raw is not null has_o, r.raw is not null has_r, o.raw ob, r.raw nb
  from o full outer join r on o.base_dir = r.base_dir and o.file_name = r.file_name and o.line_no = r.line_no
), f as (
  select base_dir, file_name, count(*) filter (where has_o) original_lines, count(*) filter (where has_r) resent_lines,
         count(*) filter (where not has_o or not has_r or ob <> nb) differing_lines
  from l group by base_dir, file_name
), t as (
  select base_dir, file_name, raw, count(*) filter (where s = 'o') no, count(*) filter (where s = 'r') nr
  from (select base_dir, file_name, raw, 'o' s from o union all select base_dir, file_name, raw, 'r' from r)
  group by all
), c as (
  select base_dir, file_name, sum(greatest(no - nr, 0))::bigint only_original, sum(greatest(nr - no, 0))::bigint only_resent
  from t group by all
)
select f.base_dir || f.file_name file_path, f.base_dir || 'resend/' || f.file_name resent_path,
       original_lines, resent_lines, differing_lines, only_original, only_resent, differing_lines = 0 identical
from f join c on c.base_dir = f.base_dir and c.file_name = f.file_name
"""


def reconcile_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Compare the daily shipment files with the sales table, file by file.

    ``status`` tells files never loaded (not_loaded), loaded rows whose file is gone
    (no_source), and files whose row counts are equal (complete) or not (different).
    The case of names doesn't matter, files of one name in several folders add up,
    and rows without a file name are one group.  Re-sent copies don't count.
    """
    source = L.of_kind(_extract(spark, root), L.I34).filter(~F.col("file_dir").endswith(RESEND_FOLDER))
    loaded = table(spark, root, "ledger")
    name = F.lower("file_name").alias("file_name")
    row = F.when(L.is_eof_raw(F.col("raw")), 0).otherwise(1)
    sides = source.select(name, row.alias("source")).unionByName(loaded.select(name, F.lit(1).alias("loaded")), allowMissingColumns=True)
    sums = sides.groupBy("file_name").agg(F.sum("source").alias("source"), F.sum("loaded").alias("loaded"))
    status = (
        F.when(F.col("loaded").isNull(), "not_loaded").when(F.col("source").isNull(), "no_source")
        .when(F.col("source") == F.col("loaded"), "complete").otherwise("different")
    )
    return sums.select(
        "file_name", F.coalesce("source", F.lit(0)).alias("source_rows"), F.coalesce("loaded", F.lit(0)).alias("table_rows"), status.alias("status")
    )


RECONCILE_SOURCE_FILES_SQL = """
with s as (
  select lower(file_name) file_name, count(*) filter (where not regexp_matches(hex(raw), '^(..)*1A')) n from extract_lines
  where regexp_matches(lower(file_name), '^i34_.*[.]csv$') and not suffix(file_dir, 'resend/') group by 1
), t as (select lower(file_name) file_name, count(*) n from ledger group by 1)
select coalesce(s.file_name, t.file_name) file_name, coalesce(s.n, 0) source_rows, coalesce(t.n, 0) table_rows,
  case when t.n is null then 'not_loaded' when s.n is null then 'no_source' when s.n = t.n then 'complete' else 'different' end status
from s full join t on s.file_name = t.file_name
"""


# --- snapshots -----------------------------------------------------------------------------

def snapshot_rows(lines: DataFrame, layout: list[str], columns: list[str]) -> DataFrame:
    """Decoded M041 lines, whose fields follow the M04 ``layout``, in the snapshot table's
    ``columns``: the file's date first, then each field under its renamed column."""
    fields = lines.select("file_path", "line_no", "file_name", *[field(_fields(), i).alias(c.lower()) for i, c in enumerate(layout)])
    date, *others = [c.lower() for c in columns]
    return reshape.project_snapshot(
        fields, others, {c: c.replace("m041", "m04") for c in others}, F.concat(F.lit("20"), F.substring("file_name", 5, 6)), date,
        keep=("file_path", "line_no"),
    )


def project_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the dated M041 snapshot files, written in the layout of table ``mst_m04``, into
    ``mst_m041``; rows of the same files are replaced."""
    target = target or work_dir(spark, "project-snapshot")
    # The columns of two tables.
    catalog = table(spark, root, "table_columns").filter(F.col("table_name").isin("mst_m04", "mst_m041")).orderBy("position").collect()
    layout, columns = ([c.column_name for c in catalog if c.table_name == name] for name in ("mst_m04", "mst_m041"))
    master = table(spark, root, "master_lines")
    out = snapshot_rows(L.read_kind(master, L.M041), layout, columns)
    table_sinks.replace_rows(out, target, ["file_path"], L.file_paths(master, L.M041))
    return table_sinks.read_back(out, target)
