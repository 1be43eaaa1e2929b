"""Yearly history files of the loaded transaction tables, one for each branch, year and table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.functions import branches
from kiroku.functions.times import fiscal_year
from kiroku.plans import extracts
from kiroku.sinks import export
from kiroku.tables import work_dir


@dataclass(frozen=True)
class History:
    """How a table is cut into years.

    ``date`` is the column with a row's date and ``start_month`` the first month of
    the table's year; a year from December on is named after its other months.
    Exported rows carry ``label`` as partition flag, followed by the date's yyMM if
    ``dated``.
    """

    table: str
    date: str
    start_month: int
    label: str
    dated: bool = True


HISTORIES = (
    History("trn_shipment", "shipped_at", 12, "TRN_SHIPMENT", dated=False),
    History("trn_sales", "sale_date", 1, "TKU0"),
    History("trn_settle", "settled_on", 1, "TKT0"),
)


def history_rows(rows: DataFrame, history: History, years: tuple[int, int]) -> DataFrame:
    """The rows of known branches and of ``years``, bounds included, with their ``route``.

    Rows without a date are in no year.
    """
    date = F.col(history.date)
    year = fiscal_year(F.year(date), F.month(date), history.start_month)
    token = branches.token_of_code(F.col("branch_code"))
    flag = F.concat(F.lit(history.label), F.date_format(date, "yyMM")) if history.dated else F.lit(history.label)
    kept = rows.filter(year.between(*years) & token.isNotNull())
    return kept.withColumns({"route": F.concat_ws("_", token, year, F.lit(history.table)), "partition_flag": flag})


def export_table_histories(
    spark: SparkSession, root: str, out: str | None = None, years: tuple[int, int] = (2022, 2025), histories: tuple[History, ...] = HISTORIES
) -> DataFrame:
    """Load the shipment, sales and settlement extracts and export their history.

    Each table has its own year and label.  Below ``out``, every table has a folder
    with one folder of pipe-separated text for each route, NULL written as ``null``.
    """
    out = out or work_dir(spark, "table-histories")
    loads = {
        "trn_shipment": extracts.load_shipment_lines,
        "trn_sales": extracts.load_versioned_sales,
        "trn_settle": extracts.load_daily_settlements,
    }
    exported = None
    for history in histories:
        rows = loads[history.table](spark, root)
        routed = history_rows(rows, history, years)
        export.write_routes(routed, f"{out.rstrip('/')}/{history.table}", rows.columns)
        part = routed.select(F.lit(history.table).alias("table_name"), "file_path", "seq_no", "route", "branch_code", "partition_flag")
        exported = part if exported is None else exported.unionByName(part)
    return exported
