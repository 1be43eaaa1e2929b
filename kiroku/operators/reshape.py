"""Record reshaping: audit columns by loader profile, versioned layouts,
inserted fields, branch tagging and layout templates."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiroku.functions import branches

AUDIT_TEXT = ("insert_user_id", "insert_job_id", "insert_pro_id", "upd_user_id", "upd_job_id", "upd_pro_id")
AUDIT_TIMES = ("insert_sys_date", "upd_sys_date")
AUDIT_ORDER = (
    "insert_user_id", "insert_job_id", "insert_pro_id", "insert_sys_date",
    "upd_user_id", "upd_job_id", "upd_pro_id", "upd_sys_date", "partition_flag",
)

# What each loader writes into absent audit columns: (insert_user_id,
# insert_job_id, partition_flag, sys dates), where "table" is the table name,
# "TABLE" its upper-case form, "job" the job name and "now" the run time.
PROFILES = {
    "manifest": ("table", "", "table", "now"),
    "csv": ("TABLE", "job", "TABLE", "now"),
    "tsv": ("", "job", "TABLE", "now"),
    "pipe": ("", "", "TABLE", "blank"),
    "workbook": ("TABLE", "", "TABLE", "now"),
}
BLANK_TIME = datetime.datetime(1900, 1, 1)


def run_time(now: datetime.datetime | None = None) -> datetime.datetime:
    """One run timestamp, to whole seconds, shared by every row of a job."""
    return (now or datetime.datetime.now()).replace(microsecond=0)


def audit_values(profile: str, table_name: str, now: datetime.datetime, job: str = "") -> dict[str, Column]:
    user, job_rule, flag, dates = PROFILES[profile]
    upper = table_name.upper().replace(".", "_")

    def text(rule: str) -> Column:
        return F.lit({"table": table_name, "TABLE": upper, "job": job, "": ""}[rule])

    stamp = now if dates == "now" else BLANK_TIME
    # From text, so the wall-clock value does not depend on any time zone.
    when = F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")
    values = {c: F.lit("") for c in AUDIT_TEXT}
    values["insert_user_id"] = text(user)
    values["insert_job_id"] = text(job_rule)
    values["insert_sys_date"] = when
    values["upd_sys_date"] = when
    values["partition_flag"] = text(flag)
    return values


def fill_audit_columns(
    df: DataFrame, profile: str, table_name: str, now: datetime.datetime, job: str = "", columns: Sequence[str] = AUDIT_ORDER
) -> DataFrame:
    """Supply absent audit columns by a loader profile; present ones are kept
    (the TSV profile also replaces a blank partition_flag)."""
    values = audit_values(profile, table_name, now, job)
    out = df
    for c in columns:
        if c in df.columns:
            if c == "partition_flag" and profile == "tsv":
                out = out.withColumn(c, F.when(F.trim(F.col(c)) == "", values[c]).otherwise(F.col(c)))
            continue
        out = out.withColumn(c, values[c])
    return out


def remap_fields(fields: Column, positions: Sequence[int | str]) -> Column:
    """A new field array from source positions (int) and constants (str)."""
    return F.array(*[F.coalesce(F.get(fields, p), F.lit("")) if isinstance(p, int) else F.lit(p) for p in positions])


@dataclass(frozen=True)
class Layout:
    """A record layout in force from version ``since`` until the next one.

    ``positions`` names the source field (int) or constant (str) of each target
    field.  Records with fewer than ``min_fields`` fields don't follow the layout.
    """

    since: int
    min_fields: int
    positions: tuple[int | str, ...]


def versioned_fields(fields: Column, version: Column, layouts: Sequence[Layout]) -> Column:
    """The target fields of a record under the latest layout that its version has reached.

    NULL where no layout is in force, or the record doesn't follow it.
    """
    found = F.lit(None)
    for layout in sorted(layouts, key=lambda layout: layout.since):
        fits = F.size(fields) >= layout.min_fields
        found = F.when(version >= layout.since, F.when(fits, remap_fields(fields, layout.positions))).otherwise(found)
    return found.cast("array<string>")


def insert_field(fields: Column, before: int, value: Column) -> Column:
    """Insert ``value`` before field ``before`` (zero-based) when the record
    has that field; shorter records are unchanged."""
    return F.when(F.size(fields) > before, F.array_insert(fields, before + 1, value)).otherwise(fields)


def branch_of_file_name(name: Column, letter_kinds: Sequence[str] = ("R05", "K11")) -> tuple[Column, Column]:
    """Ordered rules on a file name: the letter after a lettered kind, else a
    branch token in the name, else the default 99.  Returns (code, rule)."""
    lettered = None
    for kind in letter_kinds:
        c = F.upper(F.substring(name, 1, len(kind))) == kind
        lettered = c if lettered is None else lettered | c
    letter = F.upper(F.substring(name, 4, 1))
    by_letter = F.when(lettered, branches.code_of_letter(letter, F.lit(None).cast("string")))
    by_token = None
    for code, _letter, token, _name in branches.BRANCHES:
        cond = name.contains(token)
        by_token = F.when(cond, F.lit(code)) if by_token is None else by_token.when(cond, F.lit(code))
    code = F.coalesce(by_letter, by_token, F.lit(branches.UNKNOWN_CODE))
    rule = F.when(by_letter.isNotNull(), F.lit("letter")).when(by_token.isNotNull(), F.lit("token")).otherwise(F.lit("default"))
    return code, rule


def map_layout(df: DataFrame, template: Mapping[str, Column | str], keep: Sequence[str] = ()) -> DataFrame:
    """A target record from source columns (Column) and constants (str)."""
    return df.select(*keep, *[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in template.items()])


def project_snapshot(
    df: DataFrame,
    target_columns: Sequence[str],
    rename: Mapping[str, str],
    date: Column,
    date_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pick target columns from a sibling layout by renamed, case-insensitive
    name and prepend the snapshot date."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = [*[F.col(k) for k in keep], date.alias(date_column)]
    for t in target_columns:
        source = rename.get(t.lower(), t).lower()
        cols.append(F.col(f"`{by_lower[source]}`").alias(t) if source in by_lower else F.lit("").alias(t))
    return df.select(*cols)
