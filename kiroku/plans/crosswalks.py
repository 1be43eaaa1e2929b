"""Jobs over the crosswalk files (``code_maps``) and the code translations
they drive in the sales table and the shipper master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.functions import branches
from kiroku.functions.text import all_digits, pad_left, pad_right, strip_ws
from kiroku.operators import crosswalk as cw
from kiroku.operators.ordering import dense_sequence
from kiroku.plans.ledger import high_water
from kiroku.functions.render import line_of
from kiroku.sinks import files
from kiroku.tables import path_exists, table, work_dir

# DuckDB expressions shared by the result SQL below.
def _trim_sql(x: str) -> str:
    return "regexp_replace(" + x + r", '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')"


def _digits_sql(x: str) -> str:
    return f"regexp_matches({x}, '^[0-9]+$')"


def _value_sql(x: str) -> str:
    return f"case when {_digits_sql(_trim_sql(x))} then {_trim_sql(x)}::decimal(38,0) end"


_BRANCH_TOKENS = "(values ('21','cho'),('34','fun'),('35','ich'),('23','nak'),('22','suz')) b(code, token)"
_PAIRS = f"""
  select distinct split_part(file_name, '_', 1) token, split_part(split_part(file_name, '_', 2), '.', 1) kind,
         {_trim_sql('old_code')}::decimal(38,0) old_value, {_trim_sql('new_code')} new_code
  from code_maps
  where {_digits_sql(_trim_sql('old_code'))} and {_trim_sql('new_code')} <> ''
"""


def _code_maps(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "code_maps")


def consolidate_crosswalks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One distinct, numbered crosswalk of all branches: (kind, branch_code,
    old_code, new_code) with codes trimmed; header and blank lines dropped.
    With ``target`` the rows are appended after the table's highest seq_no."""
    target = target or work_dir(spark, "consolidate-crosswalks")
    lines = cw.crosswalk_lines(_code_maps(spark, root)).filter(all_digits(F.col("old_t")))
    code = branches.code_of_token(F.col("token"))
    token = F.when(code == branches.UNKNOWN_CODE, F.lit(branches.UNKNOWN_TOKEN)).otherwise(F.col("token"))
    rows = lines.select(
        "kind", token.alias("branch_token"), code.alias("branch_code"),
        F.col("old_t").alias("old_code"), F.col("new_t").alias("new_code"),
    ).dropDuplicates(["kind", "branch_code", "old_code", "new_code"])
    base = 0
    if path_exists(spark, target):
        base = high_water(spark.read.parquet(target))
    order = [F.col(c) for c in ("kind", "branch_code", "old_code", "new_code")]
    out = dense_sequence(rows, order, base=base).select("seq_no", "kind", "branch_token", "branch_code", "old_code", "new_code")
    out.write.mode("append").parquet(target)
    return out


CONSOLIDATE_CROSSWALKS_SQL = f"""
with l as (
  select split_part(file_name, '_', 1) tok, split_part(split_part(file_name, '_', 2), '.', 1) kind,
         {_trim_sql('old_code')} old_code, {_trim_sql('new_code')} new_code
  from code_maps
), d as (
  select distinct kind, coalesce(b.token, '未知') branch_token, coalesce(b.code, '99') branch_code, old_code, new_code
  from l left join {_BRANCH_TOKENS} on l.tok = b.token
  where {_digits_sql('old_code')}
)
select row_number() over (order by kind, branch_code, old_code, new_code)::bigint seq_no, * from d
"""


def remap_codes(spark: SparkSession, root: str) -> DataFrame:
    """Translate buyer, then shipper codes of the sales table through the
    row's branch crosswalks; misses, blanks and other branches keep their value."""
    pairs = cw.pairs(_code_maps(spark, root))
    ledger = table(spark, root, "ledger").select("seq_no", "branch", "shipper_code", "buyer_code")
    token = cw.token_of_branch(F.col("branch"))
    out = cw.remap(ledger, "buyer_code", token, cw.BUYERS, pairs)
    out = cw.remap(out, "shipper_code", token, cw.SHIPPERS, pairs)
    return out.select("seq_no", "branch", "shipper_code", "buyer_code")


REMAP_CODES_SQL = f"""
with p as ({_PAIRS}),
l as (select l.*, b.token from ledger l left join {_BRANCH_TOKENS} on l.branch = b.code),
s1 as (
  select l.seq_no, l.branch, l.token, l.shipper_code, coalesce(p.new_code, l.buyer_code) buyer_code
  from l left join p on p.token = l.token and p.kind = 'maskai' and p.old_value = {_value_sql('l.buyer_code')}
)
select s1.seq_no, s1.branch, coalesce(p.new_code, s1.shipper_code) shipper_code, s1.buyer_code
from s1 left join p on p.token = s1.token and p.kind = 'masnin' and p.old_value = {_value_sql('s1.shipper_code')}
"""


def crosswalk_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the sales table the crosswalks can translate, per branch
    and code kind (shippers through masnin, buyers through maskai): rows
    with a code, rows whose code translates, and distinct codes that do not."""
    known = cw.pairs(_code_maps(spark, root)).select("token", "kind", "old_value").dropDuplicates().withColumn("_hit", F.lit(True))
    ledger = table(spark, root, "ledger").filter(F.col("branch").isin(*branches.CODES))
    sides = ledger.select("branch", F.lit(cw.SHIPPERS).alias("kind"), F.col("shipper_code").alias("code")).unionByName(
        ledger.select("branch", F.lit(cw.BUYERS).alias("kind"), F.col("buyer_code").alias("code"))
    ).filter(F.col("code").isNotNull() & (strip_ws(F.col("code")) != ""))
    keyed = sides.withColumn("token", cw.token_of_branch(F.col("branch"))).withColumn("old_value", cw.code_value(F.col("code")))
    joined = keyed.join(known, ["token", "kind", "old_value"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.groupBy("branch", "kind").agg(
        F.count(F.lit(1)).alias("code_rows"),
        F.count(F.when(hit, 1)).alias("translated_rows"),
        F.count_distinct(F.when(~hit, F.col("code"))).alias("untranslated_codes"),
    )


CROSSWALK_COVERAGE_SQL = f"""
with p as (select distinct token, kind, old_value from ({_PAIRS})),
s as (
  select branch, 'masnin' kind, shipper_code code from ledger
  union all select branch, 'maskai', buyer_code from ledger
), k as (
  select s.*, b.token, {_value_sql('s.code')} v from s join {_BRANCH_TOKENS} on s.branch = b.code
  where s.code is not null and {_trim_sql('s.code')} <> ''
)
select k.branch, k.kind, count(*) code_rows, count(p.old_value) translated_rows,
       count(distinct case when p.old_value is null then k.code end) untranslated_codes
from k left join p on p.token = k.token and p.kind = k.kind and p.old_value = k.v
group by k.branch, k.kind
"""


def convert_codes_with_rejects(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Translate shipper codes of the sales table, tagging each row success or
    error.  With ``rejects`` the error rows are written there (never over the
    input)."""
    rejects = rejects or work_dir(spark, "convert-codes-with-rejects")
    pairs = cw.pairs(_code_maps(spark, root), cw.SHIPPERS)
    ledger = table(spark, root, "ledger").select("seq_no", "branch", "shipper_code")
    out = cw.remap_with_status(ledger, "shipper_code", cw.token_of_branch(F.col("branch")), cw.SHIPPERS, pairs)
    out = out.select("seq_no", "status", "shipper_code")
    out.filter(F.col("status") == "error").write.mode("overwrite").parquet(rejects)
    return out


CONVERT_CODES_WITH_REJECTS_SQL = f"""
with p as ({_PAIRS}),
l as (select l.seq_no, l.shipper_code, b.token, {_value_sql('l.shipper_code')} v
      from ledger l left join {_BRANCH_TOKENS} on l.branch = b.code)
select l.seq_no,
  case when p.new_code is not null or (l.token is not null and l.v = 0) then 'success' else 'error' end status,
  case when p.new_code is not null then p.new_code when l.token is not null and l.v = 0 then '00000'
       else l.shipper_code end shipper_code
from l left join p on p.token = l.token and p.kind = 'masnin' and p.old_value = l.v
"""


def recover_old_codes(spark: SparkSession, root: str) -> DataFrame:
    """Map migrated shipper codes back to old codes through the branch's
    shipper crosswalk; the old code or ``""``."""
    remapped = remap_codes(spark, root).select("seq_no", "branch", "shipper_code")
    out = cw.recover_old(remapped, "shipper_code", cw.token_of_branch(F.col("branch")), cw.SHIPPERS, _code_maps(spark, root))
    return out.select("seq_no", "branch", "shipper_code", "old_code")


RECOVER_OLD_CODES_SQL = f"""
with r as ({REMAP_CODES_SQL}),
back as (
  select split_part(file_name, '_', 1) token, new_code, min({_trim_sql('old_code')}) old_code from code_maps
  where split_part(split_part(file_name, '_', 2), '.', 1) = 'masnin' and {_digits_sql(_trim_sql('old_code'))}
  group by all
)
select r.seq_no, r.branch, r.shipper_code, coalesce(back.old_code, '') old_code
from r left join {_BRANCH_TOKENS} on r.branch = b.code
left join back on back.token = b.token and back.new_code = r.shipper_code
"""


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Old codes mapped to two or more distinct new codes within one file."""
    lines = cw.usable(cw.crosswalk_lines(_code_maps(spark, root)))
    grouped = lines.groupBy("file_dir", "file_name", F.col("old_t").try_cast("decimal(20,0)").alias("old_value")).agg(
        F.sort_array(F.collect_set("new_t")).alias("new_codes"), F.count(F.lit(1)).alias("line_count")
    )
    return grouped.filter(F.size("new_codes") >= 2)


CROSSWALK_CONFLICTS_SQL = f"""
select file_dir, file_name, {_trim_sql('old_code')}::decimal(20,0) old_value,
       list_sort(list_distinct(list({_trim_sql('new_code')}))) new_codes, count(*) line_count
from code_maps
where {_digits_sql(_trim_sql('old_code'))} and {_trim_sql('new_code')} <> ''
group by all having count(distinct {_trim_sql('new_code')}) >= 2
"""


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (old_code, new_code) text pairs across all crosswalk files."""
    return _code_maps(spark, root).select("old_code", "new_code").distinct()


DISTINCT_ROWS_SQL = "select distinct old_code, new_code from code_maps"


def normalize_codes(spark: SparkSession, root: str) -> DataFrame:
    """Comparable forms of each old code: left-padded to 8, right-padded to
    6 (long codes kept whole) and as a number."""
    t = strip_ws(F.col("old_code"))
    return _code_maps(spark, root).select(
        "file_dir", "file_name", "line_no",
        pad_left(t, 8).alias("left8"), pad_right(t, 6).alias("right6"),
        F.when(all_digits(t), t.try_cast("decimal(20,0)")).alias("value"),
    )


NORMALIZE_CODES_SQL = f"""
select file_dir, file_name, line_no,
  case when length(t) >= 8 then t else lpad(t, 8, '0') end left8,
  case when length(t) >= 6 then t else rpad(t, 6, '0') end right6,
  case when {_digits_sql('t')} then try_cast(t as decimal(20,0)) end value
from (select *, {_trim_sql('old_code')} t from code_maps)
"""


def correct_codes(spark: SparkSession, root: str, guard_origins=("m04", "m27"), out: str | None = None) -> DataFrame:
    """Repair party codes that were translated before the crosswalks were corrected.

    The versions before and after of a branch's crosswalk are joined on the old
    code, giving pairs of wrong and right new codes.  A party whose origin contains
    one of ``guard_origins``, or isn't recorded, takes the right code for a wrong
    one, with a row for each if there are several.  All other rows stay as they
    are.  The rows are also written to ``out`` as tab-separated text.
    """
    out = out or work_dir(spark, "correct-codes")
    versions = table(spark, root, "code_map_versions").filter(F.trim("new_code") != "")
    before, after = (
        versions.filter(F.col("version") == v).select("branch_code", "old_code", F.col("new_code").alias(c))
        for v, c in (("before", "wrong"), ("after", "right"))
    )
    fixes = before.join(after, ["branch_code", "old_code"]).select("branch_code", "wrong", "right").distinct()
    guard = F.col("origin").isNull()
    for origin in guard_origins:
        guard = guard | F.contains("origin", F.lit(origin))
    parties = table(spark, root, "migrated_parties").withColumn("wrong", F.when(guard, F.col("party_code")))
    code = F.coalesce("right", "party_code")
    result = parties.join(fixes, ["branch_code", "wrong"], "left").select(
        "party_id", "branch_code", F.col("party_code").alias("previous_code"), code.alias("party_code"),
        F.coalesce(F.col("right") != F.col("party_code"), F.lit(False)).alias("corrected"),
    )
    files.write_lines(result.select(line_of(result, "\t").alias("line")), out)
    return result


CORRECT_CODES_SQL = """
with v as (select * from code_map_versions where trim(new_code) <> ''),
p as (select distinct b.branch_code, b.new_code wrong, a.new_code right_code from v b join v a
      on a.branch_code = b.branch_code and a.old_code = b.old_code and b.version = 'before' and a.version = 'after')
select party_id, m.branch_code, party_code previous_code, coalesce(right_code, party_code) party_code,
       coalesce(right_code <> party_code, false) corrected
from migrated_parties m left join p on p.branch_code = m.branch_code and p.wrong = m.party_code
  and (origin is null or contains(origin, 'm04') or contains(origin, 'm27'))
"""


def lookup_column(spark: SparkSession, root: str) -> DataFrame:
    """Each sales row's shipper name from the shipper master of its branch
    (the smallest when several), ``""`` when none."""
    names = table(spark, root, "shipper_master").groupBy("shipper_code", F.col("branch_code").alias("branch")).agg(
        F.min("shipper_name").alias("_name")
    )
    ledger = table(spark, root, "ledger").select("seq_no", "branch", "shipper_code")
    out = ledger.join(names, ["shipper_code", "branch"], "left")
    return out.select("seq_no", "shipper_code", F.coalesce(F.col("_name"), F.lit("")).alias("shipper_name"))


LOOKUP_COLUMN_SQL = """
select l.seq_no, l.shipper_code, coalesce(m.n, '') shipper_name
from ledger l left join (select shipper_code, branch_code, min(shipper_name) n from shipper_master group by all) m
  on m.shipper_code = l.shipper_code and m.branch_code = l.branch
"""


def move_by_membership(spark: SparkSession, root: str, source: str = "34", destination: str = "22") -> DataFrame:
    """Move sales rows of branch 34 whose shipper belongs to branch 22 in the
    shipper master over to branch 22; the row count is conserved."""
    members = (
        table(spark, root, "shipper_master").filter(F.col("branch_code") == destination)
        .select(cw.code_value(F.col("shipper_code")).alias("_v")).filter(F.col("_v").isNotNull()).dropDuplicates()
        .withColumn("_member", F.lit(True))
    )
    ledger = table(spark, root, "ledger").select("seq_no", "branch", cw.code_value(F.col("shipper_code")).alias("_v"))
    joined = ledger.join(members, "_v", "left")
    moved = F.coalesce((F.col("branch") == source) & F.col("_member"), F.lit(False))
    return joined.select("seq_no", F.when(moved, F.lit(destination)).otherwise(F.col("branch")).alias("branch"), moved.alias("moved"))


MOVE_BY_MEMBERSHIP_SQL = f"""
with m as (select distinct {_value_sql('shipper_code')} v from shipper_master where branch_code = '22')
select l.seq_no, case when l.branch = '34' and m.v is not null then '22' else l.branch end branch,
       coalesce(l.branch = '34' and m.v is not null, false) moved
from ledger l left join m on m.v = {_value_sql('l.shipper_code')}
"""
