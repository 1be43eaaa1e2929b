"""Jobs over the document delivery rules: classification, party-code
translation, the migrated settings table and its round-trip audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.operators import crosswalk as cw
from kiroku.sinks import files
from kiroku.tables import table, work_dir

# Document types naming the buyer (D2) and the shipper (D1) as the party.
BUYER_DOCUMENTS = ("御買上明細書", "御買上データ")
SHIPPER_DOCUMENTS = ("売買仕切書", "売立通知書")
# Output formats, and the document that is always sent as PDF.
PDF_FORMAT = "PDFファイル"
CSV_FORMAT = "CSVファイル"
ALWAYS_PDF = "売立通知書"
RECORD_KIND = "BS"


def party_type(doc_type) -> F.Column:
    return (
        F.when(doc_type.isin(*BUYER_DOCUMENTS), F.lit("D2"))
        .when(doc_type.isin(*SHIPPER_DOCUMENTS), F.lit("D1"))
        .otherwise(F.lit(""))
    )


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "delivery_rules")


def classify_records(spark: SparkSession, root: str) -> DataFrame:
    """Party type from the document type; PDF or CSV flag from the format."""
    r = _rules(spark, root)
    pdf = (F.col("out_format") == PDF_FORMAT) | (F.col("doc_type") == ALWAYS_PDF)
    csv = F.col("out_format") == CSV_FORMAT
    return r.select(
        "rule_id",
        party_type(F.col("doc_type")).alias("party_type"),
        F.when(pdf, F.lit("1")).when(csv, F.lit("")).alias("pdf_flag"),
        F.when(pdf, F.lit("")).when(csv, F.lit("1")).alias("csv_flag"),
    )


_PARTY_SQL = """case when doc_type in ('御買上明細書', '御買上データ') then 'D2'
                     when doc_type in ('売買仕切書', '売立通知書') then 'D1' else '' end"""

CLASSIFY_RECORDS_SQL = f"""
select rule_id, {_PARTY_SQL} party_type,
  case when out_format = 'PDFファイル' or doc_type = '売立通知書' then '1' when out_format = 'CSVファイル' then '' end pdf_flag,
  case when out_format = 'PDFファイル' or doc_type = '売立通知書' then '' when out_format = 'CSVファイル' then '1' end csv_flag
from delivery_rules
"""


def remap_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Each rule's party code through the crosswalk its party type selects:
    shippers for D1, buyers for D2; other types keep the code."""
    r = _rules(spark, root).select("rule_id", "branch_code", "party_code", party_type(F.col("doc_type")).alias("party_type"))
    kind = F.when(F.col("party_type") == "D1", F.lit(cw.SHIPPERS)).when(F.col("party_type") == "D2", F.lit(cw.BUYERS))
    out = cw.remap(r, "party_code", cw.token_of_branch(F.col("branch_code")), kind, cw.pairs(table(spark, root, "code_maps")))
    return out.select("rule_id", "party_type", "party_code")


REMAP_BY_TYPE_SQL = f"""
with p as (
  select distinct split_part(file_name, '_', 1) token, split_part(split_part(file_name, '_', 2), '.', 1) kind,
         regexp_replace(old_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g')::decimal(38,0) old_value,
         regexp_replace(new_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g') new_code
  from code_maps
  where regexp_matches(regexp_replace(old_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g'), '^[0-9]+$')
    and regexp_replace(new_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g') <> ''
), r as (
  select d.*, {_PARTY_SQL} party_type, b.token,
    case when regexp_matches(regexp_replace(party_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g'), '^[0-9]+$')
         then regexp_replace(party_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g')::decimal(38,0) end v
  from delivery_rules d
  left join (values ('21','cho'),('34','fun'),('35','ich'),('23','nak'),('22','suz')) b(code, token) on d.branch_code = b.code
)
select r.rule_id, r.party_type, coalesce(p.new_code, r.party_code) party_code
from r left join p on p.token = r.token and p.old_value = r.v
  and p.kind = case r.party_type when 'D1' then 'masnin' when 'D2' then 'maskai' end
"""


def delivery_settings(spark: SparkSession, root: str) -> DataFrame:
    """Classified rules with translated party codes in the target layout."""
    rules = _rules(spark, root).select("rule_id", "branch_code", "mail", "fax_no")
    classes = classify_records(spark, root).drop("party_type")
    mapped = remap_by_type(spark, root)
    rows = mapped.join(classes, "rule_id").join(rules, "rule_id")
    result = rows.select(
        "rule_id", F.lit(RECORD_KIND).alias("record_kind"), "branch_code", "party_type", "party_code", "pdf_flag", "csv_flag",
        F.coalesce(F.col("mail"), F.lit("")).alias("mail"), F.coalesce(F.col("fax_no"), F.lit("")).alias("fax_no"),
    )
    return result


def build_delivery_settings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The migrated delivery settings: classified rules with translated party
    codes in the target layout.  With ``out`` written as tab-separated
    Windows-31J text with CRLF line ends."""
    out = out or work_dir(spark, "build-delivery-settings")
    result = delivery_settings(spark, root)
    from kiroku.functions.render import line_of

    files.write_lines(result.select(line_of(result, "\t").alias("line")), out, charset="windows-31j", line_sep="\r\n")
    return result


BUILD_DELIVERY_SETTINGS_SQL = f"""
with m as ({REMAP_BY_TYPE_SQL}), c as ({CLASSIFY_RECORDS_SQL})
select m.rule_id, 'BS' record_kind, d.branch_code, m.party_type, m.party_code, c.pdf_flag, c.csv_flag,
       coalesce(d.mail, '') mail, coalesce(d.fax_no, '') fax_no
from m join c on c.rule_id = m.rule_id join delivery_rules d on d.rule_id = m.rule_id
"""


def audit_round_trip(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Shipper settings (D1) whose party code does not map back to an old
    code, or maps to one missing from the branch's shipper list."""
    report = report or work_dir(spark, "audit-round-trip")
    settings = delivery_settings(spark, root).filter(F.col("party_type") == "D1")
    back = cw.recover_old(settings, "party_code", cw.token_of_branch(F.col("branch_code")), cw.SHIPPERS, table(spark, root, "code_maps"))
    expected = (
        table(spark, root, "shipper_master")
        .select("branch_code", cw.code_value(F.col("shipper_code")).alias("_v"))
        .filter(F.col("_v").isNotNull()).dropDuplicates().withColumn("_listed", F.lit(True))
    )
    keyed = back.withColumn("_v", cw.code_value(F.col("old_code")))
    joined = keyed.join(expected, ["branch_code", "_v"], "left")
    reason = F.when(F.col("old_code") == "", F.lit("unmapped")).when(F.col("_listed").isNull(), F.lit("not_expected"))
    out = joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    out = out.select("rule_id", "branch_code", "party_code", "old_code", "reason")
    from kiroku.plans.ledger import write_report

    write_report(out, report)
    return out


AUDIT_ROUND_TRIP_SQL = f"""
with s as ({BUILD_DELIVERY_SETTINGS_SQL}),
back as (
  select split_part(file_name, '_', 1) token, new_code, min(regexp_replace(old_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g')) old_code
  from code_maps
  where split_part(split_part(file_name, '_', 2), '.', 1) = 'masnin'
    and regexp_matches(regexp_replace(old_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g'), '^[0-9]+$')
  group by all
), r as (
  select s.rule_id, s.branch_code, s.party_code, coalesce(back.old_code, '') old_code
  from s left join (values ('21','cho'),('34','fun'),('35','ich'),('23','nak'),('22','suz')) b(code, token) on s.branch_code = b.code
  left join back on back.token = b.token and back.new_code = s.party_code
  where s.party_type = 'D1'
), e as (
  select distinct branch_code, regexp_replace(shipper_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g')::decimal(38,0) v
  from shipper_master
  where regexp_matches(regexp_replace(shipper_code, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g'), '^[0-9]+$')
)
select rule_id, branch_code, party_code, old_code, case when old_code = '' then 'unmapped' else 'not_expected' end reason
from r
where old_code = '' or not exists (select 1 from e where e.branch_code = r.branch_code and e.v = try_cast(r.old_code as decimal(38,0)))
"""
