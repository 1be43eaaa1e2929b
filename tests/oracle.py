"""Compare a Spark result with SQL stating the same result, run by DuckDB over the same tables."""

import datetime
import decimal
import os

import duckdb
import pandas as pd

TABLES = (
    "extract_lines", "dump_lines", "ledger", "ledger_prev", "code_maps", "shipper_master", "sheet_rows",
    "conversion_requests", "delivery_rules", "postal_places", "place_rules", "code_map_versions", "migrated_parties", "table_columns", "load_manifest", "master_lines",
)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (decimal.Decimal, float)):
        return format(decimal.Decimal(str(v)).normalize(), "f")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return format(decimal.Decimal(v), "f")
    return v


def rows(df: pd.DataFrame) -> list:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got), rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only got: {sorted(sa - sb, key=repr)[:5]}; "
            f"only expected: {sorted(sb - sa, key=repr)[:5]}"
        )
