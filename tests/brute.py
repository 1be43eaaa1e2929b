"""Plain-Python versions of the extract jobs, written from their definitions,
to check the Spark plans row by row on small tables."""

import datetime
import decimal
import os
import re

import pyarrow.parquet as pq

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
DIGITS = re.compile(r"[+-]?[0-9]+")
LETTER = {"H": "21", "F": "34", "K": "35", "N": "23", "Z": "22"}
TOKEN = {"21": "cho", "34": "fun", "35": "ich", "23": "nak", "22": "suz"}


def load(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def lines(root, kind_re=None):
    out = []
    for r in load(root, "extract_lines"):
        if kind_re and not re.search(kind_re, r["file_name"], re.I):
            continue
        line = r["raw"].decode("cp932", errors="replace")
        out.append(dict(file_path=r["file_dir"] + r["file_name"], file_name=r["file_name"], line_no=r["line_no"], line=line))
    out.sort(key=lambda x: (x["file_path"], x["line_no"]))
    return out


def kept(root, kind_re=None):
    return [x for x in lines(root, kind_re) if "\x1a" not in x["line"]]


def numbered(rows):
    seq, last = 0, None
    out = []
    for r in rows:
        seq = seq + 1 if r["file_path"] == last else 1
        last = r["file_path"]
        out.append(dict(r, seq_no=seq))
    return out


def plain(text, trim=True, digits=None):
    t = text.strip() if trim else text
    if not PLAIN.fullmatch(t):
        return decimal.Decimal(0)
    v = decimal.Decimal(t).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
    if digits is not None and len(str(abs(v))) > digits:
        return decimal.Decimal(0)
    return v


def scaled(text, truncate, scale=2):
    t = text.strip()
    if not DIGITS.fullmatch(t):
        return decimal.Decimal(0)
    n = int(t)
    q = decimal.Decimal(10) ** scale
    if truncate:
        v = decimal.Decimal(abs(n) // 10 ** scale) * (-1 if n < 0 else 1)
        return v.quantize(decimal.Decimal(1) / q)
    return (decimal.Decimal(n) / q).quantize(decimal.Decimal(1) / q)


SLASH = re.compile(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]{1,3}))?)?")


def ts_nullable(text):
    if "-" in text:
        try:
            return datetime.datetime.fromisoformat(text)
        except ValueError:
            return None
    if "/" in text:
        m = SLASH.fullmatch(text)
        if not m:
            return None
        y, mo, d, h, mi, s, f = m.groups()
        try:
            us = int((f or "0").ljust(6, "0")) if f else 0
            return datetime.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), us)
        except ValueError:
            return None
    return None


def serial(text):
    if not PLAIN.fullmatch(text):
        return None
    n = decimal.Decimal(text)
    secs = int((n * 86400).to_integral_value(rounding=decimal.ROUND_FLOOR))
    return datetime.datetime(1899, 12, 30) + datetime.timedelta(seconds=secs)


def ts_sentinel(text):
    if "-" in text or "/" in text:
        v = ts_nullable(text)
        return v if v is not None else datetime.datetime(1990, 1, 1)
    if PLAIN.fullmatch(text):
        return serial(text)
    return datetime.datetime(1900, 1, 1)


def get(f, i):
    return f[i] if i < len(f) else ""


def shipment(root):
    rows = numbered(kept(root, r"^I34_.*\.csv$"))
    out, prev = [], None
    for r in rows:
        f = r["line"].split(",")
        sub, shipper, item = get(f, 4), get(f, 5), get(f, 7)
        fixed = item
        if prev is not None and prev["file_path"] == r["file_path"]:
            if prev["sub"] == "00" and prev["shipper"] == shipper and sub == "01" and item == "00000":
                fixed = prev["item"]
        prev = dict(file_path=r["file_path"], sub=sub, shipper=shipper, item=item)
        out.append((
            r["file_path"], r["seq_no"], get(f, 0), get(f, 1), ts_nullable(get(f, 2)), get(f, 3), sub, shipper,
            get(f, 6), fixed, plain(get(f, 8), digits=9), scaled(get(f, 9), True), scaled(get(f, 10), True), get(f, 11),
        ))
    return out


def repair(root):
    out, prev = [], None
    for r in kept(root, r"^I34_"):
        f = r["line"].split(",")
        full = len(f) >= 8
        item = get(f, 7)
        rep = False
        if prev and prev[0] == r["file_path"] and full and prev[1] and f[4] == "01" and f[7] == "00000" and prev[2] == "00" and prev[3] == f[5]:
            item, rep = prev[4], True
        prev = (r["file_path"], full, get(f, 4) if full else None, get(f, 5) if full else None, get(f, 7))
        out.append((r["file_path"], r["line_no"], item, rep))
    return out


WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_ws(s):
    return s.strip(WS)
