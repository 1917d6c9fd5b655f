"""A plain-Python reading of the drop-line rules, used as the brute-force
check of the Spark parser."""

import datetime
import re

HEADER = "occurred_at,category,descript,day_of_week,district,resolution,address,x,y,report_id"


def split_fields(text):
    fields, cur, in_quote = [], [], False
    for ch in text:
        if ch == '"':
            in_quote = not in_quote
            cur.append(ch)
        elif ch == "," and not in_quote:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if in_quote:
        return None
    fields.append("".join(cur))
    return fields


def unquote(f):
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def parse(line):
    """Return ('skip', None), ('bad', reason) or ('good', values)."""
    text = line[1:] if line.startswith("﻿") else line
    text = text[:-1] if text.endswith("\r") else text
    if text.strip(" ") == "" or text == HEADER:
        return "skip", None
    parts = split_fields(text)
    if parts is None or len(parts) != 10:
        return "bad", "fields"
    vals = [unquote(p) for p in parts]
    vals = [None if v == "" else v for v in vals]
    ts = vals[0]
    if ts is not None:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts):
            return "bad", "timestamp"
        try:
            ts = datetime.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "bad", "timestamp"
    out = [ts] + vals[1:7]
    for v in vals[7:9]:
        if v is None:
            out.append(None)
        elif re.fullmatch(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)", v):
            out.append(float(v))
        else:
            return "bad", "number"
    rid = vals[9]
    if rid is None or not re.fullmatch(r"[+-]?\d+", rid) or not -2**63 <= int(rid) < 2**63:
        return "bad", "number"
    out.append(int(rid))
    return "good", out
