"""CSV loading checked against a plain character-by-character parser of the same rules."""

from __future__ import annotations

import datetime as dt
import decimal
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from tablewright.plans import loading as L
from tablewright.sources import csv
from tablewright.sources.tables import CSV_LINES

# ---------------------------------------------------------------- brute-force reference


def _scan(text, state_in):
    i = 0
    while i < len(text):
        ch = text[i]
        if state_in:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                i += 2
                continue
            if ch == "\\" and i + 1 < len(text) and text[i + 1] == '"':
                i += 2
                continue
            if ch == '"':
                state_in = False
        elif ch == '"':
            state_in = True
        i += 1
    return state_in


def _records(lines):
    """lines: sorted [(line_no, text)] of one file -> [(line_no, record or None)]."""
    body = [(n, t[:-1] if t.endswith("\r") else t) for n, t in lines]
    last = body[-1][0]
    body = [(n, t) for n, t in body if n > 1 and not (n == last and t == "")]
    out, cur, state = [], None, False
    for n, t in body:
        if not state:
            cur = [n, t]
        else:
            cur[1] += "\n" + t
        state = _scan(t, state)
        if not state:
            out.append((cur[0], cur[1]))
            cur = None
    if cur is not None:
        out.append((cur[0], None))
    return out


def _fields(rec):
    """Split a record; None when malformed."""
    fields, i, n = [], 0, len(rec)
    while True:
        if i < n and rec[i] == '"':
            j, val = i + 1, []
            while True:
                if j >= n:
                    return None
                if rec[j] == '"' and j + 1 < n and rec[j + 1] == '"':
                    val.append('"')
                    j += 2
                elif rec[j] == "\\" and j + 1 < n and rec[j + 1] == '"':
                    val.append('"')
                    j += 2
                elif rec[j] == '"':
                    j += 1
                    break
                else:
                    val.append(rec[j])
                    j += 1
            if j < n and rec[j] != ",":
                return None
            fields.append("".join(val))
            i = j
        else:
            j = i
            while j < n and rec[j] != ",":
                if rec[j] == '"':
                    return None
                j += 1
            raw = rec[i:j]
            fields.append(None if raw == "\\N" else raw)
            i = j
        if i >= n:
            return fields
        i += 1  # skip the comma


def _convert(v, dtype):
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        if not re.fullmatch(r"-?[0-9]+", v):
            raise ValueError
        x = int(v)
        bits = 31 if isinstance(dtype, T.IntegerType) else 63
        if not -(2**bits) <= x < 2**bits:
            raise ValueError
        return x
    if isinstance(dtype, T.DecimalType):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,%d})?" % dtype.scale, v):
            raise ValueError
        x = decimal.Decimal(v)
        if abs(x) >= 10 ** (dtype.precision - dtype.scale):
            raise ValueError
        return x.quantize(decimal.Decimal(1).scaleb(-dtype.scale))
    if isinstance(dtype, T.DateType):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            raise ValueError
        return dt.date.fromisoformat(v)
    return v


def reference_load(rows, dataset, schema):
    files = defaultdict(list)
    for r in rows:
        if r["file"].startswith(dataset + "/"):
            files[r["file"]].append((r["line_no"], r["line"]))
    valid, reasons = {}, {}
    for f, lines in files.items():
        for n, rec in _records(sorted(lines)):
            fields = None if rec is None else _fields(rec)
            if fields is None:
                reasons[(f, n)] = "malformed"
                continue
            if len(fields) != len(schema.fields):
                reasons[(f, n)] = "field_count"
                continue
            typed, reason = [], None
            for v, fld in zip(fields, schema.fields):
                if v is None:
                    if not fld.nullable:
                        reason = "null"
                        break
                    typed.append(None)
                    continue
                try:
                    typed.append(_convert(v, fld.dataType))
                except (ValueError, decimal.InvalidOperation):
                    reason = "type"
                    break
                if isinstance(fld.dataType, T.StringType) and len(v) > 255:
                    reason = "length"
                    break
            if reason:
                reasons[(f, n)] = reason
            else:
                valid[(f, n)] = tuple(typed)
    return valid, reasons


# ---------------------------------------------------------------- comparisons


def _compare(spark, lines_df, root):
    rows = [r.asDict() for r in lines_df.collect()]
    for name, schema in L.DATASETS.items():
        want_valid, want_reasons = reference_load(rows, name, schema)
        result = csv.load_dataset(lines_df, name, schema, str(root / name))
        got_valid = {(r["file"], r["line_no"]): tuple(r[2:]) for r in result.rows.collect()}
        got_reasons = {(r.file, r.line_no): r.reason for r in result.quarantine.collect()}
        assert got_reasons == want_reasons, name
        assert got_valid == want_valid, name
    report = {(r.dataset, r.reason): (r.rejects, r.files) for r in L.reject_report(lines_df, str(root / 'report')).collect()}
    expected = Counter()
    files = defaultdict(set)
    for name, schema in L.DATASETS.items():
        _, reasons = reference_load(rows, name, schema)
        for (f, _), reason in reasons.items():
            expected[(name, reason)] += 1
            files[(name, reason)].add(f)
    assert report == {k: (v, len(files[k])) for k, v in expected.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_loads_match_reference_parser(spark, request, which, tmp_path):
    from tablewright.sources.tables import csv_lines

    data_dir = request.getfixturevalue(which)
    _compare(spark, csv_lines(spark, data_dir), tmp_path)


# Made-up CSV deliveries exercising every format rule and every reject reason.
EDGE_FILES = {
    "salaries/edge_crlf.csv": [
        "work_year,level,type,title,salary,cur,usd,res,remote,loc,size\r",
        '2024,SE,FT,"Data, Engineer",100,USD,100,US,100,US,L\r',
        '2024,SE,FT,"He said ""hi""",100,USD,100,US,0,US,M\r',
        '2024,SE,FT,"back\\"slash",100,USD,100,US,0,US,M\r',
        "2024,SE,FT,\\N,100,USD,100,US,0,US,M\r",
        "2O23,SE,FT,x,100,USD,100,US,0,US,M\r",
        "2024,SE,FT,x,10000000000,USD,100,US,0,US,M\r",
        "2024,SE,FT,x,100,USD,100,US,0,US\r",
        '2024,SE,FT,"x"y,100,USD,100,US,0,US,M\r',
        "2024,SE,FT," + "t" * 256 + ",100,USD,100,US,0,US,M\r",
        "2024,SE,FT,,100,USD,100,US,0,US,M\r",
        "",
    ],
    "salaries/edge_ends.csv": [
        "work_year,level,type,title,salary,cur,usd,res,remote,loc,size",
        '"2024',
        '",SE,FT,x,100,USD,100,US,0,US,M',
        ",SE,FT,x,100,USD,100,US,0,US,M",
        "," * 30_000,
        "2024,SE,FT,x,100,USD,100,US,0,US,M",
    ],
    "apps/edge_first.csv": [
        "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content,Genres,Updated,Cur,Android",
        ",GAME,4.5,10,14M,1000,Free,0,Everyone,Action,2020-01-01,1.0,4.0 and up",
        ",extra,GAME,4.5,10,14M,1000,Free,0,Everyone,Action,2020-01-01,1.0,4.0 and up",
    ],
    "apps/edge.csv": [
        "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content,Genres,Updated,Cur,Android",
        'Quoted "App",GAME,4.5,10,14M,1000,Free,0,Everyone,Action,2020-01-01,1.0,4.0 and up',
        '"Multi',
        'line, app",GAME,4.5,10,14M,1000,Free,0.00,Everyone,Action;Puzzle,2020-01-01,1.0,4.0 and up',
        "A,GAME,NaN,10,14M,1000,Free,0,Everyone,Action,2020-01-01,1.0,4.0",
        "B,GAME,4.5,10,14M,\"10,000+\",Free,0,Everyone,Action,2020-01-01,1.0,4.0",
        "C,GAME,4.5,10,14M,1000,Paid,399.99,Everyone,Action,2020-01-01,1.0,4.0",
        'D,GAME,4.5,10,14M,1000,Free,0,Everyone,Action,"January 7, 2018",1.0,4.0',
        "E,GAME,4.5,10,14M,1000,Free,0,Everyone,Action,2021-02-30,1.0,4.0",
        "F,GAME,4.555,10,14M,1000,Free,0,Everyone,Action,2021-02-03,1.0,4.0",
        "G,GAME,-1,10,14M,1000,Free,0,Everyone,Action,2021-02-03,1.0,4.0",
    ],
    "restaurants/edge.csv": [
        "row,name,online,book,rate,votes,location,rest_type,dish,cuisines,cost,type",
        '1,"Café, The",Yes,No,4.10,5,Area,"Cafe, Bar",NA,,300.00,NA',
        "2,X,Yes,No,0,0,Area,\\N,\\N,\\N,300,\\N",
        "3,X,Yes,No,NEW,0,Area,,,,300,",
        '4,"never closed,Yes,No,0,0,Area,,,,300,',
        "5,X,Yes,No,0,0,Area,,,,300,",
    ],
}


def test_edge_files_match_reference_parser(spark, tmp_path):
    rows = [
        (i, f, n + 1, text)
        for i, (f, n, text) in enumerate(
            (f, n, t) for f, lines in EDGE_FILES.items() for n, t in enumerate(lines)
        )
    ]
    lines_df = spark.createDataFrame(rows, CSV_LINES)
    _compare(spark, lines_df, tmp_path)
    got = {r.reason for r in csv.checked_records(lines_df, "apps", L.DATASETS["apps"]).collect()}
    assert {"type", None} <= got


def test_record_split_across_buckets(spark, tmp_path):
    """Small buckets force the quote state to be carried across bucket borders."""
    lines = ["h"] + ['"a' if i % 3 == 0 else ('b"' if i % 3 == 1 else "c,d") for i in range(50)]
    rows = [(i, "x/f.csv", i + 1, t) for i, t in enumerate(lines)]
    df = csv.clean_lines(spark.createDataFrame(rows, CSV_LINES))
    got, unterminated = csv.records(df, lines_per_bucket=4)
    want = [r for r in _records([(i + 1, t) for i, t in enumerate(lines)]) if r[1] is not None]
    assert sorted((r.line_no, r.record) for r in got.collect()) == sorted(want)
    assert unterminated.count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_header_report_matches_reference(spark, request, which):
    from tablewright.sources.tables import csv_lines

    data_dir = request.getfixturevalue(which)
    files = defaultdict(list)
    for r in csv_lines(spark, data_dir).collect():
        files[r.file].append((r.line_no, r.line[:-1] if r.line.endswith("\r") else r.line))
    want = {}
    for f, lines in files.items():
        lines.sort()
        ds = f.split("/", 1)[0]
        header = _fields(lines[0][1]) if lines[0][0] == 1 else []
        names = L.DATASETS[ds].fieldNames()
        width = max(len(header), len(names))
        mism = sum(1 for i in range(width) if (header[i] if i < len(header) else None) != (names[i] if i < len(names) else None))
        records = sum(1 for n, _ in lines if n > 1) - (1 if len(lines) > 1 and lines[-1][1] == "" else 0)
        want[f] = (ds, len(header), mism, records)
    got = {r.file: (r.dataset, r.header_fields, r.mismatched, r.records) for r in L.csv_header_report(spark, data_dir).collect()}
    assert got == want
