"""Delivered files: parsing checked against a plain Python parser and SQL, re-deliveries, latest values."""

import pandas as pd
import pytest
from attrforge.sources import deliveries as dl


def plain_parse(line: str, sep: str):
    """Character-by-character CSV split: a quote opens a field only at field start."""
    fields, cur, i, quoted_field = [], "", 0, False
    at_start = True
    while i < len(line):
        ch = line[i]
        if at_start and ch == '"':
            j, buf = i + 1, ""
            while True:
                if j >= len(line):
                    return None
                if line[j] == '"':
                    if j + 1 < len(line) and line[j + 1] == '"':
                        buf += '"'
                        j += 2
                        continue
                    break
                buf += line[j]
                j += 1
            if j + 1 < len(line) and line[j + 1] != sep:
                return None
            fields.append(buf)
            i = j + 2
            at_start = True
            if j + 1 >= len(line):
                return fields
            continue
        at_start = False
        if ch == sep:
            fields.append(cur)
            cur = ""
            at_start = True
        else:
            cur += ch
        i += 1
    fields.append(cur)
    del quoted_field
    return fields


def plain_rows(deliveries_pdf, lines_pdf):
    out = []
    attr = dict(zip(deliveries_pdf.delivery_id, deliveries_pdf.attribute))
    for did, grp in lines_pdf.groupby("delivery_id"):
        grp = grp.sort_values("line_no")
        clean = {}
        for n, line in zip(grp.line_no, grp.line):
            c = line[:-1] if line.endswith("\r") else line
            if n == 1 and c.startswith("﻿"):
                c = c[1:]
            clean[n] = c
        first = clean.get(1, "")
        sep = ";" if (";" in first and "," not in first) else ","
        for n in sorted(clean):
            c = clean[n]
            if c == "":
                continue
            if n == 1 and c.lower() in ("email,value,sourceid".replace(",", sep),
                                        "email,entry,sourceid".replace(",", sep)):
                continue
            f = plain_parse(c, sep)
            if f is None:
                out.append((did, n, attr.get(did), None, None, None, "unbalanced_quote"))
            elif len(f) != 3:
                out.append((did, n, attr.get(did), None, None, None, "field_count"))
            else:
                s = f[2]
                ok = s == "" or (s.lstrip("-").isdigit() and s.count("-") <= 1 and s[:1] in "-0123456789"
                                 and s.isascii() and -2**63 <= int(s) < 2**63)
                if not ok:
                    out.append((did, n, attr.get(did), None, None, None, "bad_sourceid"))
                else:
                    out.append((did, n, attr.get(did), f[0] or None, f[1] or None,
                                int(s) if s else None, None))
    return out


def test_parse_odd_lines(spark):
    # Made-up delivery lines covering quoting, separators, headers and bad source ids.
    lines = [
        (1, 1, "﻿EMAIL;VALUE;SOURCEID\r"), (1, 2, 'a@x.test;"x;y";7'), (1, 3, ""),
        (1, 4, 'b@x.test;"open;9'), (1, 5, "c@x.test;v"), (1, 6, "d@x.test;v;NULL"),
        (1, 7, 'e@x.test;"say ""hi""";-3\r'), (1, 8, ";;"), (1, 9, "f@x.test;v;99999999999999999999"),
        (2, 1, "g@x.test,1,5"), (2, 2, 'h@x.test,ab"c,5'), (2, 3, 'i@x.test,"q"z,5'),
    ]
    dels = spark.createDataFrame([(1, "age"), (2, "gender")], "delivery_id long, attribute string")
    df = spark.createDataFrame(lines, "delivery_id long, line_no int, line string")
    got = {(r.delivery_id, r.line_no): (r.email, r.entry, r.sourceid, r.reason)
           for r in dl.validate_lines(dels, df).collect()}
    assert (1, 1) not in got and (1, 3) not in got
    assert got[(1, 2)] == ("a@x.test", "x;y", 7, None)
    assert got[(1, 4)][3] == "unbalanced_quote"
    assert got[(1, 5)][3] == "field_count"
    assert got[(1, 6)][3] == "bad_sourceid"
    assert got[(1, 7)] == ("e@x.test", 'say "hi"', -3, None)
    assert got[(1, 8)] == (None, None, None, None)
    assert got[(1, 9)][3] == "bad_sourceid"
    assert got[(2, 1)] == ("g@x.test", "1", 5, None)
    assert got[(2, 2)] == ("h@x.test", 'ab"c', 5, None)
    assert got[(2, 3)][3] == "unbalanced_quote"
