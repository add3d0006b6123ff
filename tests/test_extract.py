"""Raw extract lines: acceptance, the first failing rule, and per-file counts.

The lines below are made up for the tests, including deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

from cohortlab.sources import extract

LINES = [
    ("f1", 1, "﻿start,stop,patient,encounter,code,description\r"),
    ("f1", 2, "2020-03-01,,p1,e1,840539006,COVID-19"),
    ("f1", 3, '2020-03-02,2020-03-09,p1,,386661006,"Fever, high ""very"" (finding)"\r'),
    ("f1", 4, '2020-03-02,2020-03-09,p1,,386661006,"Fever, high ""very"" (finding)"\r'),
    ("f1", 5, ""),
    ("f1", 6, "\r"),
    ("f1", 7, "2020-03-02;;p1;;1;x"),
    ("f1", 8, "02/03/2020,,p1,e1,1,x"),
    ("f1", 9, "2020-02-30,,p1,e1,1,x"),
    ("f1", 10, "2020-03-02,bad,p1,e1,1,x"),
    ("f1", 11, "2020-03-02,,,e1,1,x"),
    ("f1", 12, "2020-03-02,,p1,e1,C123,x"),
    ("f1", 13, "2020-03-02,,p1,e1,99999999999999999999,x"),
    ("f1", 14, "2020-03-02,,p1,e1,1,x,extra"),
    ("f1", 15, '2020-03-02,,p1,e1,1,"unterminated'),
    ("f1", 16, "2020-03-02,,p1,e1,-1,x"),
    ("f1", 17, "2020-03-02,,p1,e1,12, spaced "),
    ("f2", 1, "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION"),
    ("f2", 2, "2021-01-01,,p2,e2,5,"),
]

EXPECTED_REASONS = {
    7: "field_count",
    8: "bad_date",
    9: "bad_date",
    10: "bad_date",
    11: "missing_patient",
    12: "bad_code",
    13: "bad_code",
    14: "field_count",
    15: "field_count",
    16: "bad_code",
}


def _classified(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    return extract.classify_lines(df)


def test_accepted_rows_are_typed_and_exact(spark):
    rows = {(r["file_name"], r["line_no"]): r for r in extract.accepted_rows(_classified(spark)).collect()}
    assert set(rows) == {("f1", 2), ("f1", 3), ("f1", 4), ("f1", 17), ("f2", 2)}
    r = rows[("f1", 3)]
    assert r["start"] == dt.date(2020, 3, 2) and r["stop"] == dt.date(2020, 3, 9)
    assert r["encounter"] is None and r["code"] == 386661006
    assert r["description"] == 'Fever, high "very" (finding)'
    assert rows[("f1", 17)]["description"] == " spaced "
    assert rows[("f2", 2)]["description"] is None


def test_rejected_lines_have_first_failing_rule(spark):
    rej = {r["line_no"]: (r["reason"], r["line"]) for r in extract.rejected_rows(_classified(spark)).collect()}
    assert {k: v[0] for k, v in rej.items()} == EXPECTED_REASONS
    assert rej[7][1] == LINES[6][2]


def test_every_data_line_is_accepted_rejected_or_blank(spark):
    summary = {r["file_name"]: r for r in extract.file_summary(_classified(spark)).collect()}
    f1 = summary["f1"]
    assert f1["lines"] == 17 and f1["has_bom"] and f1["header"] == "start,stop,patient,encounter,code,description"
    assert (f1["accepted"], f1["rejected"], f1["blank"]) == (4, 10, 2)
    assert f1["accepted"] + f1["rejected"] + f1["blank"] == f1["lines"] - 1
    # line 4 repeats line 3, and blank line 6 repeats blank line 5 once its carriage return is dropped
    assert f1["repeated_lines"] == 2
    assert not summary["f2"]["has_bom"]


def _split_six(text: str) -> list[str] | None:
    """The field rule stated character by character: six fields, each bare
    (no commas or quotes) or quoted with inner quotes doubled; None otherwise."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            fields.append(text[i:j])
        i = j
        if i == n:
            break
        if text[i] != ",":
            return None
        i += 1
    return fields if len(fields) == 6 else None


def test_random_lines_split_like_the_field_rule(spark):
    import random
    import re

    rnd = random.Random(11)
    # Made-up field pieces, many of them malformed on purpose.
    pieces = ["", "p", "a b", '"x"', '"a,b"', '"q""r"', '""', '"', ",", 'x"y', "é", '"a\nb"', " "]
    lines = []
    for n in range(2, 3002):
        patient, encounter, desc = (rnd.choice(pieces) for _ in range(3))
        line = ",".join(["2020-03-01", "", patient, encounter, "42", desc])
        lines.append(("r", n, line + ("\r" if rnd.random() < 0.1 else "")))
    df = spark.createDataFrame([("r", 1, "h"), *lines], "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in extract.classify_lines(df).collect()}
    for _, n, line in lines:
        fields = _split_six(line[:-1] if line.endswith("\r") else line)
        r = got[n]
        # Quote pieces can merge into one quoted field, shifting later fields,
        # so the code field is checked too (the dates are never shifted).
        if fields is None:
            assert (r["kind"], r["reason"]) == ("rejected", "field_count"), line
        elif fields[2] == "":
            assert (r["kind"], r["reason"]) == ("rejected", "missing_patient"), line
        elif re.fullmatch("[0-9]+", fields[4]) is None or int(fields[4]) >= 2**63:
            assert (r["kind"], r["reason"]) == ("rejected", "bad_code"), line
        else:
            assert r["kind"] == "accepted", line
            want = [v if v != "" else None for v in (fields[2], fields[3], fields[5])]
            assert [r["patient"], r["encounter"], r["description"], r["code"]] == [*want, int(fields[4])], line


def test_only_one_trailing_carriage_return_is_dropped(spark):
    line = '2020-03-01,,p1,e1,840539006,"abc"'
    rows = [("f", i + 2, line + "\r" * i) for i in range(3)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    found = {r["line_no"]: (r["kind"], r["reason"]) for r in extract.classify_lines(lines).collect()}
    assert found == {2: ("accepted", None), 3: ("accepted", None), 4: ("rejected", "field_count")}
