"""Report files: one headed tab-separated part file, order kept, reruns replace the folder."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import types as T

from cohortlab.plans import export, study
from cohortlab.sources import files


def _part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_report_file_layout_and_round_trip(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    out = os.path.join(scratch, "report")
    rows = [tuple(r) for r in export.report_tsv_file(spark, folder, out).collect()]
    parts = _part_files(out)
    assert len(parts) == 1 and os.path.exists(os.path.join(out, "_SUCCESS"))
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].split("\t") == [f.name for f in export.REPORT_SCHEMA.fields]
    assert len(lines) == len(rows) + 1
    report = [tuple(r) for r in study.study_of(spark, folder).report.collect()]
    assert [r[:3] for r in rows] == [r[:3] for r in report]
    assert [r[4:] for r in rows] == [r[4:] for r in report]


def test_rewrite_replaces_and_empty_keeps_header(spark, scratch):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("x", T.DoubleType())])
    out = os.path.join(scratch, "t")
    files.write_tsv(spark.createDataFrame([("one", 1.0), ("two", 2.0)], schema), out)
    files.write_tsv(spark.createDataFrame([], schema), out)
    parts = _part_files(out)
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["a\tx"]


def test_quoting_nulls_and_numbers(spark, scratch):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("x", T.DoubleType())])
    rows = [(None, 0.0005), ("", 1.0), ("tab\there", 2.0), ('say "hi"', 3.0), ("  padded  ", 4.0)]
    out = os.path.join(scratch, "q")
    files.write_tsv(spark.createDataFrame(rows, schema).coalesce(1), out)
    with open(_part_files(out)[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()[1:]
    assert lines[0] == "\t5.0E-4"
    assert lines[1] == '""\t1.0'
    assert lines[2] == '"tab\there"\t2.0'
    assert lines[3] == '"say \\"hi\\""\t3.0'
    assert lines[4] == "padded\t4.0"
    back = [tuple(r) for r in files.read_tsv(spark, out, schema).collect()]
    assert back[0] == (None, 0.0005) and back[1] == ("", 1.0) and back[3] == ('say "hi"', 3.0)


def test_gzipped_csv_with_any_case_header(spark, scratch):
    # A made-up extract with an upper-case header and an extra column.
    path = os.path.join(scratch, "conditions.csv.gz")
    text = (
        "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION,EXTRA\n"
        "2020-03-01,,p1,e1,840539006,COVID-19,x\n"
        "2020-03-02,,p1,e1,386661006,Fever (finding),y\n"
    )
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(text)
    df = files.read_csv(spark, path)
    report = study.CohortStudy(df).report.collect()
    assert [(r["cohort"], r["symptom_code"], r["patients_with_symptom"]) for r in report] == [("D", 386661006, 1)]


@pytest.mark.parametrize("name,opened", [("conditions.csv", open), ("conditions.csv.gz", gzip.open)])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_keeps_line_breaks_in_quoted_fields(spark, scratch, name, opened, end):
    # A made-up extract whose descriptions hold line breaks.
    found = ["Fever\n(finding)", 'Cough\r\n"dry"\n\nat night', "Chill"]
    rows = [f'2020-03-0{i},,p{i},e1,{i},"{text.replace(chr(34), chr(34) * 2)}"' for i, text in enumerate(found, 1)]
    path = os.path.join(scratch, name)
    with opened(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write(end.join(["START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION", *rows, ""]))
    df = files.read_csv(spark, path, files.CONDITION_EXTRACT_SCHEMA)
    want = [text.replace(end, "\n") for text in found]
    assert [(r["CODE"], r["DESCRIPTION"]) for r in df.orderBy("CODE").collect()] == list(enumerate(want, 1))
