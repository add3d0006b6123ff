"""Parsing of raw delivered extract lines into typed condition rows.

Delivered condition files arrive as text lines ``(file_name, line_no, line)``.
Line 1 of each file is its header. Every other non-blank line is either
accepted as a typed row or rejected with the first rule it breaks:

1. ``field_count``: the line must split into exactly six comma-separated
   fields, where a field is either unquoted (no commas or quotes) or wrapped in
   double quotes with any inner quote doubled;
2. ``bad_date``: START is a valid ``yyyy-MM-dd`` date and STOP is empty or one;
3. ``missing_patient``: PATIENT is non-empty;
4. ``bad_code``: CODE is ASCII digits only and fits a bigint.

Validity is one anchored regular expression per line, and the fields of a
valid line come from a single further pass matching field after field; both
run in the JVM, so parsing is a narrow, fully parallel projection with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = ["START", "STOP", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"]
BOM = "\ufeff"

# One CSV field: a double-quoted run with doubled inner quotes, or unquoted text
# without commas or quotes. Possessive quantifiers keep matching linear.
_FIELD = r'("(?:[^"]|"")*+"|[^,"]*+)'
_SIX_FIELDS = "^" + ",".join([_FIELD] * len(FIELDS)) + r"\z"
# A field and the separator after it; on a line that passes _SIX_FIELDS the
# first six matches are its six fields.
_FIELD_THEN_SEP = _FIELD + r"(?:,|\z)"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DIGITS = r"^[0-9]+\z"

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("start", T.DateType()),
        T.StructField("stop", T.DateType()),
        T.StructField("patient", T.StringType()),
        T.StructField("encounter", T.StringType()),
        T.StructField("code", T.LongType()),
        T.StructField("description", T.StringType()),
    ]
)


def _unquote(field: Column) -> Column:
    """Field text without its enclosing quotes, inner doubled quotes made single."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), r'"\z', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _empty_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every extract line with its kind and, for data lines, parsed fields.

    Columns: ``file_name, line_no, line`` (as stored), ``text`` (one trailing
    carriage return removed), ``kind`` ('header', 'blank', 'accepted' or
    'rejected'), ``reason`` (first failing rule of a rejected line) and the
    typed fields ``start, stop, patient, encounter, code, description``.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    df = lines.select("file_name", "line_no", "line", text.alias("text"))
    split_ok = F.col("text").rlike(_SIX_FIELDS)
    parts = F.regexp_extract_all(F.col("text"), F.lit(_FIELD_THEN_SEP), 1)
    df = df.select("*", split_ok.alias("_split")).withColumn("_parts", F.when(F.col("_split"), parts))
    vals = {name: _unquote(F.col("_parts")[i]) for i, name in enumerate(FIELDS)}
    df = df.select("*", *[v.alias(f"_{k}") for k, v in vals.items()]).drop("_parts")
    start = _iso_date(F.col("_START"))
    stop = F.when(F.col("_STOP") == F.lit(""), F.lit(None).cast("date")).otherwise(_iso_date(F.col("_STOP")))
    stop_ok = (F.col("_STOP") == F.lit("")) | _iso_date(F.col("_STOP")).isNotNull()
    code = F.when(F.col("_CODE").rlike(_DIGITS), F.col("_CODE").try_cast("bigint"))
    reason = (
        F.when(~F.col("_split"), F.lit("field_count"))
        .when(start.isNull() | ~stop_ok, F.lit("bad_date"))
        .when(F.col("_PATIENT") == F.lit(""), F.lit("missing_patient"))
        .when(code.isNull(), F.lit("bad_code"))
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("text") == F.lit(""), F.lit("blank"))
        .when(reason.isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    return df.select(
        "file_name",
        "line_no",
        "line",
        "text",
        kind.alias("kind"),
        F.when(kind == F.lit("rejected"), reason).alias("reason"),
        start.alias("start"),
        stop.alias("stop"),
        _empty_to_null(F.col("_PATIENT")).alias("patient"),
        _empty_to_null(F.col("_ENCOUNTER")).alias("encounter"),
        code.alias("code"),
        _empty_to_null(F.col("_DESCRIPTION")).alias("description"),
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed condition rows of the accepted lines, keyed by file and line number."""
    return classified.where(F.col("kind") == F.lit("accepted")).select(*[f.name for f in PARSED_SCHEMA.fields])


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines as stored, with the first failing rule."""
    return classified.where(F.col("kind") == F.lit("rejected")).select("file_name", "line_no", "line", "reason")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: line counts by kind, the header text and form, and lines repeating the one before.

    The previous line is found with an equi-join on (file, line number + 1)
    rather than a window over the file, so one huge file is still spread
    over many tasks.
    """
    prev = classified.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("text").alias("_prev_text")
    )
    with_prev = classified.join(prev, on=["file_name", "line_no"], how="left")
    is_data = F.col("line_no") != 1
    repeated = is_data & F.coalesce(F.col("text") == F.col("_prev_text"), F.lit(False))
    first = F.col("line_no") == 1
    header_text = F.regexp_replace(F.col("text"), "^" + BOM, "")
    return with_prev.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(first, header_text)).alias("header"),
        F.coalesce(F.max(F.when(first, F.col("line").startswith(BOM))), F.lit(False)).alias("has_bom"),
        F.count_if(F.col("kind") == F.lit("accepted")).alias("accepted"),
        F.count_if(F.col("kind") == F.lit("rejected")).alias("rejected"),
        F.count_if(F.col("kind") == F.lit("blank")).alias("blank"),
        F.count_if(repeated).alias("repeated_lines"),
    )
