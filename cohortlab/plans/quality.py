"""Data-quality checks of the delivered tables: repeats, late rows, code usage,
description variants, register rules, dangling references and date anomalies.

Checks are keyed aggregates and equi-joins; nothing is collected to the
driver. Jobs that clean a table write the kept rows and a quarantine of the
rejected rows under the given output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions import dates, text, values
from cohortlab.session import output_path
from cohortlab.sources import files, tables
from cohortlab.spec import CONFIRMED_COVID, EXTRACT_END_DATE

CONDITION_COLUMNS = ["start", "stop", "patient", "encounter", "code", "description", "recorded"]


def deduplicate_conditions(conditions: DataFrame) -> DataFrame:
    """One row per distinct condition row over all seven columns (NULLs compare equal)."""
    return conditions.select(*CONDITION_COLUMNS).dropDuplicates(CONDITION_COLUMNS)


def condition_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Remove exact repeated condition rows; writes the deduplicated table and returns it."""
    path = output or output_path(spark, "conditions_dedup")
    files.write_table(deduplicate_conditions(tables.conditions(spark, folder)), path)
    return spark.read.parquet(path)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of recording, condition rows that arrived more than 30 days after onset."""
    c = tables.read_table(spark, folder, "conditions", ["start", "recorded"])
    delay = dates.days_between(F.col("recorded"), F.col("start"))
    late = F.col("start").isNotNull() & (delay > 30)
    return (
        c.groupBy(dates.month_label(F.col("recorded")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.count_if(F.col("start").isNull()).alias("undated_rows"),
            F.max(delay).alias("max_delay_days"),
        )
        .select(
            "month",
            "rows",
            "late_rows",
            "undated_rows",
            (F.col("late_rows") / F.col("rows")).alias("late_fraction"),
            F.col("max_delay_days").cast("int").alias("max_delay_days"),
        )
    )


def code_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each condition code occurs, with its subjects and description variants."""
    c = tables.read_table(spark, folder, "conditions", ["code", "patient", "description"])
    total = c.select(F.count(F.lit(1))).scalar()
    return c.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("patient").alias("subjects"),
        F.count_distinct("description").alias("descriptions"),
    ).withColumn("share", F.col("rows") / total)


def subject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject, the size and span of its condition record.

    Repeated rows are first folded to one row with a multiplicity, keyed by
    all columns, so the per-subject step counts distinct rows without a
    distinct aggregate over wide structs.
    """
    c = tables.read_table(spark, folder, "conditions", CONDITION_COLUMNS).where(F.col("patient").isNotNull())
    folded = c.groupBy(*CONDITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return folded.groupBy("patient").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("code").alias("codes"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.coalesce(F.sum(F.when(F.col("code") == F.lit(CONFIRMED_COVID), F.col("n"))), F.lit(0)).alias("index_diagnoses"),
    )


def unknown_condition_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Condition codes used in records but missing from the code vocabulary."""
    c = tables.read_table(spark, folder, "conditions", ["code", "patient", "description", "start"]).where(
        F.col("code").isNotNull()
    )
    vocab = tables.read_table(spark, folder, "condition_codes", ["code"])
    return (
        c.join(vocab, on="code", how="left_anti")
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("patient").alias("subjects"),
            F.min("description").alias("example_desc"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
        )
    )


def description_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct description of each code, with counts and agreement with the vocabulary label."""
    c = tables.read_table(spark, folder, "conditions", ["code", "description", "patient"]).where(F.col("code").isNotNull())
    vocab = tables.read_table(spark, folder, "condition_codes", ["code", "description"]).select(
        "code", F.col("description").alias("canonical")
    )
    per_text = c.groupBy("code", "description").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("patient").alias("subjects")
    )
    per_code = per_text.groupBy("code").agg(F.count(F.lit(1)).alias("variants"))
    return (
        per_text.join(per_code, on="code")
        .join(vocab, on="code", how="left")
        .select(
            "code",
            "description",
            "rows",
            "subjects",
            "canonical",
            text.same_label(F.col("description"), F.col("canonical")).alias("matches"),
            "variants",
        )
    )


def register_problems(patients: DataFrame, extract_end: str = EXTRACT_END_DATE) -> DataFrame:
    """The register with ``problems``: names of the broken rules, in rule order."""
    g = F.upper(F.trim(F.col("gender")))
    rules = [
        ("gender", g.isNull() | ~g.isin("F", "M")),
        ("death_before_birth", F.col("deathdate") < F.col("birthdate")),
        ("birth_after_extract", F.col("birthdate") > F.to_date(F.lit(extract_end))),
        (
            "negative_amount",
            (F.col("healthcare_expenses") < 0) | (F.col("healthcare_coverage") < 0) | (F.col("income") < 0),
        ),
    ]
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return patients.withColumn("problems", F.filter(flagged, lambda x: x.isNotNull()))


def patient_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Check the subject register; writes valid rows and a quarantine, returns the broken rows."""
    checked = register_problems(tables.patients(spark, folder))
    base = output or output_path(spark, "patient_validation")
    files.write_table(checked.where(F.size("problems") == 0).drop("problems"), f"{base}/clean")
    files.write_table(checked.where(F.size("problems") > 0), f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select("id", "problems")


def observation_values(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, unit-harmonised numeric observation values parsed from the raw text."""
    o = tables.read_table(spark, folder, "observations", ["date", "patient", "encounter", "code", "value", "units", "type"])
    o = o.where(F.col("type") == F.lit("numeric"))
    v = values.parse_number(F.col("value"))
    return o.select(
        "date",
        "patient",
        "encounter",
        "code",
        "value",
        values.to_celsius(v, F.col("units")).alias("value_num"),
        values.harmonised_units(F.col("units")).alias("units"),
        v.isNotNull().alias("usable"),
    )


def orphan_encounter_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Condition, observation and medication rows whose encounter matches no encounter."""
    enc = tables.read_table(spark, folder, "encounters", ["id", "patient"]).select(
        F.col("id").alias("encounter"), F.col("patient").alias("enc_patient"), F.lit(True).alias("_known")
    )
    parts = []
    for name in ("conditions", "observations", "medications"):
        refs = tables.read_table(spark, folder, name, ["patient", "encounter"]).where(F.col("encounter").isNotNull())
        j = refs.join(enc, on="encounter", how="left")
        orphan = F.col("_known").isNull()
        other = ~orphan & ~F.col("patient").eqNullSafe(F.col("enc_patient"))
        parts.append(
            j.agg(
                F.count(F.lit(1)).alias("referencing_rows"),
                F.count_if(orphan).alias("orphan_rows"),
                F.count_distinct(F.when(orphan, F.col("encounter"))).alias("orphan_encounters"),
                F.count_if(other).alias("other_patient_rows"),
            ).select(F.lit(name).alias("source_table"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def medication_reason_check(spark: SparkSession, folder: str) -> DataFrame:
    """Medications whose stated reason is not a condition recorded for the subject by the start day.

    Conditions are first reduced to each subject's earliest dated onset per
    code, so the check is one equi-join on (subject, code) and a date test.
    """
    meds = tables.read_table(spark, folder, "medications", ["patient", "code", "start", "reasoncode"]).where(
        F.col("reasoncode").isNotNull()
    )
    first = (
        tables.read_table(spark, folder, "conditions", ["patient", "code", "start"])
        .where(F.col("patient").isNotNull() & F.col("code").isNotNull() & F.col("start").isNotNull())
        .groupBy("patient", F.col("code").alias("reasoncode"))
        .agg(F.min("start").alias("first_onset"))
    )
    j = meds.join(first, on=["patient", "reasoncode"], how="left")
    supported = F.coalesce(F.col("first_onset") <= dates.day_of(F.col("start")), F.lit(False))
    return (
        j.groupBy(F.col("code").alias("med_code"), "reasoncode")
        .agg(F.count(F.lit(1)).alias("prescriptions"), F.count_if(~supported).alias("unsupported"))
        .withColumn("unsupported_fraction", F.col("unsupported") / F.col("prescriptions"))
    )


def condition_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Condition rows with impossible or suspicious dates, each with its first anomaly."""
    c = tables.read_table(spark, folder, "conditions", ["patient", "start", "stop", "code", "description", "recorded"])
    reg = tables.read_table(spark, folder, "patients", ["id", "birthdate"]).select(
        F.col("id").alias("patient"), "birthdate"
    )
    j = c.join(reg, on="patient", how="left")
    anomaly = (
        F.when(F.col("start").isNull(), F.lit("missing_start"))
        .when(F.col("start") > dates.day_of(F.col("recorded")), F.lit("future_start"))
        .when(F.col("stop") < F.col("start"), F.lit("stop_before_start"))
        .when(F.col("start") < F.col("birthdate"), F.lit("before_birth"))
    )
    return (
        j.withColumn("anomaly", anomaly)
        .where(F.col("anomaly").isNotNull())
        .select("patient", "start", "stop", "code", "description", "recorded", "anomaly")
    )
