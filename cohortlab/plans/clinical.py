"""Clinical follow-up of cohort members: register data, encounters, medications
and observations around the index date.

Every query starts from the members of the study (one row per subject,
hash-partitioned by subject after the profile aggregate) and joins the other
table on the subject, so each join is a co-partitioned sort-merge join whose
sides grow with the data. Per-cohort results are small: a final aggregate
has at most one row per cohort and is completed from the broadcast cohort
sizes, whose row count is bounded by the study specification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions import dates, text, values
from cohortlab.operators import outcomes as O
from cohortlab.operators.intervals import island_numbers
from cohortlab.plans.study import CohortStudy, study_of
from cohortlab.sources import tables
from cohortlab.spec import EXTRACT_END_DATE

HOSPITAL_CLASSES = ("inpatient", "icu")
ENCOUNTER_CLASSES = ("ambulatory", "outpatient", "wellness", "emergency", "urgentcare", "inpatient", "icu")
VITAL_CODES = ("VS-0101", "VS-0102", "VS-0103", "VS-0104")
OXYGEN_CODE = "VS-0102"
VIRUS_TEST_CODE = "LB-0203"
TOBACCO_CODE = "SH-0301"


def _register(spark: SparkSession, folder: str) -> DataFrame:
    """Subject register keyed like the members: ``patient`` plus register fields."""
    p = tables.read_table(spark, folder, "patients", ["id", "birthdate", "deathdate", "gender"])
    return p.select(
        F.col("id").alias("patient"),
        "birthdate",
        "deathdate",
        text.upper_or_null(F.col("gender")).alias("gender"),
    )


def _sizes(study: CohortStudy) -> DataFrame:
    """Cohort sizes for a broadcast join; at most one row per cohort of the spec."""
    return F.broadcast(study.sizes)


def _per_cohort(study: CohortStudy, counted: DataFrame) -> DataFrame:
    """Every non-empty cohort with its size, completed by per-cohort counts (0 when absent)."""
    return _sizes(study).join(counted, on="cohort", how="left")


def member_encounters(spark: SparkSession, folder: str, study: CohortStudy, days: int) -> DataFrame:
    """Members' encounters whose start day is from the index date through ``days`` after it."""
    enc = tables.read_table(
        spark, folder, "encounters", ["id", "patient", "start", "stop", "encounterclass", "total_claim_cost", "payer_coverage"]
    ).withColumn("encounter_class", text.lower_trim(F.col("encounterclass")))
    m = study.members.where(F.col("index_date").isNotNull())
    return enc.join(m, on="patient", how="inner").where(
        dates.within_days(dates.day_of(F.col("start")), F.col("index_date"), days)
    )


# ---------------------------------------------------------------------------
# Register-based summaries
# ---------------------------------------------------------------------------


def cohort_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Gender mix of each cohort from the subject register; fractions sum to 1 per cohort."""
    study = study_of(spark, folder)
    reg = _register(spark, folder).select("patient", "gender")
    counted = (
        study.members.join(reg, on="patient", how="left")
        .groupBy("cohort", "gender")
        .agg(F.count(F.lit(1)).alias("subjects"))
    )
    return counted.join(_sizes(study), on="cohort").select(
        "cohort", "cohort_name", "gender", "subjects", O.fraction("subjects", "patients_in_cohort").alias("fraction")
    )


def age_at_index_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Members of each cohort by ten-year band of age at the index date."""
    study = study_of(spark, folder)
    reg = _register(spark, folder).select("patient", "birthdate")
    age = dates.age_years(F.col("birthdate"), F.col("index_date"))
    return (
        study.members.join(reg, on="patient", how="left")
        .withColumn("age_band", dates.ten_year_band(age))
        .groupBy("cohort", "cohort_name", "age_band")
        .agg(F.count(F.lit(1)).alias("subjects"))
    )


def cohort_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths on or after the index date per cohort, overall and within 30 days."""
    study = study_of(spark, folder)
    reg = _register(spark, folder).select("patient", "deathdate")
    died = F.col("deathdate").isNotNull() & F.col("index_date").isNotNull() & (F.col("deathdate") >= F.col("index_date"))
    within = died & (F.datediff("deathdate", "index_date") <= 30)
    counted = (
        study.members.join(reg, on="patient", how="left")
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("members"), F.count_if(died).alias("deaths"), F.count_if(within).alias("deaths_30d"))
    )
    return counted.join(_sizes(study), on="cohort").select(
        "cohort", "cohort_name", "members", "deaths", "deaths_30d", O.fraction("deaths", "members").alias("death_fraction")
    )


# ---------------------------------------------------------------------------
# Encounters
# ---------------------------------------------------------------------------


def _admissions(spark: SparkSession, folder: str, study: CohortStudy) -> DataFrame:
    """Per member with a hospital encounter within 14 days of the index date: whether any was icu."""
    enc = member_encounters(spark, folder, study, 14).where(F.col("encounter_class").isin(*HOSPITAL_CLASSES))
    return enc.groupBy("patient", "cohort").agg(F.max(F.col("encounter_class") == F.lit("icu")).alias("had_icu"))


def cohort_hospitalization(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each cohort admitted to hospital, and to intensive care, within 14 days of the index date."""
    study = study_of(spark, folder).keep_members()
    counted = (
        _admissions(spark, folder, study)
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("admitted"), F.count_if("had_icu").alias("icu"))
    )
    return _per_cohort(study, counted).select(
        "cohort",
        "cohort_name",
        F.col("patients_in_cohort").alias("members"),
        F.coalesce("admitted", F.lit(0)).alias("admitted"),
        F.coalesce("icu", F.lit(0)).alias("icu"),
        (F.coalesce("admitted", F.lit(0)) / F.col("patients_in_cohort")).alias("admitted_fraction"),
        (F.coalesce("icu", F.lit(0)) / F.col("patients_in_cohort")).alias("icu_fraction"),
    )


def length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Length of hospital admissions starting within 14 days of the index date, per cohort and class."""
    study = study_of(spark, folder)
    enc = member_encounters(spark, folder, study, 14).where(
        F.col("encounter_class").isin(*HOSPITAL_CLASSES) & F.col("stop").isNotNull() & (F.col("stop") >= F.col("start"))
    )
    days = dates.seconds_between(F.col("stop"), F.col("start")) / F.lit(86400.0)
    return (
        enc.withColumn("days", days)
        .groupBy("cohort", "encounter_class")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.count_distinct("patient").alias("subjects"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
            F.sum("days").alias("total_days"),
        )
    )


def cohort_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter claim costs of each cohort in the 30 days from the index date, total and per member."""
    study = study_of(spark, folder).keep_members()
    counted = (
        member_encounters(spark, folder, study, 30)
        .dropDuplicates(["cohort", "id"])
        .groupBy("cohort")
        .agg(
            F.count("id").alias("encounters"),
            F.sum("total_claim_cost").alias("total_cost"),
            F.sum("payer_coverage").alias("covered"),
        )
    )
    total = F.coalesce("total_cost", F.lit(0.0))
    return _per_cohort(study, counted).select(
        "cohort",
        "cohort_name",
        F.col("patients_in_cohort").alias("members"),
        F.coalesce("encounters", F.lit(0)).alias("encounters"),
        total.alias("total_cost"),
        F.coalesce("covered", F.lit(0.0)).alias("covered"),
        (total / F.col("patients_in_cohort")).alias("cost_per_member"),
    )


def encounter_class_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Members' encounters in the 30 days from the index date, one column per class, per cohort."""
    study = study_of(spark, folder)
    enc = member_encounters(spark, folder, study, 30)
    cls = F.col("encounter_class")
    aggs = [F.count_distinct("patient").alias("subjects")]
    aggs += [F.count_if(cls == F.lit(c)).alias(c) for c in ENCOUNTER_CLASSES]
    aggs.append(F.count_if(cls.isNull() | ~cls.isin(*ENCOUNTER_CLASSES)).alias("other"))
    counted = enc.groupBy("cohort").agg(*aggs)
    names = ["subjects", *ENCOUNTER_CLASSES, "other"]
    return _per_cohort(study, counted).select("cohort", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])


def hospital_stay_rows(spark: SparkSession, folder: str, subjects: DataFrame | None = None) -> DataFrame:
    """Each subject's hospital and intensive-care encounters merged into continuous stays.

    ``subjects`` (a table with ``patient``) leaves out everyone else before the merge.
    """
    enc = (
        tables.read_table(spark, folder, "encounters", ["id", "patient", "start", "stop", "encounterclass"])
        .withColumn("encounter_class", text.lower_trim(F.col("encounterclass")))
        .where(
            F.col("encounter_class").isin(*HOSPITAL_CLASSES)
            & F.col("stop").isNotNull()
            & F.col("start").isNotNull()
            & (F.col("stop") >= F.col("start"))
        )
    )
    if subjects is not None:
        enc = enc.join(subjects, "patient", "left_semi")
    numbered = island_numbers(enc, ["patient"], "start", "stop", 0, [F.col("stop"), F.col("id")], "stay_no")
    return numbered.groupBy("patient", "stay_no").agg(
        F.min("start").alias("stay_start"),
        F.max("stop").alias("stay_stop"),
        F.count("id").alias("encounters"),
        F.max(F.col("encounter_class") == F.lit("icu")).alias("had_icu"),
    )


def hospital_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping or touching hospital and intensive-care encounters merged into stays."""
    return hospital_stay_rows(spark, folder)


def readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort, members readmitted within 30 days of leaving a stay that began on or after the index date."""
    study = study_of(spark, folder).keep_members()
    m = study.members.where(F.col("index_date").isNotNull())
    stays = hospital_stay_rows(spark, folder, m)
    # Stays are numbered in start order, so the next stay is stay_no + 1. An
    # equi-join on (patient, stay_no) spreads one subject's stays over many
    # tasks, where a window over the subject would sort them all in one.
    following = stays.select(
        "patient", (F.col("stay_no") - 1).alias("stay_no"), F.col("stay_start").alias("next_start")
    )
    stays = stays.join(following, on=["patient", "stay_no"], how="left")
    eligible = stays.join(m, on="patient").where(dates.day_of(F.col("stay_start")) >= F.col("index_date"))
    gap = dates.seconds_between(F.col("next_start"), F.col("stay_stop"))
    readmit = F.col("next_start").isNotNull() & (F.col("next_start") > F.col("stay_stop")) & (gap <= F.lit(30 * 86400))
    per_member = eligible.groupBy("patient", "cohort").agg(F.max(readmit).alias("readmitted"))
    counted = per_member.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("admitted"), F.count_if("readmitted").alias("readmitted")
    )
    admitted = F.coalesce("admitted", F.lit(0))
    return _per_cohort(study, counted).select(
        "cohort",
        F.col("patients_in_cohort").alias("members"),
        admitted.alias("admitted"),
        F.coalesce("readmitted", F.lit(0)).alias("readmitted"),
        F.when(admitted > 0, F.coalesce("readmitted", F.lit(0)) / admitted).alias("readmission_fraction"),
    )


def hospital_census(spark: SparkSession, folder: str) -> DataFrame:
    """Daily number of subjects in hospital and in intensive care.

    An encounter covers the calendar days from its start to its stop. The days of each
    subject are merged into runs; a run adds one on its first day and takes it off after its
    last, so long stays make no more rows than short ones. Running totals over the calendar
    give the census.
    """
    enc = (
        tables.read_table(spark, folder, "encounters", ["patient", "start", "stop", "encounterclass"])
        .withColumn("encounter_class", text.lower_trim(F.col("encounterclass")))
        .where(F.col("encounter_class").isin(*HOSPITAL_CLASSES) & (F.col("stop") >= F.col("start")))
        .select("patient", "encounter_class", dates.day_of(F.col("start")).alias("d0"), dates.day_of(F.col("stop")).alias("d1"))
    )
    span = enc.agg(F.min("d0").alias("lo"), F.max("d1").alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    for name, used in (("in_hospital", enc), ("in_icu", enc.where("encounter_class = 'icu'"))):
        days = days.join(_daily_changes(used, name), "day", "left").withColumn(name, F.coalesce(F.sum(name).over(so_far), F.lit(0)))
    return days


def _daily_changes(stays: DataFrame, name: str) -> DataFrame:
    """Per day, how many more subjects are covered by ``stays`` (patient, d0, d1) than the day before."""
    known = stays.select("patient", "d0", "d1").where(F.col("patient").isNotNull())
    runs = island_numbers(known, ["patient"], "d0", "d1", name="run").groupBy("patient", "run").agg(F.min("d0").alias("d0"), F.max("d1").alias("d1"))
    ends = runs.selectExpr("inline(array(struct(d0 AS day, 1 AS change), struct(date_add(d1, 1) AS day, -1 AS change)))")
    return ends.groupBy("day").agg(F.sum("change").alias(name))


# ---------------------------------------------------------------------------
# Medications
# ---------------------------------------------------------------------------


def cohort_medications(spark: SparkSession, folder: str) -> DataFrame:
    """The ten medications started on or after the index date by most members of each cohort."""
    study = study_of(spark, folder)
    meds = tables.read_table(spark, folder, "medications", ["patient", "start", "code", "description"]).where(
        F.col("code").isNotNull()
    )
    m = study.members.where(F.col("index_date").isNotNull())
    used = meds.join(m, on="patient").where(dates.day_of(F.col("start")) >= F.col("index_date"))
    counted = (
        used.groupBy("cohort", F.col("code").alias("med_code"), F.col("description").alias("med_desc"))
        .agg(F.count_distinct("patient").alias("patients_with_medication"))
        .join(_sizes(study), on="cohort")
    )
    best = O.top_k(counted, ["cohort"], "patients_with_medication", "med_desc", "med_code", study.spec.top_k)
    return best.select(
        "cohort",
        "cohort_name",
        "med_code",
        "med_desc",
        "patients_in_cohort",
        "patients_with_medication",
        O.fraction("patients_with_medication", "patients_in_cohort").alias("fraction"),
    )


def medication_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's repeated prescriptions of one drug merged into courses, allowing gaps up to 7 days."""
    meds = tables.read_table(spark, folder, "medications", ["patient", "code", "start", "stop", "totalcost"]).where(
        F.col("patient").isNotNull() & F.col("code").isNotNull() & F.col("start").isNotNull()
    )
    meds = meds.withColumn(
        "end", F.when(F.col("stop").isNull() | (F.col("stop") < F.col("start")), F.col("start")).otherwise(F.col("stop"))
    )
    numbered = island_numbers(meds, ["patient", "code"], "start", "end", 7 * 86400, [F.col("end")], "course_no")
    return numbered.groupBy("patient", "code", "course_no").agg(
        F.min("start").alias("course_start"),
        F.max("end").alias("course_end"),
        F.count(F.lit(1)).alias("prescriptions"),
        F.sum("totalcost").alias("total_cost"),
    )


# ---------------------------------------------------------------------------
# Observations
# ---------------------------------------------------------------------------


def _member_observations(spark: SparkSession, folder: str, study: CohortStudy, codes: tuple[str, ...], days: int) -> DataFrame:
    obs = tables.read_table(spark, folder, "observations", ["patient", "date", "code", "value", "units"]).where(
        F.col("code").isin(*codes)
    )
    m = study.members.where(F.col("index_date").isNotNull())
    return obs.join(m, on="patient").where(dates.within_days(dates.day_of(F.col("date")), F.col("index_date"), days))


def _numeric_value(df: DataFrame) -> DataFrame:
    v = values.parse_number(F.col("value"))
    return df.withColumn("value_num", values.to_celsius(v, F.col("units"))).where(F.col("value_num").isNotNull())


def cohort_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Vital sign summaries per cohort in the 30 days from the index date, parsed from raw text."""
    study = study_of(spark, folder)
    obs = _numeric_value(_member_observations(spark, folder, study, VITAL_CODES, 30))
    return obs.groupBy("cohort", "code").agg(
        F.count_distinct("patient").alias("subjects"),
        F.count(F.lit(1)).alias("measurements"),
        F.avg("value_num").alias("mean_value"),
        F.min("value_num").alias("min_value"),
        F.max("value_num").alias("max_value"),
    )


def lowest_oxygen(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's lowest oxygen saturation in the 30 days from its index date, and when first measured."""
    study = study_of(spark, folder)
    obs = _numeric_value(_member_observations(spark, folder, study, (OXYGEN_CODE,), 30))
    low = F.min(F.struct(F.col("value_num"), F.col("date")))
    return obs.groupBy("patient", "cohort").agg(low.alias("low"), F.count(F.lit(1)).alias("readings")).select(
        "patient",
        "cohort",
        F.col("low.value_num").alias("lowest_value"),
        F.col("low.date").alias("measured_at"),
        "readings",
    )


def test_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort, members with a positive virus test within three days of their index date."""
    study = study_of(spark, folder)
    obs = tables.read_table(spark, folder, "observations", ["patient", "date", "code", "value"]).where(
        F.col("code") == F.lit(VIRUS_TEST_CODE)
    )
    m = study.members.where(F.col("index_date").isNotNull())
    near = obs.join(m, on="patient").where(F.abs(F.datediff(dates.day_of(F.col("date")), F.col("index_date"))) <= 3)
    positive = F.coalesce(F.upper(F.trim(F.col("value"))) == F.lit("DETECTED"), F.lit(False))
    per_member = near.groupBy("patient", "cohort").agg(F.max(positive).alias("positive"))
    counted = per_member.groupBy("cohort").agg(F.count(F.lit(1)).alias("tested"), F.count_if("positive").alias("positive"))
    pos = F.coalesce("positive", F.lit(0))
    return _per_cohort(study, counted).select(
        "cohort",
        F.col("patients_in_cohort").alias("members"),
        F.coalesce("tested", F.lit(0)).alias("tested"),
        pos.alias("positive"),
        (pos / F.col("patients_in_cohort")).alias("positive_fraction"),
    )


def smoker_status_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Smoker flag from conditions against the latest recorded tobacco status, per subject with history."""
    study = study_of(spark, folder)
    obs = tables.read_table(spark, folder, "observations", ["patient", "date", "code", "value"]).where(
        (F.col("code") == F.lit(TOBACCO_CODE)) & F.col("value").isNotNull()
    )
    latest = obs.groupBy("patient").agg(F.max(F.struct("date", "value")).alias("last"))
    flags = study.flags.select("patient", "smoker")
    return (
        flags.join(latest, on="patient", how="left")
        .withColumn("status", F.coalesce(F.trim(F.col("last.value")), F.lit("none")))
        .groupBy("smoker", "status")
        .agg(F.count(F.lit(1)).alias("subjects"))
    )


# ---------------------------------------------------------------------------
# Survival
# ---------------------------------------------------------------------------


def survival_times(spark: SparkSession, folder: str, study: CohortStudy, censor_date: str = EXTRACT_END_DATE) -> DataFrame:
    """Members with register columns, the ``day`` after the index date on which each leaves, and whether it ``dies`` then.

    Members without an index date, and those who died before it, are left out. A death after ``censor_date`` isn't counted.
    """
    end = F.to_date(F.lit(censor_date))
    dies = F.col("deathdate").isNotNull() & (F.col("deathdate") <= end)
    return (
        study.members.where(F.col("index_date").isNotNull())
        .join(_register(spark, folder), on="patient", how="left")
        .where(F.col("deathdate").isNull() | (F.col("deathdate") >= F.col("index_date")))
        .withColumns({"dies": dies, "day": F.datediff(F.when(dies, F.col("deathdate")).otherwise(end), F.col("index_date"))})
    )


def survival_curve(spark: SparkSession, folder: str, censor_date: str = EXTRACT_END_DATE) -> DataFrame:
    """Kaplan-Meier survival after the index date per cohort, censored at the extract date.

    Member times are aggregated to one row per cohort and day before any
    window runs, so the windows see at most the days of follow-up per cohort.
    """
    per_day = (
        survival_times(spark, folder, study_of(spark, folder), censor_date)
        .groupBy("cohort", "day")
        .agg(F.count(F.lit(1)).alias("leaving"), F.count_if("dies").alias("deaths"))
    )
    later = Window.partitionBy("cohort").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("leaving").over(later)).where(F.col("deaths") > 0)
    factor = F.lit(1.0) - F.col("deaths") / F.col("at_risk")
    upto = Window.partitionBy("cohort").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select(
        "cohort",
        F.col("day").cast("int").alias("day"),
        F.col("at_risk").cast("long").alias("at_risk"),
        "deaths",
        F.product(factor).over(upto).alias("survival"),
    )
