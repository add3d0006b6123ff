"""How members move between care settings after their index date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions import dates
from cohortlab.operators.ranking import global_row_number
from cohortlab.plans.clinical import _register, member_encounters
from cohortlab.plans.study import study_of


def moves(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Rows (patient, cohort, from_setting, to_setting): each member's route from 'diagnosis' over its visits to 'died' or 'end'.

    ``members`` has (patient, cohort, died), ``visits`` (patient, cohort, start, stop, id, setting).
    Visits are numbered across all members, and each meets the one before it by number, so a member with very
    many visits is spread over many tasks.
    """
    order = [F.col("patient"), F.col("start"), F.col("stop").asc_nulls_last(), F.col("id")]
    numbered = global_row_number(visits, [], order, "number", max_groups=1, number_type="long").select("patient", "cohort", "setting", "number")
    before = numbered.select((F.col("number") + 1).alias("number"), F.col("patient").alias("who"), F.col("setting").alias("last_setting"))
    between = numbered.join(before, "number", "left").select(
        "patient", "cohort", F.when(F.col("who") == F.col("patient"), F.col("last_setting")).otherwise("diagnosis").alias("from_setting"), F.col("setting").alias("to_setting")
    )
    latest = numbered.groupBy("patient").agg(F.max_by("setting", "number").alias("setting"))
    out = members.join(latest, "patient", "left").select(
        "patient", "cohort", F.coalesce("setting", F.lit("diagnosis")).alias("from_setting"), F.when(F.col("died"), "died").otherwise("end").alias("to_setting")
    )
    return between.union(out)


def care_transitions(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per cohort, how often members moved from one care setting to the next within ``days`` of their index date, and how many did.

    Every setting but the first and last of a route is left as often as it is entered.
    """
    study = study_of(spark, folder).keep_members()
    visits = member_encounters(spark, folder, study, days).select("patient", "cohort", "start", "stop", "id", F.col("encounter_class").alias("setting"))
    died = F.coalesce(dates.within_days(F.col("deathdate"), F.col("index_date"), days), F.lit(False))
    members = study.members.where("index_date IS NOT NULL").join(_register(spark, folder).select("patient", "deathdate"), "patient", "left")
    found = moves(members.select("patient", "cohort", died.alias("died")), visits)
    per_member = found.groupBy("cohort", "from_setting", "to_setting", "patient").agg(F.count("*").alias("n"))
    return per_member.groupBy("cohort", "from_setting", "to_setting").agg(F.sum("n").alias("moves"), F.count("*").alias("members"))
