"""Outcomes of diagnosed subjects against those of comparable subjects who were never diagnosed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import events as E
from cohortlab.operators import outcomes as O
from cohortlab.operators.ranking import global_row_number
from cohortlab.plans.clinical import _register
from cohortlab.plans.study import study_of
from cohortlab.session import output_path
from cohortlab.sources import files


def matched_pairs(subjects: DataFrame, groups: list[str], case: str = "is_case", id_col: str = "patient") -> DataFrame:
    """Rows (case, control), structs of subject rows: within each group the n-th case meets the n-th control by id.

    Null is a value of a group column. Subjects are numbered by a sort that spreads a large group over many tasks,
    and pairs form by a join on group and number, so no group is gathered anywhere.
    """
    numbered = global_row_number(subjects, [*groups, case], [F.col(id_col)], "place", number_type="long")
    row = F.struct(*subjects.columns)
    cases = numbered.where(case).select(*groups, "place", row.alias("case"))
    controls = numbered.where(~F.col(case)).select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("place").alias("_place"), row.alias("control"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups] + [F.col("place") == F.col("_place")]
    return cases.join(controls, same).select("case", "control")


def matched_control_study(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per condition, how many matched pairs have it on or after the case's index date, on either side or one alone.

    Pairs share gender and year of birth. They are written to ``output`` as rows (case_id, control_id, index_date).
    """
    path = output or output_path(spark, "matched_pairs")
    study = study_of(spark, folder)
    diagnosed = study.index.select("patient", F.col("covid_start_date").alias("index_date"), F.lit(True).alias("is_case"))
    subjects = (
        _register(spark, folder)
        .join(diagnosed, "patient", "left")
        .where("is_case IS NULL OR index_date IS NOT NULL")
        .select("patient", "gender", F.year("birthdate").alias("born"), "deathdate", "index_date", F.coalesce("is_case", F.lit(False)).alias("is_case"))
    )
    pairs = matched_pairs(subjects, ["gender", "born"])
    dead = [F.coalesce(F.col(f"{who}.deathdate") < F.col("case.index_date"), F.lit(False)) for who in ("case", "control")]
    alive = pairs.where(~(dead[0] | dead[1]))
    files.write_table(alive.select(F.col("case.patient").alias("case_id"), F.col("control.patient").alias("control_id"), "case.index_date"), path)
    stored = spark.read.parquet(path)

    sides = [F.struct(F.col(f"{who}_id").alias("patient"), F.lit(who == "case").alias("is_case")) for who in ("case", "control")]
    followed = stored.select("case_id", "index_date", F.inline(F.array(*sides)))
    seen = O.dated_history(study.events, study.spec).join(followed, "patient").where("condition_start_date >= index_date")
    by_pair = seen.groupBy("case_id", "symptom_code").agg(F.max("is_case").alias("a"), F.max(~F.col("is_case")).alias("b"))
    counted = by_pair.groupBy("symptom_code").agg(
        F.count_if("a").alias("cases_with"),
        F.count_if("b").alias("controls_with"),
        F.count_if(F.expr("a AND NOT b")).alias("only_case"),
        F.count_if(F.expr("b AND NOT a")).alias("only_control"),
    )
    return counted.select(
        "symptom_code", F.lit(stored.count()).cast("long").alias("pairs"), "cases_with", "controls_with", "only_case", "only_control",
        O.fraction("only_case", "only_control").alias("odds_ratio"),
    )


MATCHED_CONTROL_STUDY_SQL = """
WITH diagnosed AS (SELECT patient, MIN(start) AS index_date FROM conditions WHERE code = 840539006 GROUP BY patient
), subjects AS (
  SELECT p.id, p.deathdate, NULLIF(UPPER(TRIM(p.gender)), '') AS gender, YEAR(p.birthdate) AS born, d.index_date, d.patient IS NOT NULL AS is_case
  FROM patients p LEFT JOIN diagnosed d ON p.id = d.patient WHERE d.patient IS NULL OR d.index_date IS NOT NULL
), numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY gender, born, is_case ORDER BY id) AS place FROM subjects
), pairs AS (
  SELECT a.id AS case_id, b.id AS control_id, a.index_date FROM numbered a
  JOIN numbered b ON a.is_case AND NOT b.is_case AND a.born = b.born AND a.place = b.place AND a.gender IS NOT DISTINCT FROM b.gender
  WHERE COALESCE(a.deathdate >= a.index_date, true) AND COALESCE(b.deathdate >= a.index_date, true)
), outcomes AS (SELECT patient, start, code FROM conditions WHERE code NOT IN (840539006, 840544004)
), found AS (
  SELECT case_id, code, true AS is_case FROM pairs JOIN outcomes ON patient = case_id AND start >= index_date
  UNION SELECT case_id, code, false FROM pairs JOIN outcomes ON patient = control_id AND start >= index_date
), by_pair AS (SELECT case_id, code, BOOL_OR(is_case) AS a, BOOL_OR(NOT is_case) AS b FROM found GROUP BY case_id, code)
SELECT code, (SELECT COUNT(*) FROM pairs), COUNT(*) FILTER (a), COUNT(*) FILTER (b), COUNT(*) FILTER (a AND NOT b), COUNT(*) FILTER (b AND NOT a),
       COUNT(*) FILTER (a AND NOT b) / NULLIF(COUNT(*) FILTER (b AND NOT a), 0)
FROM by_pair GROUP BY code
"""
