"""Plain-SQL statements (DuckDB dialect) of what the queries compute.

They restate each query's rules directly over the tables, registered as views
under their own names, and serve to cross-check the DataFrame plans. Study
constants are the preset's: index code 840539006, excluded codes 840539006
and 840544004, cohorts A pregnancy {47200007, 72892002, 79586000}, B asthma
{195967001, 233678006}, C smoker {449868002}, D none, ten rows per cohort.
"""

from __future__ import annotations

from cohortlab.plans.matching import MATCHED_CONTROL_STUDY_SQL
from cohortlab.plans.membership import COHORT_HISTORY_SQL
from cohortlab.plans.repair import CONDITION_REPAIR_SQL
from cohortlab.plans.trajectories import CONDITION_TRAJECTORIES_SQL
from cohortlab.streaming.records import CONDITION_RECORD_SYNC_SQL, RECORD_RECONCILIATION_SQL

# Per-subject profile, members, sizes and outcome rows of the study.
STUDY_CTES = """
prof_raw AS (
  SELECT patient,
         COALESCE(BOOL_OR(code = 840539006), false) AS indexed,
         MIN(start) FILTER (WHERE code = 840539006) AS index_date,
         COALESCE(BOOL_OR(code NOT IN (840539006, 840544004)), false) AS any_hist,
         COALESCE(BOOL_OR(code IN (47200007, 72892002, 79586000)), false) AS fa,
         COALESCE(BOOL_OR(code IN (195967001, 233678006)), false) AS fb,
         COALESCE(BOOL_OR(code = 449868002), false) AS fc
  FROM conditions WHERE patient IS NOT NULL GROUP BY patient
), profile AS (
  SELECT patient, indexed, index_date, indexed AND any_hist AS has_history,
         indexed AND any_hist AND fa AS pregnancy,
         indexed AND any_hist AND fb AS asthma,
         indexed AND any_hist AND fc AS smoker
  FROM prof_raw
), labelled AS (
  SELECT *,
         CASE WHEN NOT has_history THEN NULL
              WHEN pregnancy::INT + asthma::INT + smoker::INT = 0 THEN 'D'
              WHEN pregnancy::INT + asthma::INT + smoker::INT > 1 THEN NULL
              WHEN pregnancy THEN 'A' WHEN asthma THEN 'B' ELSE 'C' END AS cohort
  FROM profile
), members AS (
  SELECT patient, cohort,
         CASE cohort WHEN 'A' THEN 'pregnancy' WHEN 'B' THEN 'asthma' WHEN 'C' THEN 'smoker' END AS cohort_name,
         index_date
  FROM labelled WHERE cohort IS NOT NULL
), sizes AS (
  SELECT cohort, cohort_name, COUNT(*) AS patients_in_cohort FROM members GROUP BY cohort, cohort_name
), outcomes AS (
  SELECT c.patient, m.cohort, m.cohort_name, c.code AS symptom_code, c.description AS symptom_desc,
         c.start AS condition_start_date, m.index_date AS covid_start_date
  FROM conditions c JOIN members m ON c.patient = m.patient
  WHERE c.code NOT IN (840539006, 840544004) AND c.start >= m.index_date
), counts AS (
  SELECT o.cohort, s.cohort_name, symptom_code, symptom_desc, s.patients_in_cohort,
         COUNT(DISTINCT o.patient) AS patients_with_symptom
  FROM outcomes o JOIN sizes s ON o.cohort = s.cohort
  GROUP BY o.cohort, s.cohort_name, symptom_code, symptom_desc, s.patients_in_cohort
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY cohort ORDER BY patients_with_symptom DESC,
                 symptom_desc ASC NULLS FIRST, symptom_code) AS INT) AS row_num
  FROM counts
)"""

REGISTER_CTES = """
reg AS (
  SELECT id AS patient, birthdate, deathdate,
         CASE WHEN TRIM(gender) = '' THEN NULL ELSE UPPER(TRIM(gender)) END AS gender
  FROM patients
)"""


def _study(tail: str, extra: str = "") -> str:
    ctes = STUDY_CTES + ("," + extra if extra else "")
    return "WITH" + ctes + "\n" + tail.strip() + "\n"


INDEX_EVENTS = """
SELECT patient, MIN(start) AS covid_start_date FROM conditions WHERE code = 840539006 GROUP BY patient
"""

EVENT_HISTORY = """
SELECT patient, code AS symptom_code, description AS symptom_desc, start AS condition_start_date
FROM conditions
WHERE patient IS NOT NULL AND code NOT IN (840539006, 840544004)
  AND patient IN (SELECT patient FROM conditions WHERE code = 840539006 AND patient IS NOT NULL)
"""

STUDY_PROFILE = _study("SELECT patient, indexed, index_date, has_history, pregnancy, asthma, smoker, cohort FROM labelled")

SUBJECT_FLAGS = _study("SELECT patient, pregnancy, asthma, smoker FROM labelled WHERE has_history")

COHORT_LABELS = _study(
    """
SELECT patient, cohort,
       CASE WHEN cohort IS NULL THEN 'exclude' WHEN cohort = 'A' THEN 'pregnancy'
            WHEN cohort = 'B' THEN 'asthma' WHEN cohort = 'C' THEN 'smoker' END AS cohort_name
FROM labelled WHERE has_history
"""
)

ASSIGN_COHORTS = _study("SELECT patient, cohort, cohort_name FROM members")

COHORT_SIZES = _study("SELECT cohort, cohort_name, patients_in_cohort FROM sizes")

OUTCOME_EVENTS = _study(
    "SELECT patient, cohort, cohort_name, symptom_code, symptom_desc, condition_start_date, covid_start_date FROM outcomes"
)

OUTCOME_COUNTS = _study(
    "SELECT cohort, cohort_name, symptom_code, symptom_desc, patients_in_cohort, patients_with_symptom FROM counts"
)

RANK_OUTCOMES = _study(
    """
SELECT cohort, cohort_name, symptom_code, symptom_desc, patients_in_cohort, patients_with_symptom,
       patients_with_symptom::DOUBLE / patients_in_cohort AS percent_patients_with_symptom, row_num
FROM ranked
"""
)

TOP_OUTCOMES = _study(
    """
SELECT cohort, cohort_name, symptom_code, symptom_desc, patients_in_cohort, patients_with_symptom,
       patients_with_symptom::DOUBLE / patients_in_cohort AS percent_patients_with_symptom, row_num AS rank
FROM ranked WHERE row_num <= 10
"""
)

COHORT_REPORT = _study(
    """
SELECT cohort, cohort_name, symptom_code, symptom_desc, patients_in_cohort, patients_with_symptom,
       patients_with_symptom::DOUBLE / patients_in_cohort AS percent_patients_with_symptom
FROM ranked WHERE row_num <= 10 ORDER BY cohort, row_num
"""
)

FIRST_ONSET_PER_CODE = """
SELECT patient, code, MIN(start) AS first_start, COUNT(*) AS rows
FROM conditions WHERE patient IS NOT NULL AND code IS NOT NULL GROUP BY patient, code
"""

COHORT_ATTRITION = _study(
    """
SELECT 'subjects' AS stage, COUNT(*) AS subjects FROM labelled
UNION ALL SELECT 'indexed', COUNT(*) FILTER (WHERE indexed) FROM labelled
UNION ALL SELECT 'with_history', COUNT(*) FILTER (WHERE has_history) FROM labelled
UNION ALL SELECT 'overlap_dropped', COUNT(*) FILTER (WHERE has_history AND cohort IS NULL) FROM labelled
UNION ALL SELECT 'cohort_A', COUNT(*) FILTER (WHERE cohort = 'A') FROM labelled
UNION ALL SELECT 'cohort_B', COUNT(*) FILTER (WHERE cohort = 'B') FROM labelled
UNION ALL SELECT 'cohort_C', COUNT(*) FILTER (WHERE cohort = 'C') FROM labelled
UNION ALL SELECT 'cohort_D', COUNT(*) FILTER (WHERE cohort = 'D') FROM labelled
UNION ALL SELECT 'with_outcome', COUNT(DISTINCT patient) FROM outcomes
"""
)

OVERLAP_SUBJECTS = _study(
    """
SELECT patient, index_date, CASE WHEN has_history THEN 'several_traits' ELSE 'no_history' END AS reason,
       pregnancy, asthma, smoker
FROM labelled WHERE indexed AND cohort IS NULL
"""
)

COHORT_DEMOGRAPHICS = _study(
    """
SELECT m.cohort, m.cohort_name, r.gender, COUNT(*) AS subjects,
       COUNT(*)::DOUBLE / ANY_VALUE(s.patients_in_cohort) AS fraction
FROM members m LEFT JOIN reg r ON m.patient = r.patient JOIN sizes s ON m.cohort = s.cohort
GROUP BY m.cohort, m.cohort_name, r.gender
""",
    REGISTER_CTES,
)

AGE_AT_INDEX_BANDS = _study(
    """
SELECT m.cohort, m.cohort_name,
       CAST(FLOOR((year(m.index_date) - year(r.birthdate)
             - CASE WHEN month(m.index_date) < month(r.birthdate)
                     OR (month(m.index_date) = month(r.birthdate) AND day(m.index_date) < day(r.birthdate))
                    THEN 1 ELSE 0 END) / 10) * 10 AS INT) AS age_band,
       COUNT(*) AS subjects
FROM members m LEFT JOIN reg r ON m.patient = r.patient
GROUP BY ALL
""",
    REGISTER_CTES,
)

COHORT_MORTALITY = _study(
    """
SELECT m.cohort, m.cohort_name, COUNT(*) AS members,
       COUNT(*) FILTER (WHERE r.deathdate >= m.index_date) AS deaths,
       COUNT(*) FILTER (WHERE r.deathdate >= m.index_date AND datediff('day', m.index_date, r.deathdate) <= 30) AS deaths_30d,
       (COUNT(*) FILTER (WHERE r.deathdate >= m.index_date))::DOUBLE / COUNT(*) AS death_fraction
FROM members m LEFT JOIN reg r ON m.patient = r.patient
GROUP BY m.cohort, m.cohort_name
""",
    REGISTER_CTES,
)

_ENCOUNTERS_14 = """
enc AS (
  SELECT e.*, LOWER(TRIM(e.encounterclass)) AS cls, m.cohort, m.index_date
  FROM encounters e JOIN members m ON e.patient = m.patient
  WHERE CAST(e.start AS DATE) BETWEEN m.index_date AND m.index_date + INTERVAL 14 DAY
)"""

_ENCOUNTERS_30 = """
enc AS (
  SELECT e.*, LOWER(TRIM(e.encounterclass)) AS cls, m.cohort, m.index_date
  FROM encounters e JOIN members m ON e.patient = m.patient
  WHERE CAST(e.start AS DATE) BETWEEN m.index_date AND m.index_date + INTERVAL 30 DAY
)"""

COHORT_HOSPITALIZATION = _study(
    """
SELECT s.cohort, s.cohort_name, s.patients_in_cohort AS members,
       COUNT(DISTINCT e.patient) FILTER (WHERE e.cls IN ('inpatient', 'icu')) AS admitted,
       COUNT(DISTINCT e.patient) FILTER (WHERE e.cls = 'icu') AS icu,
       (COUNT(DISTINCT e.patient) FILTER (WHERE e.cls IN ('inpatient', 'icu')))::DOUBLE / s.patients_in_cohort AS admitted_fraction,
       (COUNT(DISTINCT e.patient) FILTER (WHERE e.cls = 'icu'))::DOUBLE / s.patients_in_cohort AS icu_fraction
FROM sizes s LEFT JOIN enc e ON e.cohort = s.cohort
GROUP BY s.cohort, s.cohort_name, s.patients_in_cohort
""",
    _ENCOUNTERS_14,
)

LENGTH_OF_STAY = _study(
    """
SELECT cohort, cls AS encounter_class, COUNT(*) AS stays, COUNT(DISTINCT patient) AS subjects,
       AVG(epoch(stop) - epoch(start)) / 86400 AS mean_days,
       MAX(epoch(stop) - epoch(start)) / 86400 AS max_days,
       SUM(epoch(stop) - epoch(start)) / 86400 AS total_days
FROM enc WHERE cls IN ('inpatient', 'icu') AND stop IS NOT NULL AND stop >= start
GROUP BY cohort, cls
""",
    _ENCOUNTERS_14,
)

COHORT_COSTS = _study(
    """
SELECT s.cohort, s.cohort_name, s.patients_in_cohort AS members,
       COUNT(DISTINCT e.id) AS encounters,
       COALESCE(SUM(e.total_claim_cost), 0) AS total_cost,
       COALESCE(SUM(e.payer_coverage), 0) AS covered,
       COALESCE(SUM(e.total_claim_cost), 0) / s.patients_in_cohort AS cost_per_member
FROM sizes s LEFT JOIN (SELECT DISTINCT ON (cohort, id) * FROM enc) e ON e.cohort = s.cohort
GROUP BY s.cohort, s.cohort_name, s.patients_in_cohort
""",
    _ENCOUNTERS_30,
)

ENCOUNTER_CLASS_MATRIX = _study(
    """
SELECT s.cohort, COUNT(DISTINCT e.patient) AS subjects,
       COUNT(e.id) FILTER (WHERE e.cls = 'ambulatory') AS ambulatory,
       COUNT(e.id) FILTER (WHERE e.cls = 'outpatient') AS outpatient,
       COUNT(e.id) FILTER (WHERE e.cls = 'wellness') AS wellness,
       COUNT(e.id) FILTER (WHERE e.cls = 'emergency') AS emergency,
       COUNT(e.id) FILTER (WHERE e.cls = 'urgentcare') AS urgentcare,
       COUNT(e.id) FILTER (WHERE e.cls = 'inpatient') AS inpatient,
       COUNT(e.id) FILTER (WHERE e.cls = 'icu') AS icu,
       COUNT(e.id) FILTER (WHERE e.cls NOT IN ('ambulatory', 'outpatient', 'wellness', 'emergency',
                                              'urgentcare', 'inpatient', 'icu')) AS other
FROM sizes s LEFT JOIN enc e ON e.cohort = s.cohort
GROUP BY s.cohort
""",
    _ENCOUNTERS_30,
)

COHORT_MEDICATIONS = _study(
    """
SELECT cohort, cohort_name, med_code, med_desc, patients_in_cohort, patients_with_medication, fraction FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cohort ORDER BY patients_with_medication DESC,
                               med_desc ASC NULLS FIRST, med_code) AS rn,
         patients_with_medication::DOUBLE / patients_in_cohort AS fraction
  FROM (
    SELECT m.cohort, s.cohort_name, md.code AS med_code, md.description AS med_desc, s.patients_in_cohort,
           COUNT(DISTINCT md.patient) AS patients_with_medication
    FROM medications md JOIN members m ON md.patient = m.patient JOIN sizes s ON s.cohort = m.cohort
    WHERE md.code IS NOT NULL AND CAST(md.start AS DATE) >= m.index_date
    GROUP BY ALL
  )
) WHERE rn <= 10
"""
)

ACTIVE_CONDITIONS_AT_INDEX = _study(
    """
SELECT cohort, cohort_name, condition_code, condition_desc, patients_in_cohort, patients_with_condition, fraction FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cohort ORDER BY patients_with_condition DESC,
                               condition_desc ASC NULLS FIRST, condition_code) AS rn,
         patients_with_condition::DOUBLE / patients_in_cohort AS fraction
  FROM (
    SELECT m.cohort, s.cohort_name, c.code AS condition_code, c.description AS condition_desc, s.patients_in_cohort,
           COUNT(DISTINCT c.patient) AS patients_with_condition
    FROM conditions c JOIN members m ON c.patient = m.patient JOIN sizes s ON s.cohort = m.cohort
    WHERE c.code NOT IN (840539006, 840544004) AND c.start < m.index_date
      AND (c.stop IS NULL OR c.stop >= m.index_date)
    GROUP BY ALL
  )
) WHERE rn <= 10
"""
)

COHORT_REPORT_NORMALIZED = _study(
    """
SELECT cohort, cohort_name, symptom_code, symptom_desc, patients_in_cohort, patients_with_symptom,
       patients_with_symptom::DOUBLE / patients_in_cohort AS percent_patients_with_symptom FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cohort ORDER BY patients_with_symptom DESC,
                               symptom_desc ASC NULLS FIRST, symptom_code) AS rn
  FROM (
    SELECT o.cohort, s.cohort_name, o.symptom_code, v.description AS symptom_desc, s.patients_in_cohort,
           COUNT(DISTINCT o.patient) AS patients_with_symptom
    FROM outcomes o JOIN sizes s ON s.cohort = o.cohort LEFT JOIN condition_codes v ON v.code = o.symptom_code
    GROUP BY ALL
  )
) WHERE rn <= 10
"""
)

DAYS_TO_OUTCOME = _study(
    """
SELECT cohort, symptom_code, COUNT(*) AS subjects, MIN(days)::INT AS min_days,
       quantile_disc(days, 0.5)::INT AS median_days, MAX(days)::INT AS max_days, AVG(days) AS mean_days
FROM (
  SELECT patient, cohort, symptom_code, datediff('day', ANY_VALUE(covid_start_date), MIN(condition_start_date)) AS days
  FROM outcomes GROUP BY patient, cohort, symptom_code
) GROUP BY cohort, symptom_code
"""
)

FIRST_OUTCOME = _study(
    """
SELECT f.patient, f.cohort, f.first_day, datediff('day', f.index_date, f.first_day)::INT AS days_after,
       COUNT(DISTINCT o.symptom_code) AS codes_that_day, MIN(o.symptom_code) AS first_code
FROM (SELECT patient, cohort, MIN(condition_start_date) AS first_day, ANY_VALUE(covid_start_date) AS index_date
      FROM outcomes GROUP BY patient, cohort) f
JOIN outcomes o ON o.patient = f.patient AND o.condition_start_date = f.first_day
GROUP BY f.patient, f.cohort, f.first_day, f.index_date
"""
)

OUTCOME_TIMELINE = _study(
    """
SELECT s.cohort, d.day_offset::INT AS day_offset,
       COUNT(f.patient) FILTER (WHERE f.first_off = d.day_offset) AS new_subjects,
       COUNT(f.patient) FILTER (WHERE f.first_off <= d.day_offset) AS cumulative_subjects,
       (COUNT(f.patient) FILTER (WHERE f.first_off <= d.day_offset))::DOUBLE / ANY_VALUE(s.patients_in_cohort) AS cumulative_fraction
FROM sizes s CROSS JOIN range(0, 31) d(day_offset)
LEFT JOIN (SELECT patient, cohort, datediff('day', ANY_VALUE(covid_start_date), MIN(condition_start_date)) AS first_off
           FROM outcomes GROUP BY patient, cohort) f ON f.cohort = s.cohort
GROUP BY s.cohort, d.day_offset
"""
)

FLAG_COMBINATIONS = _study(
    """
SELECT pregnancy, asthma, smoker,
       (3 - (GROUPING(pregnancy) + GROUPING(asthma) + GROUPING(smoker)))::INT AS grouped_flags,
       COUNT(*) AS subjects
FROM labelled WHERE has_history
GROUP BY CUBE (pregnancy, asthma, smoker)
"""
)

OUTCOME_TAG_ROLLUP = _study(
    """
SELECT cohort, semantic_tag, (2 - GROUPING(cohort) - GROUPING(semantic_tag))::INT AS level,
       COUNT(*) AS outcome_rows, COUNT(DISTINCT patient) AS subjects
FROM (SELECT o.*, COALESCE(v.semantic_tag, 'unknown') AS semantic_tag
      FROM outcomes o LEFT JOIN condition_codes v ON v.code = o.symptom_code)
GROUP BY ROLLUP (cohort, semantic_tag)
"""
)

OUTCOME_RELATIVE_RISK = _study(
    """
SELECT t.cohort, t.symptom_code, t.subjects, t.subjects::DOUBLE / t.size AS risk,
       CASE WHEN d.size IS NULL THEN NULL ELSE COALESCE(r.subjects, 0)::DOUBLE / d.size END AS reference_risk,
       CASE WHEN COALESCE(r.subjects, 0) = 0 OR d.size IS NULL THEN NULL
            ELSE (t.subjects::DOUBLE / t.size) / (r.subjects::DOUBLE / d.size) END AS risk_ratio
FROM cc t
LEFT JOIN cc r ON r.cohort = 'D' AND r.symptom_code = t.symptom_code
LEFT JOIN (SELECT patients_in_cohort AS size FROM sizes WHERE cohort = 'D') d ON true
WHERE t.cohort <> 'D'
""",
    """
cc AS (
  SELECT o.cohort, o.symptom_code, COUNT(DISTINCT o.patient) AS subjects, ANY_VALUE(s.patients_in_cohort) AS size
  FROM outcomes o JOIN sizes s ON s.cohort = o.cohort GROUP BY o.cohort, o.symptom_code
)""",
)

TEST_CONFIRMATION = _study(
    """
SELECT s.cohort, s.patients_in_cohort AS members,
       COUNT(DISTINCT t.patient) AS tested,
       COUNT(DISTINCT t.patient) FILTER (WHERE UPPER(TRIM(t.value)) = 'DETECTED') AS positive,
       (COUNT(DISTINCT t.patient) FILTER (WHERE UPPER(TRIM(t.value)) = 'DETECTED'))::DOUBLE / s.patients_in_cohort AS positive_fraction
FROM sizes s LEFT JOIN (
  SELECT o.patient, m.cohort, o.value FROM observations o JOIN members m ON o.patient = m.patient
  WHERE o.code = 'LB-0203' AND ABS(datediff('day', m.index_date, CAST(o.date AS DATE))) <= 3
) t ON t.cohort = s.cohort
GROUP BY s.cohort, s.patients_in_cohort
"""
)

WEEKLY_INDEX_INCIDENCE = """
WITH idx AS (
  SELECT patient, MIN(start) AS d FROM conditions
  WHERE code = 840539006 AND patient IS NOT NULL AND start IS NOT NULL GROUP BY patient
), wk AS (SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, COUNT(*) AS n FROM idx GROUP BY 1),
cal AS (SELECT CAST(w AS DATE) AS week_start
        FROM (SELECT MIN(week_start) lo, MAX(week_start) hi FROM wk), generate_series(lo, hi, INTERVAL 7 DAY) g(w))
SELECT c.week_start, COALESCE(n, 0) AS new_subjects,
       SUM(COALESCE(n, 0)) OVER (ORDER BY c.week_start) AS cumulative_subjects
FROM cal c LEFT JOIN wk USING (week_start)
"""

ROLLING_INDEX_AVERAGE = """
WITH idx AS (
  SELECT patient, MIN(start) AS d FROM conditions
  WHERE code = 840539006 AND patient IS NOT NULL AND start IS NOT NULL GROUP BY patient
), dy AS (SELECT d AS day, COUNT(*) AS n FROM idx GROUP BY 1),
cal AS (SELECT CAST(x AS DATE) AS day FROM (SELECT MIN(day) lo, MAX(day) hi FROM dy), generate_series(lo, hi, INTERVAL 1 DAY) g(x))
SELECT c.day, COALESCE(n, 0) AS new_subjects,
       SUM(COALESCE(n, 0)) OVER (ORDER BY c.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM cal c LEFT JOIN dy USING (day)
"""

REINFECTION_EPISODES = """
WITH d AS (
  SELECT DISTINCT patient, start FROM conditions
  WHERE code = 840539006 AND patient IS NOT NULL AND start IS NOT NULL
), g AS (
  SELECT *, CASE WHEN LAG(start) OVER w IS NULL OR datediff('day', LAG(start) OVER w, start) > 90 THEN 1 ELSE 0 END AS opens
  FROM d WINDOW w AS (PARTITION BY patient ORDER BY start)
), n AS (SELECT *, SUM(opens) OVER (PARTITION BY patient ORDER BY start) AS ep FROM g)
SELECT patient, ep::INT AS episode_no, MIN(start) AS episode_start, MAX(start) AS episode_end, COUNT(*) AS diagnosis_days
FROM n GROUP BY patient, ep
"""

HOSPITAL_STAYS = """
WITH e AS (
  SELECT id, patient, start, stop, LOWER(TRIM(encounterclass)) AS cls FROM encounters
  WHERE LOWER(TRIM(encounterclass)) IN ('inpatient', 'icu') AND stop IS NOT NULL AND start IS NOT NULL AND stop >= start
), g AS (
  SELECT *, CASE WHEN MAX(stop) OVER (PARTITION BY patient ORDER BY start, stop, id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR start > MAX(stop) OVER (PARTITION BY patient ORDER BY start, stop, id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 1 ELSE 0 END AS opens
  FROM e
), n AS (SELECT *, SUM(opens) OVER (PARTITION BY patient ORDER BY start, stop, id ROWS UNBOUNDED PRECEDING) AS s FROM g)
SELECT patient, s::INT AS stay_no, MIN(start) AS stay_start, MAX(stop) AS stay_stop, COUNT(id) AS encounters,
       BOOL_OR(cls = 'icu') AS had_icu
FROM n GROUP BY patient, s
"""

MEDICATION_COURSES = """
WITH m AS (
  SELECT patient, code, start, totalcost, CASE WHEN stop IS NULL OR stop < start THEN start ELSE stop END AS e
  FROM medications WHERE patient IS NOT NULL AND code IS NOT NULL AND start IS NOT NULL
), g AS (
  SELECT *, CASE WHEN MAX(e) OVER w IS NULL OR start > MAX(e) OVER w + INTERVAL 7 DAY THEN 1 ELSE 0 END AS opens
  FROM m WINDOW w AS (PARTITION BY patient, code ORDER BY start, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), n AS (SELECT *, SUM(opens) OVER (PARTITION BY patient, code ORDER BY start, e ROWS UNBOUNDED PRECEDING) AS c FROM g)
SELECT patient, code, c::INT AS course_no, MIN(start) AS course_start, MAX(e) AS course_end,
       COUNT(*) AS prescriptions, SUM(totalcost) AS total_cost
FROM n GROUP BY patient, code, c
"""

CONDITION_DEDUP = "SELECT DISTINCT start, stop, patient, encounter, code, description, recorded FROM conditions"

LATE_ARRIVALS = """
SELECT strftime(recorded, '%Y-%m') AS month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE start IS NOT NULL AND datediff('day', start, CAST(recorded AS DATE)) > 30) AS late_rows,
       COUNT(*) FILTER (WHERE start IS NULL) AS undated_rows,
       (COUNT(*) FILTER (WHERE start IS NOT NULL AND datediff('day', start, CAST(recorded AS DATE)) > 30))::DOUBLE / COUNT(*) AS late_fraction,
       MAX(datediff('day', start, CAST(recorded AS DATE)))::INT AS max_delay_days
FROM conditions GROUP BY 1
"""

CODE_FREQUENCY = """
SELECT code, COUNT(*) AS rows, COUNT(DISTINCT patient) AS subjects, COUNT(DISTINCT description) AS descriptions,
       COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM conditions) AS share
FROM conditions GROUP BY code
"""

SUBJECT_SUMMARY = """
SELECT patient, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM conditions c2 WHERE c2.patient = c.patient)) AS distinct_rows,
       COUNT(DISTINCT code) AS codes, MIN(start) AS first_start, MAX(start) AS last_start,
       COUNT(*) FILTER (WHERE code = 840539006) AS index_diagnoses
FROM conditions c WHERE patient IS NOT NULL GROUP BY patient
"""

UNKNOWN_CONDITION_CODES = """
SELECT code, COUNT(*) AS rows, COUNT(DISTINCT patient) AS subjects, MIN(description) AS example_desc,
       MIN(start) AS first_start, MAX(start) AS last_start
FROM conditions WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM condition_codes)
GROUP BY code
"""

DESCRIPTION_VARIANTS = """
WITH t AS (
  SELECT code, description, COUNT(*) AS rows, COUNT(DISTINCT patient) AS subjects
  FROM conditions WHERE code IS NOT NULL GROUP BY code, description
)
SELECT t.code, t.description, t.rows, t.subjects, v.description AS canonical,
       COALESCE(LOWER(regexp_replace(TRIM(t.description), '\\s+', ' ', 'g'))
                = LOWER(regexp_replace(TRIM(v.description), '\\s+', ' ', 'g')), false) AS matches,
       COUNT(*) OVER (PARTITION BY t.code) AS variants
FROM t LEFT JOIN condition_codes v ON v.code = t.code
"""

PATIENT_VALIDATION = """
SELECT id, problems FROM (
  SELECT id, list_filter([
    CASE WHEN gender IS NULL OR UPPER(TRIM(gender)) NOT IN ('F', 'M') THEN 'gender' END,
    CASE WHEN deathdate < birthdate THEN 'death_before_birth' END,
    CASE WHEN birthdate > DATE '2021-04-30' THEN 'birth_after_extract' END,
    CASE WHEN healthcare_expenses < 0 OR healthcare_coverage < 0 OR income < 0 THEN 'negative_amount' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM patients
) WHERE len(problems) > 0
"""

ORPHAN_ENCOUNTER_REFS = """
WITH refs AS (
  SELECT 'conditions' AS source_table, patient, encounter FROM conditions WHERE encounter IS NOT NULL
  UNION ALL SELECT 'observations', patient, encounter FROM observations WHERE encounter IS NOT NULL
  UNION ALL SELECT 'medications', patient, encounter FROM medications WHERE encounter IS NOT NULL
)
SELECT r.source_table, COUNT(*) AS referencing_rows,
       COUNT(*) FILTER (WHERE e.id IS NULL) AS orphan_rows,
       COUNT(DISTINCT r.encounter) FILTER (WHERE e.id IS NULL) AS orphan_encounters,
       COUNT(*) FILTER (WHERE e.id IS NOT NULL AND r.patient IS DISTINCT FROM e.patient) AS other_patient_rows
FROM refs r LEFT JOIN encounters e ON e.id = r.encounter
GROUP BY r.source_table
"""

MEDICATION_REASON_CHECK = """
SELECT m.code AS med_code, m.reasoncode, COUNT(*) AS prescriptions,
       COUNT(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM conditions c WHERE c.patient = m.patient AND c.code = m.reasoncode
           AND c.start IS NOT NULL AND c.start <= CAST(m.start AS DATE))) AS unsupported,
       (COUNT(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM conditions c WHERE c.patient = m.patient AND c.code = m.reasoncode
           AND c.start IS NOT NULL AND c.start <= CAST(m.start AS DATE))))::DOUBLE / COUNT(*) AS unsupported_fraction
FROM medications m WHERE m.reasoncode IS NOT NULL
GROUP BY m.code, m.reasoncode
"""

CONDITION_DATE_ANOMALIES = """
SELECT * FROM (
  SELECT c.patient, c.start, c.stop, c.code, c.description, c.recorded,
         CASE WHEN c.start IS NULL THEN 'missing_start'
              WHEN c.start > CAST(c.recorded AS DATE) THEN 'future_start'
              WHEN c.stop < c.start THEN 'stop_before_start'
              WHEN c.start < p.birthdate THEN 'before_birth' END AS anomaly
  FROM conditions c LEFT JOIN patients p ON p.id = c.patient
) WHERE anomaly IS NOT NULL
"""

APPROX_CODE_SUBJECTS = """
SELECT code, COUNT(*) AS rows, COUNT(DISTINCT patient)::DOUBLE AS approx_subjects
FROM conditions WHERE code IS NOT NULL GROUP BY code
"""

_PARSED_OBSERVATIONS = """
obs_parsed AS (
  SELECT *, CASE WHEN lower(units) = 'degf' THEN (v - 32) * 5 / 9 ELSE v END AS value_num
  FROM (
    SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END AS v
    FROM (SELECT *, regexp_replace(TRIM(value), '^([^,]*),([^,]*)$', '\\1.\\2') AS t FROM observations)
  )
), member_obs AS (
  SELECT o.*, m.cohort FROM obs_parsed o JOIN members m ON o.patient = m.patient
  WHERE CAST(o.date AS DATE) BETWEEN m.index_date AND m.index_date + INTERVAL 30 DAY
)"""

OBSERVATION_VALUES = "WITH" + _PARSED_OBSERVATIONS.split("), member_obs")[0] + """)
SELECT date, patient, encounter, code, value, value_num,
       CASE WHEN lower(units) = 'degf' THEN 'Cel' ELSE units END AS units, value_num IS NOT NULL AS usable
FROM obs_parsed WHERE type = 'numeric'
"""

COHORT_VITALS = _study(
    """
SELECT cohort, code, COUNT(DISTINCT patient) AS subjects, COUNT(*) AS measurements,
       AVG(value_num) AS mean_value, MIN(value_num) AS min_value, MAX(value_num) AS max_value
FROM member_obs WHERE code IN ('VS-0101', 'VS-0102', 'VS-0103', 'VS-0104') AND value_num IS NOT NULL
GROUP BY cohort, code
""",
    _PARSED_OBSERVATIONS,
)

LOWEST_OXYGEN = _study(
    """
SELECT patient, cohort, MIN(value_num) AS lowest_value,
       MIN(date) FILTER (WHERE value_num = low) AS measured_at, COUNT(*) AS readings
FROM (SELECT *, MIN(value_num) OVER (PARTITION BY patient) AS low FROM member_obs
      WHERE code = 'VS-0102' AND value_num IS NOT NULL)
GROUP BY patient, cohort
""",
    _PARSED_OBSERVATIONS,
)

SMOKER_STATUS_AGREEMENT = _study(
    """
SELECT f.smoker, COALESCE(TRIM(l.value), 'none') AS status, COUNT(*) AS subjects
FROM (SELECT patient, smoker FROM labelled WHERE has_history) f
LEFT JOIN (
  SELECT patient, value FROM (
    SELECT patient, value, ROW_NUMBER() OVER (PARTITION BY patient ORDER BY date DESC, value DESC) AS rn
    FROM observations WHERE code = 'SH-0301' AND value IS NOT NULL
  ) WHERE rn = 1
) l ON l.patient = f.patient
GROUP BY ALL
"""
)

_STAYS = HOSPITAL_STAYS.strip()

READMISSIONS = _study(
    """
SELECT s.cohort, s.patients_in_cohort AS members,
       COUNT(DISTINCT e.patient) AS admitted,
       COUNT(DISTINCT e.patient) FILTER (WHERE e.readmit) AS readmitted,
       CASE WHEN COUNT(DISTINCT e.patient) = 0 THEN NULL
            ELSE (COUNT(DISTINCT e.patient) FILTER (WHERE e.readmit))::DOUBLE / COUNT(DISTINCT e.patient) END
         AS readmission_fraction
FROM sizes s LEFT JOIN (
  SELECT st.patient, m.cohort,
         EXISTS (SELECT 1 FROM stays o WHERE o.patient = st.patient AND o.stay_start > st.stay_stop
                 AND epoch(o.stay_start) - epoch(st.stay_stop) <= 30 * 86400) AS readmit
  FROM stays st JOIN members m ON st.patient = m.patient
  WHERE CAST(st.stay_start AS DATE) >= m.index_date
) e ON e.cohort = s.cohort
GROUP BY s.cohort, s.patients_in_cohort
""",
    "stays AS (" + _STAYS + ")",
)

HOSPITAL_CENSUS = """
WITH e AS (
  SELECT patient, LOWER(TRIM(encounterclass)) = 'icu' AS icu, CAST(start AS DATE) AS d0, CAST(stop AS DATE) AS d1
  FROM encounters
  WHERE LOWER(TRIM(encounterclass)) IN ('inpatient', 'icu') AND stop IS NOT NULL AND start IS NOT NULL AND stop >= start
), days AS (
  SELECT CAST(x AS DATE) AS day FROM (SELECT MIN(d0) lo, MAX(d1) hi FROM e), generate_series(lo, hi, INTERVAL 1 DAY) g(x)
)
SELECT day, COUNT(DISTINCT e.patient) AS in_hospital, COUNT(DISTINCT e.patient) FILTER (WHERE e.icu) AS in_icu
FROM days LEFT JOIN e ON days.day BETWEEN e.d0 AND e.d1
GROUP BY day
"""

SURVIVAL_CURVE = _study(
    """
SELECT cohort, day::INT AS day, at_risk, deaths,
       PRODUCT(1 - deaths::DOUBLE / at_risk) OVER (PARTITION BY cohort ORDER BY day ROWS UNBOUNDED PRECEDING) AS survival
FROM (
  SELECT e.cohort, e.day, e.deaths, (SELECT COUNT(*) FROM tt WHERE tt.cohort = e.cohort AND tt.t >= e.day) AS at_risk
  FROM (SELECT cohort, t AS day, COUNT(*) FILTER (WHERE dies) AS deaths FROM tt GROUP BY cohort, t) e
  WHERE e.deaths > 0
)
""",
    REGISTER_CTES
    + """, tt AS (
  SELECT m.cohort,
         CASE WHEN r.deathdate <= DATE '2021-04-30' THEN datediff('day', m.index_date, r.deathdate)
              ELSE datediff('day', m.index_date, DATE '2021-04-30') END AS t,
         COALESCE(r.deathdate <= DATE '2021-04-30', false) AS dies
  FROM members m LEFT JOIN reg r ON r.patient = m.patient
  WHERE m.index_date IS NOT NULL AND (r.deathdate IS NULL OR r.deathdate >= m.index_date)
)""",
)


def _stratified(stratum_sql: str, name: str, extra: str = "") -> str:
    return _study(
        f"""
SELECT {name}, cohort, cohort_name, symptom_code, symptom_desc, patients_in_cohort, patients_with_symptom,
       patients_with_symptom::DOUBLE / patients_in_cohort AS percent_patients_with_symptom
FROM (
  SELECT c.*, z.n AS patients_in_cohort,
         ROW_NUMBER() OVER (PARTITION BY c.{name}, c.cohort ORDER BY c.patients_with_symptom DESC,
                            c.symptom_desc ASC NULLS FIRST, c.symptom_code) AS rn
  FROM (
    SELECT st.{name}, st.cohort, st.cohort_name, o.code AS symptom_code, o.description AS symptom_desc,
           COUNT(DISTINCT o.patient) AS patients_with_symptom
    FROM conditions o JOIN strat st ON o.patient = st.patient
    WHERE o.code NOT IN (840539006, 840544004) AND o.start >= st.index_date
    GROUP BY ALL
  ) c JOIN (SELECT {name}, cohort, COUNT(*) AS n FROM strat GROUP BY ALL) z
    ON c.{name} IS NOT DISTINCT FROM z.{name} AND c.cohort = z.cohort
) WHERE rn <= 10
""",
        (extra + ", " if extra else "") + f"strat AS (SELECT m.*, {stratum_sql} AS {name} FROM members m"
        + (" LEFT JOIN reg r ON r.patient = m.patient" if extra else "")
        + ")",
    )


COHORT_REPORT_BY_QUARTER = _stratified(
    "CASE WHEN m.index_date IS NOT NULL THEN strftime(m.index_date, '%Y') || '-Q' || quarter(m.index_date) END",
    "quarter",
)

COHORT_REPORT_BY_GENDER = _stratified("r.gender", "gender", REGISTER_CTES.strip())

COHORT_REPORT_BY_AGE_BAND = _stratified(
    """CAST(FLOOR((year(m.index_date) - year(r.birthdate)
             - CASE WHEN month(m.index_date) < month(r.birthdate)
                     OR (month(m.index_date) = month(r.birthdate) AND day(m.index_date) < day(r.birthdate))
                    THEN 1 ELSE 0 END) / 10) * 10 AS INT)""",
    "age_band",
    REGISTER_CTES.strip(),
)

# Follow-up from the index date through death or the extract's end date, whichever is first.
_FOLLOW_UP = """
follow AS (
  SELECT m.patient, m.cohort, m.cohort_name, m.index_date,
         CASE WHEN r.deathdate < DATE '2021-04-30' THEN r.deathdate ELSE DATE '2021-04-30' END AS fend
  FROM members m LEFT JOIN reg r ON r.patient = m.patient
  WHERE m.index_date IS NOT NULL
), fdays AS (
  SELECT *, GREATEST(datediff('day', index_date, fend) + 1, 0) AS fdays FROM follow
), firsts AS (
  SELECT patient, cohort, cohort_name, symptom_code, MIN(condition_start_date) AS first_day
  FROM outcomes GROUP BY ALL
)"""

OUTCOME_INCIDENCE_RATE = _study(
    """
SELECT c.cohort, c.cohort_name, c.symptom_code, t.members, t.member_days, c.cases,
       CAST(c.cases AS DOUBLE) * 1000 / NULLIF(t.member_days, 0) AS rate_per_1000_member_days
FROM (
  SELECT o.cohort, o.cohort_name, o.symptom_code, COUNT(*) AS cases
  FROM firsts o JOIN fdays f ON o.patient = f.patient AND o.cohort = f.cohort
  WHERE o.first_day <= f.fend
  GROUP BY ALL
) c JOIN (SELECT cohort, COUNT(*) AS members, SUM(fdays) AS member_days FROM fdays GROUP BY cohort) t
  ON c.cohort = t.cohort
""",
    REGISTER_CTES.strip() + "," + _FOLLOW_UP,
)

OUTCOME_INCIDENCE_BY_AGE_BAND = _study(
    """
SELECT c.age_band, c.cohort, c.cohort_name, c.symptom_code, t.members, t.member_days, c.cases,
       CAST(c.cases AS DOUBLE) * 1000 / NULLIF(t.member_days, 0) AS rate_per_1000_member_days
FROM (
  SELECT f.age_band, o.cohort, o.cohort_name, o.symptom_code, COUNT(*) AS cases
  FROM firsts o JOIN banded f ON o.patient = f.patient AND o.cohort = f.cohort
  WHERE o.first_day <= f.fend
  GROUP BY ALL
) c JOIN (SELECT age_band, cohort, COUNT(*) AS members, SUM(fdays) AS member_days FROM banded GROUP BY ALL) t
  ON c.age_band IS NOT DISTINCT FROM t.age_band AND c.cohort = t.cohort
""",
    REGISTER_CTES.strip()
    + ","
    + _FOLLOW_UP
    + """, banded AS (
  SELECT f.*,
         CAST(FLOOR((year(f.index_date) - year(r.birthdate)
               - CASE WHEN month(f.index_date) < month(r.birthdate)
                       OR (month(f.index_date) = month(r.birthdate) AND day(f.index_date) < day(r.birthdate))
                      THEN 1 ELSE 0 END) / 10) * 10 AS INT) AS age_band
  FROM fdays f LEFT JOIN reg r ON r.patient = f.patient
)""",
)

MEDICATION_AFTER_OUTCOME = _study(
    """
SELECT f.cohort, f.cohort_name, f.symptom_code, COUNT(*) AS members_with_outcome,
       COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM medications d
         WHERE d.patient = f.patient
           AND CAST(d.start AS DATE) BETWEEN f.first_day AND CAST(f.first_day + INTERVAL 7 DAY AS DATE)
       )) AS members_starting_medication,
       (COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM medications d
         WHERE d.patient = f.patient
           AND CAST(d.start AS DATE) BETWEEN f.first_day AND CAST(f.first_day + INTERVAL 7 DAY AS DATE)
       )))::DOUBLE / COUNT(*) AS share
FROM (
  SELECT patient, cohort, cohort_name, symptom_code, MIN(condition_start_date) AS first_day
  FROM outcomes GROUP BY ALL
) f
GROUP BY f.cohort, f.cohort_name, f.symptom_code
""",
)

OUTCOME_PAIRS = _study(
    """
SELECT cohort, code_a, code_b, subjects, subjects::DOUBLE / size AS fraction FROM (
  SELECT p.*, s.patients_in_cohort AS size,
         ROW_NUMBER() OVER (PARTITION BY p.cohort ORDER BY p.subjects DESC, p.code_a, p.code_b) AS rn
  FROM (
    SELECT a.cohort, a.symptom_code AS code_a, b.symptom_code AS code_b, COUNT(*) AS subjects
    FROM mc a JOIN mc b ON a.patient = b.patient AND a.cohort = b.cohort AND a.symptom_code < b.symptom_code
    GROUP BY ALL
  ) p JOIN sizes s ON s.cohort = p.cohort
) WHERE rn <= 20
""",
    "mc AS (SELECT DISTINCT patient, cohort, symptom_code FROM outcomes)",
)

# Statistic columns of the significance tests (their p-values need distribution
# functions, which the tests check separately).
CHI_SQUARE_STATISTIC = _study(
    """
SELECT k.symptom_code, SUM(k.h) AS subjects,
       SUM((k.h - k.eh) * (k.h - k.eh) / k.eh
           + CASE WHEN k.en > 0 THEN ((k.s - k.h) - k.en) * ((k.s - k.h) - k.en) / k.en ELSE 0 END) AS statistic,
       (SELECT COUNT(*) FROM sizes) - 1 AS df
FROM (
  SELECT codes.symptom_code, sz.patients_in_cohort AS s, COALESCE(cc.h, 0) AS h,
         sz.patients_in_cohort::DOUBLE * tot.h / tot.n AS eh,
         sz.patients_in_cohort::DOUBLE * (tot.n - tot.h) / tot.n AS en
  FROM (SELECT DISTINCT symptom_code FROM outcomes) codes
  CROSS JOIN sizes sz
  LEFT JOIN (SELECT cohort, symptom_code, COUNT(DISTINCT patient) AS h FROM outcomes GROUP BY ALL) cc
    ON cc.cohort = sz.cohort AND cc.symptom_code = codes.symptom_code
  JOIN (SELECT o.symptom_code, COUNT(DISTINCT o.patient) AS h, (SELECT SUM(patients_in_cohort) FROM sizes) AS n
        FROM outcomes o GROUP BY o.symptom_code) tot ON tot.symptom_code = codes.symptom_code
) k
GROUP BY k.symptom_code
"""
)

ANOVA_SUMS = _study(
    """
SELECT COUNT(DISTINCT cohort)::INT AS groups, COUNT(*) AS subjects,
       SUM(POWER(gm - mean_all, 2)) AS between_ss, SUM(POWER(y - gm, 2)) AS within_ss
FROM (
  SELECT y, cohort, AVG(y) OVER (PARTITION BY cohort) AS gm, AVG(y) OVER () AS mean_all
  FROM (SELECT m.patient, m.cohort, COUNT(DISTINCT o.symptom_code)::DOUBLE AS y
        FROM members m LEFT JOIN outcomes o ON o.patient = m.patient GROUP BY m.patient, m.cohort)
)
"""
)

OUTCOME_DURATION = _study(
    """
SELECT cohort, code, COUNT(*), COUNT(*) FILTER (ends),
       (SELECT COALESCE(PRODUCT(l), 1) FROM days d WHERE d.cohort = t.cohort AND d.code = t.code AND day <= 28),
       (SELECT COALESCE(PRODUCT(l), 1) FROM days d WHERE d.cohort = t.cohort AND d.code = t.code AND day <= 84)
FROM times t GROUP BY cohort, code
""",
    """
rows AS (
  SELECT m.cohort, m.patient, c.code, c.start, CASE WHEN c.stop <= DATE '2021-04-30' THEN c.stop END AS stop
  FROM conditions c JOIN members m ON c.patient = m.patient
  WHERE c.code NOT IN (840539006, 840544004) AND c.start >= m.index_date AND c.start <= DATE '2021-04-30' AND COALESCE(c.stop >= c.start, true)
), once AS (
  SELECT * FROM rows QUALIFY ROW_NUMBER() OVER (PARTITION BY patient, code ORDER BY start, stop DESC NULLS FIRST) = 1
), times AS (SELECT cohort, code, stop IS NOT NULL AS ends, COALESCE(stop, DATE '2021-04-30') - start AS day FROM once
), days AS (
  SELECT cohort, code, day, 1 - COUNT(*) FILTER (ends) / (SELECT COUNT(*) FROM times u WHERE u.cohort = t.cohort AND u.code = t.code AND u.day >= t.day) AS l
  FROM times t GROUP BY cohort, code, day
)
""",
)

CARE_TRANSITIONS = _study(
    """
SELECT cohort, from_setting, to_setting, COUNT(*) AS moves, COUNT(DISTINCT patient) AS members
FROM (
  SELECT patient, cohort, COALESCE(LAG(setting) OVER route, 'diagnosis') AS from_setting, setting AS to_setting FROM visits
  WINDOW route AS (PARTITION BY patient ORDER BY start, stop NULLS LAST, id)
  UNION ALL
  SELECT m.patient, m.cohort, COALESCE((SELECT LAST(setting ORDER BY start, stop NULLS LAST, id) FROM visits v WHERE v.patient = m.patient), 'diagnosis'),
         CASE WHEN r.deathdate BETWEEN m.index_date AND m.index_date + 30 THEN 'died' ELSE 'end' END
  FROM members m LEFT JOIN reg r ON r.patient = m.patient WHERE m.index_date IS NOT NULL
) GROUP BY ALL
""",
    REGISTER_CTES.strip()
    + """, visits AS (
  SELECT e.id, e.patient, m.cohort, e.start, e.stop, LOWER(TRIM(e.encounterclass)) AS setting
  FROM encounters e JOIN members m ON e.patient = m.patient AND e.start::DATE BETWEEN m.index_date AND m.index_date + 30
)""",
)

ORACLES = {
    "outcome_duration": OUTCOME_DURATION,
    "cohort_history": COHORT_HISTORY_SQL,
    "condition_trajectories": CONDITION_TRAJECTORIES_SQL,
    "matched_control_study": MATCHED_CONTROL_STUDY_SQL,
    "condition_record_sync": CONDITION_RECORD_SYNC_SQL,
    "record_reconciliation": RECORD_RECONCILIATION_SQL,
    "cohort_report": COHORT_REPORT,
    "custom_cohort_report": COHORT_REPORT,
    "index_events": INDEX_EVENTS,
    "event_history": EVENT_HISTORY,
    "study_profile": STUDY_PROFILE,
    "subject_flags": SUBJECT_FLAGS,
    "cohort_labels": COHORT_LABELS,
    "assign_cohorts": ASSIGN_COHORTS,
    "cohort_sizes": COHORT_SIZES,
    "outcome_events": OUTCOME_EVENTS,
    "outcome_counts": OUTCOME_COUNTS,
    "rank_outcomes": RANK_OUTCOMES,
    "top_outcomes": TOP_OUTCOMES,
    "first_onset_per_code": FIRST_ONSET_PER_CODE,
    "cohort_attrition": COHORT_ATTRITION,
    "overlap_subjects": OVERLAP_SUBJECTS,
    "cohort_demographics": COHORT_DEMOGRAPHICS,
    "age_at_index_bands": AGE_AT_INDEX_BANDS,
    "cohort_mortality": COHORT_MORTALITY,
    "cohort_hospitalization": COHORT_HOSPITALIZATION,
    "length_of_stay": LENGTH_OF_STAY,
    "cohort_costs": COHORT_COSTS,
    "encounter_class_matrix": ENCOUNTER_CLASS_MATRIX,
    "cohort_medications": COHORT_MEDICATIONS,
    "active_conditions_at_index": ACTIVE_CONDITIONS_AT_INDEX,
    "cohort_report_normalized": COHORT_REPORT_NORMALIZED,
    "days_to_outcome": DAYS_TO_OUTCOME,
    "first_outcome": FIRST_OUTCOME,
    "outcome_timeline": OUTCOME_TIMELINE,
    "flag_combinations": FLAG_COMBINATIONS,
    "outcome_tag_rollup": OUTCOME_TAG_ROLLUP,
    "outcome_relative_risk": OUTCOME_RELATIVE_RISK,
    "test_confirmation": TEST_CONFIRMATION,
    "weekly_index_incidence": WEEKLY_INDEX_INCIDENCE,
    "rolling_index_average": ROLLING_INDEX_AVERAGE,
    "reinfection_episodes": REINFECTION_EPISODES,
    "hospital_stays": HOSPITAL_STAYS,
    "medication_courses": MEDICATION_COURSES,
    "condition_dedup": CONDITION_DEDUP,
    "late_arrivals": LATE_ARRIVALS,
    "code_frequency": CODE_FREQUENCY,
    "subject_summary": SUBJECT_SUMMARY,
    "unknown_condition_codes": UNKNOWN_CONDITION_CODES,
    "description_variants": DESCRIPTION_VARIANTS,
    "patient_validation": PATIENT_VALIDATION,
    "orphan_encounter_refs": ORPHAN_ENCOUNTER_REFS,
    "medication_reason_check": MEDICATION_REASON_CHECK,
    "condition_date_anomalies": CONDITION_DATE_ANOMALIES,
    "observation_values": OBSERVATION_VALUES,
    "cohort_vitals": COHORT_VITALS,
    "lowest_oxygen": LOWEST_OXYGEN,
    "smoker_status_agreement": SMOKER_STATUS_AGREEMENT,
    "readmissions": READMISSIONS,
    "hospital_census": HOSPITAL_CENSUS,
    "survival_curve": SURVIVAL_CURVE,
    "cohort_report_by_quarter": COHORT_REPORT_BY_QUARTER,
    "cohort_report_by_gender": COHORT_REPORT_BY_GENDER,
    "cohort_report_by_age_band": COHORT_REPORT_BY_AGE_BAND,
    "outcome_incidence_rate": OUTCOME_INCIDENCE_RATE,
    "outcome_incidence_by_age_band": OUTCOME_INCIDENCE_BY_AGE_BAND,
    "medication_after_outcome": MEDICATION_AFTER_OUTCOME,
    "outcome_pairs": OUTCOME_PAIRS,
    "care_transitions": CARE_TRANSITIONS,
    "condition_repair": CONDITION_REPAIR_SQL,
}
