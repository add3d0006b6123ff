"""Every query with a plain-SQL statement returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from cohortlab.plans import analysis, clinical, incidence, matching, membership, quality, repair, study, trajectories, transitions
from cohortlab.plans.sql.oracle import ORACLES
from cohortlab.streaming import records
from cohortlab.testing import diff_rows, duckdb_rows

QUERIES = {
    "cohort_report": study.cohort_report,
    "custom_cohort_report": study.custom_cohort_report,
    "index_events": study.index_events,
    "event_history": study.event_history,
    "study_profile": study.study_profile,
    "subject_flags": study.subject_flags,
    "cohort_labels": study.cohort_labels,
    "assign_cohorts": study.assign_cohorts,
    "cohort_sizes": study.cohort_sizes,
    "outcome_events": study.outcome_events,
    "outcome_counts": study.outcome_counts,
    "rank_outcomes": study.rank_outcomes,
    "top_outcomes": study.top_outcomes,
    "first_onset_per_code": study.first_onset_per_code,
    "cohort_attrition": study.cohort_attrition,
    "overlap_subjects": study.overlap_subjects,
    "cohort_demographics": clinical.cohort_demographics,
    "age_at_index_bands": clinical.age_at_index_bands,
    "cohort_mortality": clinical.cohort_mortality,
    "cohort_hospitalization": clinical.cohort_hospitalization,
    "length_of_stay": clinical.length_of_stay,
    "cohort_costs": clinical.cohort_costs,
    "encounter_class_matrix": clinical.encounter_class_matrix,
    "cohort_medications": clinical.cohort_medications,
    "active_conditions_at_index": analysis.active_conditions_at_index,
    "cohort_report_normalized": analysis.cohort_report_normalized,
    "days_to_outcome": analysis.days_to_outcome,
    "first_outcome": analysis.first_outcome,
    "outcome_timeline": analysis.outcome_timeline,
    "flag_combinations": analysis.flag_combinations,
    "outcome_tag_rollup": analysis.outcome_tag_rollup,
    "outcome_relative_risk": analysis.outcome_relative_risk,
    "test_confirmation": clinical.test_confirmation,
    "weekly_index_incidence": incidence.weekly_index_incidence,
    "rolling_index_average": incidence.rolling_index_average,
    "reinfection_episodes": incidence.reinfection_episodes,
    "hospital_stays": clinical.hospital_stays,
    "medication_courses": clinical.medication_courses,
    "condition_dedup": quality.condition_dedup,
    "late_arrivals": quality.late_arrivals,
    "code_frequency": quality.code_frequency,
    "subject_summary": quality.subject_summary,
    "unknown_condition_codes": quality.unknown_condition_codes,
    "description_variants": quality.description_variants,
    "patient_validation": quality.patient_validation,
    "orphan_encounter_refs": quality.orphan_encounter_refs,
    "medication_reason_check": quality.medication_reason_check,
    "condition_date_anomalies": quality.condition_date_anomalies,
    "observation_values": quality.observation_values,
    "cohort_vitals": clinical.cohort_vitals,
    "lowest_oxygen": clinical.lowest_oxygen,
    "smoker_status_agreement": clinical.smoker_status_agreement,
    "readmissions": clinical.readmissions,
    "hospital_census": clinical.hospital_census,
    "survival_curve": clinical.survival_curve,
    "cohort_report_by_quarter": analysis.cohort_report_by_quarter,
    "cohort_report_by_gender": analysis.cohort_report_by_gender,
    "cohort_report_by_age_band": analysis.cohort_report_by_age_band,
    "outcome_incidence_rate": analysis.outcome_incidence_rate,
    "outcome_incidence_by_age_band": analysis.outcome_incidence_by_age_band,
    "medication_after_outcome": analysis.medication_after_outcome,
    "outcome_pairs": analysis.outcome_pairs,
    "outcome_duration": analysis.outcome_duration,
    "cohort_history": membership.cohort_history,
    "care_transitions": transitions.care_transitions,
    "condition_repair": repair.condition_repair,
    "condition_trajectories": trajectories.condition_trajectories,
    "matched_control_study": matching.matched_control_study,
    "condition_record_sync": records.condition_record_sync,
    "record_reconciliation": records.record_reconciliation,
}


def test_every_statement_has_a_query():
    assert set(ORACLES) == set(QUERIES)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_dir, tables, name):
    folder = f"{data_dir}/{tables}"
    got = [tuple(r) for r in QUERIES[name](spark, folder).collect()]
    want = duckdb_rows(folder, ORACLES[name])
    assert not diff_rows(got, want), "\n".join(diff_rows(got, want))


def test_report_rows_are_in_report_order(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = [tuple(r) for r in study.cohort_report(spark, folder).collect()]
    want = duckdb_rows(folder, ORACLES["cohort_report"])
    assert [r[:4] for r in got] == [r[:4] for r in want]
