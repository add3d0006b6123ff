"""Analyses of the outcomes of cohort members: stratified reports, timing,
relative risks, significance tests, co-occurring outcomes and roll-ups.

Everything here starts from the study's outcome rows (members' history on or
after their index date) and aggregates before any ranking or window, so the
wide steps are the member join and the keyed aggregates; windows only run over
already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions import dates, stats
from cohortlab.operators import cohorts as C
from cohortlab.operators import outcomes as O
from cohortlab.operators.events import is_history
from cohortlab.plans.clinical import _register, _sizes
from cohortlab.plans.study import CohortStudy, study_of
from cohortlab.session import ensure_checkpoint_dir
from cohortlab.sources import tables
from cohortlab.spec import EXTRACT_END_DATE


# ---------------------------------------------------------------------------
# Stratified and re-keyed reports
# ---------------------------------------------------------------------------


def stratified_report(study: CohortStudy, stratum: Column, name: str) -> DataFrame:
    """The cohort report computed separately within each value of ``stratum``.

    ``stratum`` is an expression over the member rows (and any register
    columns joined to them). Sizes, counts, ranks and the cut at k are all
    per stratum and cohort; a stratum or cohort without outcomes has no rows.
    """
    m = study.members.withColumn(name, stratum)
    sizes = m.groupBy(name, "cohort").agg(F.count(F.lit(1)).alias("patients_in_cohort"))
    outcomes = O.dated_history(study.events, study.spec).join(
        m.where(F.col("index_date").isNotNull()), on="patient"
    ).where(F.col("condition_start_date") >= F.col("index_date"))
    counted = outcomes.groupBy(name, "cohort", "cohort_name", "symptom_code", "symptom_desc").agg(
        F.count_distinct("patient").alias("patients_with_symptom")
    )
    sizes = sizes.select(F.col(name).alias("_stratum"), F.col("cohort").alias("_cohort"), "patients_in_cohort")
    joined = counted.join(
        sizes, on=F.col(name).eqNullSafe(F.col("_stratum")) & (F.col("cohort") == F.col("_cohort"))
    ).drop("_stratum", "_cohort")
    best = O.top_k(joined, [name, "cohort"], "patients_with_symptom", "symptom_desc", "symptom_code", study.spec.top_k)
    return best.select(
        name,
        *O.REPORT_COLUMNS[:-1],
        O.fraction("patients_with_symptom", "patients_in_cohort").alias("percent_patients_with_symptom"),
    )


def cohort_report_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort report computed separately for each calendar quarter of the index date."""
    study = study_of(spark, folder).keep_members()
    return stratified_report(study, dates.quarter_label(F.col("index_date")), "quarter")


def cohort_report_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort report computed separately for each gender of the subject register."""
    study = study_of(spark, folder)
    reg = _register(spark, folder).select("patient", F.col("gender").alias("_gender"))
    study_g = CohortStudy(study.events, study.spec)
    study_g.__dict__["members"] = study.members.join(reg, on="patient", how="left")
    return stratified_report(study_g, F.col("_gender"), "gender")


def cohort_report_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort report computed separately within each ten-year band of age at the index date.

    Shows whether the outcome profile of a cohort shifts with age. The band
    is the whole years from birth to the index date, rounded down to a
    multiple of ten; members missing from the register form a NULL band.
    """
    study = study_of(spark, folder)
    reg = _register(spark, folder).select("patient", F.col("birthdate").alias("_birthdate"))
    study_a = CohortStudy(study.events, study.spec)
    study_a.__dict__["members"] = study.members.join(reg, on="patient", how="left")
    band = dates.ten_year_band(dates.age_years(F.col("_birthdate"), F.col("index_date")))
    return stratified_report(study_a, band, "age_band")


def cohort_report_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The report with outcomes grouped by code alone and labelled from the code vocabulary."""
    study = study_of(spark, folder)
    vocab = tables.read_table(spark, folder, "condition_codes", ["code", "description"]).select(
        F.col("code").alias("symptom_code"), F.col("description").alias("symptom_desc")
    )
    counted = O.outcome_counts(study.outcomes, study.sizes, keys=("symptom_code",))
    labelled = counted.join(vocab, on="symptom_code", how="left")
    best = O.top_k(labelled, ["cohort"], "patients_with_symptom", "symptom_desc", "symptom_code", study.spec.top_k)
    return best.select(
        *O.REPORT_COLUMNS[:-1],
        O.fraction("patients_with_symptom", "patients_in_cohort").alias("percent_patients_with_symptom"),
    )


def active_conditions_at_index(spark: SparkSession, folder: str) -> DataFrame:
    """The ten conditions most often already active on the index date in each cohort."""
    study = study_of(spark, folder)
    spec = study.spec
    conds = tables.read_table(spark, folder, "conditions", ["patient", "start", "stop", "code", "description"])
    hist = conds.where(F.col("patient").isNotNull() & F.col("start").isNotNull() & is_history(conds, spec))
    m = study.members.where(F.col("index_date").isNotNull())
    active = hist.join(m, on="patient").where(
        (F.col("start") < F.col("index_date")) & (F.col("stop").isNull() | (F.col("stop") >= F.col("index_date")))
    )
    counted = (
        active.groupBy("cohort", F.col("code").alias("condition_code"), F.col("description").alias("condition_desc"))
        .agg(F.count_distinct("patient").alias("patients_with_condition"))
        .join(_sizes(study), on="cohort")
    )
    best = O.top_k(counted, ["cohort"], "patients_with_condition", "condition_desc", "condition_code", spec.top_k)
    return best.select(
        "cohort",
        "cohort_name",
        "condition_code",
        "condition_desc",
        "patients_in_cohort",
        "patients_with_condition",
        O.fraction("patients_with_condition", "patients_in_cohort").alias("fraction"),
    )


# ---------------------------------------------------------------------------
# Timing of outcomes
# ---------------------------------------------------------------------------


def _first_onsets(study: CohortStudy) -> DataFrame:
    """Per member and outcome code: first outcome day and days after the index date."""
    return study.outcomes.groupBy("patient", "cohort", "symptom_code").agg(
        F.min("condition_start_date").alias("first_day"), F.first("covid_start_date").alias("index_date")
    ).withColumn("days", F.datediff("first_day", "index_date"))


def days_to_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the index date to the first onset of each outcome code, per cohort."""
    study = study_of(spark, folder)
    return (
        _first_onsets(study)
        .groupBy("cohort", "symptom_code")
        .agg(
            F.count(F.lit(1)).alias("subjects"),
            F.min("days").alias("min_days"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
            F.max("days").alias("max_days"),
            F.avg("days").alias("mean_days"),
        )
    )


def _first_outcome_rows(study: CohortStudy) -> DataFrame:
    return study.outcomes.groupBy("patient", "cohort").agg(
        F.min("condition_start_date").alias("first_day"), F.first("covid_start_date").alias("index_date")
    )


def first_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's first outcome after the index date and how many days later it began."""
    study = study_of(spark, folder)
    firsts = _first_outcome_rows(study)
    that_day = study.outcomes.join(firsts.select("patient", "first_day"), on="patient").where(
        F.col("condition_start_date") == F.col("first_day")
    )
    codes = that_day.groupBy("patient").agg(
        F.count_distinct("symptom_code").alias("codes_that_day"), F.min("symptom_code").alias("first_code")
    )
    return firsts.join(codes, on="patient").select(
        "patient",
        "cohort",
        "first_day",
        F.datediff("first_day", "index_date").alias("days_after"),
        "codes_that_day",
        "first_code",
    )


def outcome_timeline(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """Per cohort, members with their first outcome on each day 0..30 after the index date, cumulatively."""
    study = study_of(spark, folder)
    firsts = _first_outcome_rows(study).select("cohort", F.datediff("first_day", "index_date").alias("day_offset"))
    counted = firsts.where(F.col("day_offset") <= horizon).groupBy("cohort", "day_offset").agg(
        F.count(F.lit(1)).alias("new_subjects")
    )
    grid = _sizes(study).select("cohort", "patients_in_cohort", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_offset"))
    w = Window.partitionBy("cohort").orderBy("day_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(counted, on=["cohort", "day_offset"], how="left").withColumn(
        "new_subjects", F.coalesce("new_subjects", F.lit(0))
    )
    return filled.withColumn("cumulative_subjects", F.sum("new_subjects").over(w)).select(
        "cohort",
        F.col("day_offset").cast("int").alias("day_offset"),
        "new_subjects",
        "cumulative_subjects",
        O.fraction("cumulative_subjects", "patients_in_cohort").alias("cumulative_fraction"),
    )


def _follow_up(spark: SparkSession, folder: str, study: CohortStudy, extract_end: str) -> DataFrame:
    """Per member: the last day of follow-up and the days followed, index day included.

    Follow-up ends at death or on the extract's end date, whichever comes
    first; a member who died before the index date is followed for 0 days.
    The birth date is kept for age strata (NULL for members missing from the
    register).
    """
    reg = _register(spark, folder).select("patient", "birthdate", "deathdate")
    m = study.members.where(F.col("index_date").isNotNull()).join(reg, on="patient", how="left")
    last = F.to_date(F.lit(extract_end))
    end = F.when(F.col("deathdate") < last, F.col("deathdate")).otherwise(last)
    return m.select(
        "patient",
        "cohort",
        "index_date",
        "birthdate",
        end.alias("follow_up_end"),
        F.greatest(F.datediff(end, F.col("index_date")) + F.lit(1), F.lit(0)).cast("long").alias("follow_up_days"),
    )


def incidence_rates(study: CohortStudy, follow: DataFrame, strata: list[str]) -> DataFrame:
    """Cases, member-days and the rate per 1,000 member-days per stratum, cohort and code.

    ``follow`` has one row per member with ``follow_up_end``,
    ``follow_up_days`` and the ``strata`` columns (a NULL stratum is a
    value). A case is a member whose first onset of the code falls within
    their follow-up. The member-day totals have one row per stratum and
    cohort; they are joined by value, NULL matching NULL.
    """
    keys = [*strata, "cohort"]
    days = follow.groupBy(*keys).agg(F.count(F.lit(1)).alias("members"), F.sum("follow_up_days").alias("member_days"))
    onsets = _first_onsets(study).join(follow.select("patient", *keys, "follow_up_end"), on=["patient", "cohort"])
    cases = (
        onsets.where(F.col("first_day") <= F.col("follow_up_end"))
        .groupBy(*keys, "symptom_code")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    d = days.select(*[F.col(k).alias(f"_{k}") for k in keys], "members", "member_days")
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in strata] + [F.col("cohort") == F.col("_cohort")]
    joined = cases.join(d, on=on).drop(*[f"_{k}" for k in keys])
    return joined.join(_sizes(study).select("cohort", "cohort_name"), on="cohort").select(
        *strata,
        "cohort",
        "cohort_name",
        "symptom_code",
        "members",
        "member_days",
        "cases",
        F.try_divide(F.col("cases") * F.lit(1000.0), F.col("member_days").cast("double")).alias(
            "rate_per_1000_member_days"
        ),
    )


def outcome_incidence_rate(spark: SparkSession, folder: str, extract_end: str = EXTRACT_END_DATE) -> DataFrame:
    """New outcome cases per 1,000 member-days of follow-up, per cohort and outcome code.

    Cohorts with different follow-up lengths are comparable on this scale. A
    case is a member whose first onset of the code falls within their
    follow-up (from the index date through death or the extract's end date,
    the same censoring day as the survival curve); the member-days are the
    cohort's total follow-up.
    """
    study = study_of(spark, folder)
    return incidence_rates(study, _follow_up(spark, folder, study, extract_end), [])


def outcome_incidence_by_age_band(spark: SparkSession, folder: str, extract_end: str = EXTRACT_END_DATE) -> DataFrame:
    """The incidence per 1,000 member-days within ten-year bands of age at the index date.

    Separates age from cohort effects: each band and cohort has its own
    member-days and cases. Members missing from the register form a NULL band.
    """
    study = study_of(spark, folder)
    follow = _follow_up(spark, folder, study, extract_end).withColumn(
        "age_band", dates.ten_year_band(dates.age_years(F.col("birthdate"), F.col("index_date")))
    )
    return incidence_rates(study, follow, ["age_band"])


def medication_after_outcome(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per cohort and outcome code: the share of members with the outcome who
    start a medication from its first onset through ``days`` days after it.

    Each first onset is expanded into its ``days + 1`` candidate days and
    equi-joined on (subject, day) with the distinct medication start days of
    each subject. Every onset meets at most ``days + 1`` rows, so no subject's
    outcomes are paired with all of its medications, and the join key spreads
    a subject with a huge record over many tasks.
    """
    study = study_of(spark, folder)
    onsets = _first_onsets(study).select("patient", "cohort", "symptom_code", "first_day")
    med_days = (
        tables.read_table(spark, folder, "medications", ["patient", "start"])
        .where(F.col("patient").isNotNull() & F.col("start").isNotNull())
        .select("patient", dates.day_of(F.col("start")).alias("day"))
        .distinct()
    )
    candidates = onsets.select(
        "patient",
        "cohort",
        "symptom_code",
        F.explode(F.sequence(F.col("first_day"), F.date_add(F.col("first_day"), days))).alias("day"),
    )
    started = (
        candidates.join(med_days, on=["patient", "day"], how="left_semi")
        .groupBy("cohort", "symptom_code")
        .agg(F.count_distinct("patient").alias("members_starting_medication"))
    )
    with_outcome = onsets.groupBy("cohort", "symptom_code").agg(F.count(F.lit(1)).alias("members_with_outcome"))
    counted = with_outcome.join(started, on=["cohort", "symptom_code"], how="left").withColumn(
        "members_starting_medication", F.coalesce("members_starting_medication", F.lit(0))
    )
    return counted.join(_sizes(study).select("cohort", "cohort_name"), on="cohort").select(
        "cohort",
        "cohort_name",
        "symptom_code",
        "members_with_outcome",
        "members_starting_medication",
        O.fraction("members_starting_medication", "members_with_outcome").alias("share"),
    )


# ---------------------------------------------------------------------------
# Comparing cohorts
# ---------------------------------------------------------------------------


def _code_counts(study: CohortStudy) -> DataFrame:
    """Distinct members per cohort and outcome code (any description), with the cohort size."""
    return O.outcome_counts(study.outcomes, study.sizes, keys=("symptom_code",)).withColumnRenamed(
        "patients_with_symptom", "subjects"
    )


def outcome_relative_risk(spark: SparkSession, folder: str) -> DataFrame:
    """For each outcome code, the risk in each trait cohort relative to the residual cohort."""
    study = study_of(spark, folder)
    ref_id = study.spec.residual_id
    counts = _code_counts(study).withColumn("risk", O.fraction("subjects", "patients_in_cohort"))
    ref_size = study.sizes.where(F.col("cohort") == F.lit(ref_id)).select(F.max("patients_in_cohort")).scalar()
    ref = counts.where(F.col("cohort") == F.lit(ref_id)).select("symptom_code", F.col("subjects").alias("ref_subjects"))
    trait = counts.where(F.col("cohort") != F.lit(ref_id))
    joined = trait.join(ref, on="symptom_code", how="left")
    reference_risk = F.when(ref_size.isNotNull(), F.coalesce(F.col("ref_subjects"), F.lit(0)) / ref_size)
    return joined.withColumn("reference_risk", reference_risk).select(
        "cohort",
        "symptom_code",
        "subjects",
        "risk",
        "reference_risk",
        F.when(F.col("reference_risk") > 0, F.col("risk") / F.col("reference_risk")).alias("risk_ratio"),
    )


def outcome_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson chi-square test per outcome code of cohort against having the outcome.

    The 2 x g table of a code needs only the per-cohort counts h_c, the
    cohort sizes s_c, the code's total H and the member total N: the
    statistic is (sum h_c^2/s_c - H^2/N) * (N/H + N/(N-H)), with the second
    term dropped when every member has the code (its expected cells are 0).
    Cohorts without the code contribute through the totals, so no zero
    cells are materialised.
    """
    study = study_of(spark, folder)
    totals = study.sizes.agg(F.sum("patients_in_cohort").alias("n"), F.count(F.lit(1)).alias("g"))
    n = totals.select("n").scalar()
    g = totals.select("g").scalar()
    per_code = _code_counts(study).groupBy("symptom_code").agg(
        F.sum("subjects").alias("subjects"),
        F.sum(F.col("subjects").cast("double") * F.col("subjects") / F.col("patients_in_cohort")).alias("q"),
    )
    h = F.col("subjects").cast("double")
    spread = F.col("q") - h * h / n
    scale = n / h + F.when(h < n, n / (F.lit(1.0) * n - h)).otherwise(F.lit(0.0))
    stat = F.greatest(spread * scale, F.lit(0.0))
    df = (g - F.lit(1)).cast("int")
    out = per_code.select("symptom_code", "subjects", stat.alias("statistic"), df.alias("df"))
    return out.withColumn("p_value", stats.chi2_p_value(F.col("statistic"), F.col("df")))


def outcome_anova(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of the number of distinct outcome codes per member across cohorts."""
    study = study_of(spark, folder).keep_members()
    per_member = study.member_outcome_codes().groupBy("patient").agg(F.count(F.lit(1)).alias("y"))
    y = study.members.join(per_member, on="patient", how="left").select(
        "cohort", F.coalesce("y", F.lit(0)).cast("double").alias("y")
    )
    groups = y.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss")
    )
    total = groups.agg(
        F.count(F.lit(1)).cast("int").alias("groups"),
        F.sum("n").alias("subjects"),
        F.sum("s").alias("s"),
        F.sum("ss").alias("ss"),
        F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between_raw"),
    )
    between = F.col("between_raw") - F.col("s") * F.col("s") / F.col("subjects")
    within = F.col("ss") - F.col("between_raw")
    out = total.select(
        "groups",
        "subjects",
        F.greatest(between, F.lit(0.0)).alias("between_ss"),
        F.greatest(within, F.lit(0.0)).alias("within_ss"),
        (F.col("groups") - 1).cast("int").alias("df_between"),
        (F.col("subjects") - F.col("groups")).cast("long").alias("df_within"),
    )
    f = F.when(
        (F.col("df_between") > 0) & (F.col("df_within") > 0) & (F.col("within_ss") > 0),
        (F.col("between_ss") / F.col("df_between")) / (F.col("within_ss") / F.col("df_within")),
    )
    out = out.withColumn("f_statistic", f)
    return out.withColumn("p_value", stats.f_p_value(F.col("f_statistic"), F.col("df_between"), F.col("df_within")))


# ---------------------------------------------------------------------------
# Co-occurring outcomes
# ---------------------------------------------------------------------------


def outcome_pairs(spark: SparkSession, folder: str, k: int = 20, seed_codes: int = 8) -> DataFrame:
    """The k outcome code pairs shared by most members of each cohort.

    Exact, with pruning instead of enumerating every pair of every member:
    pairs among each cohort's ``seed_codes`` most frequent codes give a lower
    bound T on the k-th best pair count; a pair can only reach T if both of
    its codes have at least T members, so only such codes are paired.

    The distinct (member, cohort, code) rows feed four steps; they are
    checkpointed once to the shared checkpoint folder so the conditions are
    scanned for them once, not once per step.
    """
    study = study_of(spark, folder)
    ensure_checkpoint_dir(spark)
    mc = study.member_outcome_codes().checkpoint(eager=True)
    code_n = mc.groupBy("cohort", "symptom_code").agg(F.count(F.lit(1)).alias("n"))
    seeds = O.top_k(
        code_n.withColumn("_d", F.lit(None).cast("string")), ["cohort"], "n", "_d", "symptom_code", seed_codes
    ).select("cohort", "symptom_code")
    seed_pairs = _pair_counts(mc.join(seeds, on=["cohort", "symptom_code"], how="left_semi"))
    kth = Window.partitionBy("cohort").orderBy(F.desc("subjects"))
    bound = (
        seed_pairs.withColumn("_r", F.row_number().over(kth))
        .groupBy("cohort")
        .agg(F.max(F.when(F.col("_r") == k, F.col("subjects"))).alias("t"))
    )
    bound = bound.select("cohort", F.coalesce("t", F.lit(1)).alias("t"))
    frequent = code_n.join(F.broadcast(bound), on="cohort", how="left").where(
        F.col("n") >= F.coalesce("t", F.lit(1))
    )
    pairs = _pair_counts(mc.join(frequent.select("cohort", "symptom_code"), on=["cohort", "symptom_code"], how="left_semi"))
    w = Window.partitionBy("cohort").orderBy(F.desc("subjects"), "code_a", "code_b")
    best = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.lit(k))
    return best.join(_sizes(study), on="cohort").select(
        "cohort", "code_a", "code_b", "subjects", O.fraction("subjects", "patients_in_cohort").alias("fraction")
    )


def _pair_counts(mc: DataFrame) -> DataFrame:
    a = mc.select("patient", "cohort", F.col("symptom_code").alias("code_a"))
    b = mc.select("patient", "cohort", F.col("symptom_code").alias("code_b"))
    return (
        a.join(b, on=["patient", "cohort"])
        .where(F.col("code_a") < F.col("code_b"))
        .groupBy("cohort", "code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("subjects"))
    )


# ---------------------------------------------------------------------------
# Roll-ups
# ---------------------------------------------------------------------------


def with_grand_total(groups: DataFrame, level: str) -> DataFrame:
    """Subtotals with a grand total, ``level`` 0, even where no rows were grouped."""
    keys = groups.columns[: groups.columns.index(level) + 1]
    counts = [c for c in groups.columns if c not in keys]
    zero = groups.sparkSession.range(1).select(F.lit(0).alias(level), *[F.lit(0).alias(c) for c in counts])
    rows = groups.unionByName(zero, allowMissingColumns=True)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def flag_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects with history by every combination of the trait flags, with all subtotals (cube)."""
    study = study_of(spark, folder)
    flags = study.flags.columns[1:]
    grouped = sum((F.lit(1) - F.grouping(f)) for f in flags)
    counted = study.flags.cube(*flags).agg(grouped.cast("int").alias("grouped_flags"), F.count("*").alias("subjects"))
    return with_grand_total(counted, "grouped_flags")


def outcome_tag_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome rows and members rolled up by cohort and vocabulary semantic tag."""
    study = study_of(spark, folder)
    vocab = tables.read_table(spark, folder, "condition_codes", ["code", "semantic_tag"]).select(
        F.col("code").alias("symptom_code"), "semantic_tag"
    )
    tagged = study.outcomes.join(vocab, on="symptom_code", how="left").withColumn(
        "semantic_tag", F.coalesce("semantic_tag", F.lit("unknown"))
    )
    level = F.lit(2) - F.grouping("cohort") - F.grouping("semantic_tag")
    counted = tagged.rollup("cohort", "semantic_tag").agg(
        level.cast("int").alias("level"), F.count("*").alias("outcome_rows"), F.count_distinct("patient").alias("subjects")
    )
    return with_grand_total(counted, "level")


# ---------------------------------------------------------------------------
# How long outcomes last
# ---------------------------------------------------------------------------


def outcome_duration(spark: SparkSession, folder: str, end_date: str = EXTRACT_END_DATE) -> DataFrame:
    """Share of each cohort's outcomes still unresolved after 28 and 84 days, by the Kaplan-Meier estimate.

    Each member counts once per code, with its earliest onset and the latest end given for it. Outcomes without
    an end by ``end_date`` are censored there. Members are counted by day first, so the window over a cohort's
    code has one row for each day of follow-up.
    """
    study = study_of(spark, folder)
    end = F.to_date(F.lit(end_date))
    events = tables.read_table(spark, folder, "conditions", ["patient", "start", "stop", "code"])
    members = study.members.where("index_date IS NOT NULL").select("patient", "cohort", "index_date")
    started = events.where(is_history(events, study.spec) & (F.col("start") <= end) & (F.col("stop").isNull() | (F.col("stop") >= F.col("start"))))
    lasting = F.when(F.col("stop") <= end, -F.datediff("stop", "start"))  # null, an open end, comes first
    first = (
        started.join(members, "patient")
        .where("start >= index_date")
        .groupBy("patient", "cohort", F.col("code").alias("symptom_code"))
        .agg(F.min(F.struct("start", lasting.alias("minus_days"))).alias("first"))
    )
    days = F.coalesce(-F.col("first.minus_days"), F.datediff(end, "first.start"))
    by_day = first.groupBy("cohort", "symptom_code", days.alias("day")).agg(
        F.count("*").alias("leaving"), F.count("first.minus_days").alias("resolved")
    )
    later = Window.partitionBy("cohort", "symptom_code").orderBy(F.desc("day"))
    left = 1 - F.col("resolved") / F.sum("leaving").over(later)
    return by_day.withColumn("left", left).groupBy("cohort", "symptom_code").agg(
        F.sum("leaving").alias("subjects"),
        F.sum("resolved").alias("resolved"),
        *[F.coalesce(F.product(F.when(F.col("day") <= d, F.col("left"))), F.lit(1.0)).alias(f"lasting_{d}") for d in (28, 84)],
    )
