"""The twelve analytical reports over stays, bills and treatments.

Conventions shared by every report: exact repeated stay and treatment rows
count once (``Tables.stays`` / ``Tables.treats``); joins are inner unless said;
enum labels match ignoring case and trailing spaces; rounded figures are exact
(see ``functions.expressions.round_ratio``); "today" is the ``as_of`` argument.
Small fixed dimensions (hospitals, departments, insurers) are broadcast behind a
row-count check; growing tables (patients, doctors) are left to the planner and
adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import AS_OF
from wardline.functions import sqltext
from wardline.functions.expressions import (
    ARROW, age_years, cents, is_any_enum, is_enum, los_days, money_mean, month_key, pct,
    round_ratio,
)
from wardline.functions.sqltext import STAYS, TREATS
from wardline.operators.sequence import global_ranks, global_row_numbers, lag_within_key, ntile
from wardline.operators.storage import materialize
from wardline.sources.tables import Tables


def billed_stays(t: Tables) -> DataFrame:
    """Stays joined to their bill (stays without a bill drop out)."""
    return t.stays.join(t.billing.drop("bill_id"), "admission_id")


def admission_summary(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Every stay with patient age, hospital, doctor, department, LOS and next clinical action."""
    h = t.dim("hospitals").select("hospital_id", "hospital_name", "state")
    dept = t.dim("departments").select("department_id", F.col("dept_name").alias("department"))
    doc = t.doctors.select("doctor_id", F.col("full_name").alias("doctor_name"), "specialization")
    pat = t.patients.select("patient_id", F.col("full_name").alias("patient_name"), "dob", "blood_type")
    action = (F.when(is_enum("test_results", "Normal"), "Cleared for Discharge")
              .when(is_enum("test_results", "Abnormal"), "Needs Immediate Attention")
              .when(is_enum("test_results", "Inconclusive"), "Further Tests Required")
              .otherwise("Awaiting Results"))
    df = (t.stays.join(h, "hospital_id").join(dept, "department_id").join(doc, "doctor_id")
          .join(pat, "patient_id"))
    return df.orderBy(F.col("admission_date").desc()).select(
        "patient_id", "patient_name", age_years("dob", as_of).alias("current_age"), "blood_type",
        "hospital_name", "state", "doctor_name", "specialization", "department", "admission_date",
        "discharge_date", los_days(as_of=as_of).cast("int").alias("los_days"), "admission_type",
        "medical_condition", "test_results", F.col("status").alias("admission_status"),
        action.alias("clinical_action"))


def billing_breakdown(t: Tables) -> DataFrame:
    """Each bill with insurer (left-joined), outstanding balance and coverage share."""
    ins = t.dim("insurance_providers").select(
        "provider_id", F.col("provider_name").alias("insurer"), "coverage_type")
    df = (t.billing.join(t.stays.select("admission_id", "patient_id", "hospital_id", "medical_condition"),
                         "admission_id")
          .join(t.dim("hospitals").select("hospital_id", "hospital_name"), "hospital_id")
          .join(t.patients.select("patient_id", F.col("full_name").alias("patient_name")), "patient_id")
          .join(ins, "provider_id", "left"))
    balance = (F.col("total_amount") - F.col("insurance_covered") - F.col("patient_paid"))
    return df.orderBy(F.col("total_amount").desc()).select(
        "patient_name", "medical_condition", "hospital_name", "insurer", "coverage_type",
        "total_amount", "insurance_covered", "patient_paid",
        balance.cast("decimal(14,2)").alias("outstanding_balance"),
        round_ratio(cents("insurance_covered") * 100, cents("total_amount"), 1)
        .cast("decimal(12,1)").alias("insurance_coverage_pct"),
        "payment_status",
        F.coalesce(F.date_format("payment_date", "yyyy-MM-dd"), F.lit("Not Yet Paid")).alias("payment_date"))


def hospital_scorecard(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Volume, patients, stay length, revenue, insurance and acuity per hospital (> 2 billed stays)."""
    per_hospital = billed_stays(t).groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.sum(los_days(as_of=as_of)).alias("_los"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("insurance_covered").alias("total_insured"),
        F.sum("patient_paid").alias("total_patient_paid"),
        F.count_if(is_enum("status", "Critical")).alias("critical_cases"),
        F.count_if(is_enum("test_results", "Abnormal")).alias("abnormal_results"),
    ).filter(F.col("total_admissions") > 2)
    h = t.dim("hospitals").select("hospital_id", "hospital_name", F.col("type").alias("hospital_type"), "state")
    return per_hospital.join(h, "hospital_id").orderBy(F.col("total_revenue").desc()).select(
        "hospital_name", "hospital_type", "state", "total_admissions", "unique_patients",
        round_ratio(F.col("_los"), F.col("total_admissions"), 1).cast("decimal(12,1)").alias("avg_los_days"),
        F.col("total_revenue").cast("decimal(22,2)"),
        money_mean(F.col("total_revenue"), F.col("total_admissions")).cast("decimal(16,2)")
        .alias("avg_bill_per_admission"),
        F.col("total_insured").cast("decimal(22,2)"), F.col("total_patient_paid").cast("decimal(22,2)"),
        "critical_cases", "abnormal_results")


def doctor_leaderboard(t: Tables) -> DataFrame:
    """Doctors ranked by billed stays and revenue, with normal-result rate and volume percentile."""
    per_doctor = billed_stays(t).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.sum("total_amount").alias("total_revenue_generated"),
        F.count_if(is_enum("test_results", "Normal")).alias("normal_outcomes"))
    doc = t.doctors.select("doctor_id", F.col("full_name").alias("doctor_name"), "specialization", "hospital_id")
    h = t.dim("hospitals").select("hospital_id", "hospital_name")
    base = per_doctor.join(doc, "doctor_id").join(h, "hospital_id")
    by_volume, n = global_ranks(base, [("total_patients", True)], ["doctor_id"])
    # doctors sharing a volume: k distinct positive volumes sum to at least k(k+1)/2 stays,
    # so this table has at most sqrt(2 * stays) rows and is safe to broadcast
    ties = by_volume.groupBy("total_patients").agg(F.count(F.lit(1)).alias("_ties"))
    by_volume = (by_volume.join(F.broadcast(ties), "total_patients")
                 .withColumn("rank_by_volume", F.col("_rank"))
                 .withColumn("_rank_up", F.lit(n + 2) - F.col("_rank") - F.col("_ties"))
                 .drop("_rn", "_rank", "_dense", "_ties"))
    ascending, _ = global_ranks(by_volume, [("total_revenue_generated", True)], ["doctor_id"])
    ascending = ascending.withColumnRenamed("_dense", "rank_by_revenue").drop("_rn", "_rank")
    percentile = (F.lit(0).cast("decimal(3,2)") if n <= 1
                  else round_ratio(F.col("_rank_up") - 1, F.lit(n - 1), 2).cast("decimal(3,2)"))
    return ascending.orderBy(F.col("total_patients").desc(), "doctor_id").select(
        "doctor_name", "specialization", "hospital_name", "total_patients",
        money_mean(F.col("total_revenue_generated"), F.col("total_patients")).cast("decimal(16,2)")
        .alias("avg_billing"),
        F.col("total_revenue_generated").cast("decimal(22,2)"), "normal_outcomes",
        pct(F.col("normal_outcomes"), F.col("total_patients"), 1).cast("decimal(5,1)").alias("success_rate_pct"),
        F.col("rank_by_volume").cast("int"), F.col("rank_by_revenue").cast("int"),
        percentile.alias("percentile_by_volume"))


def monthly_revenue(t: Tables) -> DataFrame:
    """Billed totals by payment month with a running total and a three-row moving average.

    Months are at most twelve a year, so the month-level window runs in one task.
    """
    months = (t.billing.filter(F.col("payment_date").isNotNull())
              .groupBy(month_key("payment_date").alias("payment_month"))
              .agg(F.sum("total_amount").alias("monthly_total")))
    w = Window.orderBy("payment_month")
    last3 = w.rowsBetween(-2, 0)
    return months.select(
        "payment_month", F.col("monthly_total").cast("decimal(22,2)"),
        F.sum("monthly_total").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(22,2)").alias("running_total"),
        money_mean(F.sum("monthly_total").over(last3), F.count(F.lit(1)).over(last3))
        .cast("decimal(22,2)").alias("moving_avg_3month"),
    ).orderBy("payment_month")


def readmission_flag(days: str) -> F.Column:
    return (F.when(F.col(days) <= 30, "🚨 30-Day Readmission")
            .when(F.col(days) <= 90, "⚠️  90-Day Readmission")
            .otherwise("Routine Admission"))


def stays_with_previous(t: Tables) -> DataFrame:
    """Every stay of an existing patient with the previous stay's discharge date and condition
    (per patient, by admission date then id; NULL for a patient's first stay)."""
    stays = t.stays.join(t.patients.select("patient_id"), "patient_id", "left_semi").select(
        "admission_id", "patient_id", "hospital_id", "admission_date", "discharge_date", "medical_condition")
    return lag_within_key(stays, "patient_id", ["admission_date", "admission_id"],
                          ["discharge_date", "medical_condition"]).withColumn(
        "days_since_last_discharge", F.datediff("admission_date", "prev_discharge_date").cast("int"))


def readmission_gaps(t: Tables) -> DataFrame:
    """Stays whose previous stay (per patient, by admission date then id) has a discharge date."""
    return stays_with_previous(t).filter(F.col("prev_discharge_date").isNotNull())


def readmissions(t: Tables) -> DataFrame:
    """Stays that follow a patient's earlier discharge, flagged at 30 and 90 days."""
    gaps = readmission_gaps(t).join(t.patients.select("patient_id", "full_name"), "patient_id")
    return gaps.orderBy("days_since_last_discharge", "admission_id").select(
        "patient_id", "full_name", "admission_id", "medical_condition", "admission_date",
        "prev_discharge_date", "days_since_last_discharge",
        F.col("prev_medical_condition").alias("prev_condition"),
        readmission_flag("days_since_last_discharge").alias("readmission_flag"))


def condition_bill_stats(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Bills with their stay's condition, and per-condition bill sum and count (one aggregate).

    The sums are broadcast while conditions are few, so that bills aren't dealt out by condition, where a
    common one would fill a single task.
    """
    bills = t.billing.join(
        t.stays.select("admission_id", "patient_id", "hospital_id", "medical_condition"), "admission_id")
    stats = bills.groupBy("medical_condition").agg(
        F.sum("total_amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return bills, F.broadcast(stats) if t.has_few("admissions", "medical_condition") else stats


def above_average_bills(t: Tables) -> DataFrame:
    """Bills strictly above their condition's unrounded average, with the excess."""
    bills, stats = condition_bill_stats(t)
    above = (bills.filter(F.col("medical_condition").isNotNull())
             .join(stats, "medical_condition")
             .filter(F.col("total_amount") * F.col("_n") > F.col("_sum")))
    excess = round_ratio(cents("total_amount") * F.col("_n") - cents("_sum"), F.col("_n"), 0) / 100
    df = (above.join(t.patients.select("patient_id", F.col("full_name").alias("patient_name")), "patient_id")
          .join(t.dim("hospitals").select("hospital_id", "hospital_name"), "hospital_id")
          .withColumn("above_avg_by", excess.cast("decimal(16,2)")))
    return df.orderBy(F.col("above_avg_by").desc()).select(
        "patient_name", "medical_condition", "hospital_name", F.col("total_amount").alias("this_bill"),
        money_mean(F.col("_sum"), F.col("_n")).cast("decimal(16,2)").alias("condition_avg_bill"),
        "above_avg_by", "payment_status")


def treatment_totals(t: Tables, with_journey: bool = False) -> DataFrame:
    """Per stay: number and total cost of its distinct treatments (and the ordered journey).

    A stay holds a handful of treatments, so its journey list stays small.
    """
    aggs = [F.count(F.lit(1)).alias("num_treatments"),
            F.sum("treatment_cost").alias("total_treatment_cost"),
            F.count_if(is_enum("outcome", "Failed")).alias("failed_treatments")]
    if with_journey:
        aggs.append(F.sort_array(F.collect_list(
            F.struct("treatment_date", "treatment_id", "treatment_name"))).alias("_steps"))
    out = t.treats.groupBy("admission_id").agg(*aggs)
    if with_journey:
        out = out.withColumn("treatment_journey", F.array_join(
            F.transform("_steps", lambda s: s["treatment_name"]), ARROW)).drop("_steps")
    return out


def cost_reconciliation(t: Tables) -> DataFrame:
    """Each bill against its stay's treatment costs, with gap flag and treatment sequence."""
    gap = F.col("total_amount") - F.col("total_treatment_cost")
    flag = (F.when(F.col("unexplained_gap") > 10000, "🔴 High Gap — Audit Required")
            .when(F.col("unexplained_gap") > 3000, "🟡 Moderate Gap")
            .otherwise("🟢 Within Normal Range"))
    df = (t.billing.join(t.stays.select("admission_id", "patient_id", "medical_condition"), "admission_id")
          .join(treatment_totals(t, with_journey=True), "admission_id")
          .join(t.patients.select("patient_id", F.col("full_name").alias("patient_name")), "patient_id")
          .withColumn("unexplained_gap", gap.cast("decimal(23,2)")))
    return df.orderBy(F.col("unexplained_gap").desc()).select(
        "patient_name", "medical_condition", "num_treatments",
        F.col("total_treatment_cost").cast("decimal(22,2)"), F.col("total_amount").alias("billed_amount"),
        "unexplained_gap", flag.alias("gap_flag"), "treatment_journey", "payment_status")


SPEND_TIERS = {1: "Platinum — Top 25%", 2: "Gold    — Top 50%", 3: "Silver  — Top 75%", 4: "Bronze  — Bottom 25%"}


def spend_quartiles(t: Tables) -> DataFrame:
    """Patients in lifetime-spend quartiles with tier label and share of all revenue."""
    per_patient = billed_stays(t).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_admissions"), F.sum("total_amount").alias("lifetime_spend"))
    base = per_patient.join(t.patients.select("patient_id", "full_name", "blood_type"), "patient_id")
    ranked, n = global_row_numbers(base, [("lifetime_spend", True), ("patient_id", False)])
    total = ranked.agg(F.sum("lifetime_spend")).first()[0]
    quartile = ntile(F.col("_rn"), n, 4)
    tier = F.lit(None).cast("string")
    for q in (4, 3, 2, 1):
        tier = F.when(F.col("spend_quartile") == q, SPEND_TIERS[q]).otherwise(tier)
    total_lit = F.lit(total).cast("decimal(32,2)")
    return (ranked.withColumn("spend_quartile", quartile)
            .orderBy(F.col("lifetime_spend").desc(), "patient_id").select(
                "patient_id", "full_name", "blood_type", "total_admissions",
                F.col("lifetime_spend").cast("decimal(22,2)"),
                money_mean(F.col("lifetime_spend"), F.col("total_admissions")).cast("decimal(16,2)")
                .alias("avg_spend_per_admission"),
                "spend_quartile", tier.alias("patient_tier"), total_lit.alias("total_all_patients"),
                round_ratio(cents("lifetime_spend") * 100, cents(total_lit), 2).cast("decimal(5,2)")
                .alias("pct_of_total_revenue")))


def admission_trends(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Monthly admissions against neighbouring months, the first month and the peak.

    Aggregated to months first, so the month-level windows see a few hundred rows.
    """
    months = t.stays.groupBy(month_key("admission_date").alias("adm_month")).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.count_if(is_enum("admission_type", "Emergency")).alias("emergency_count"),
        F.sum(los_days(as_of=as_of)).alias("_los"))
    w = Window.orderBy("adm_month")
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("total_admissions").over(w)
    return months.select(
        "adm_month", "total_admissions", "emergency_count",
        round_ratio(F.col("_los"), F.col("total_admissions"), 1).cast("decimal(12,1)").alias("avg_los"),
        prev.alias("prev_month_admissions"),
        F.lead("total_admissions").over(w).alias("next_month_admissions"),
        (F.col("total_admissions") - prev).alias("mom_change"),
        pct(F.col("total_admissions") - prev, prev, 1).cast("decimal(12,1)").alias("mom_change_pct"),
        F.first_value("total_admissions").over(everything).alias("first_month_baseline"),
        F.max("total_admissions").over(everything).alias("peak_month_admissions"),
    ).orderBy("adm_month")


SENIORITY_BANDS = {1: "Junior     (1–7 yrs)", 2: "Mid-Level  (8–14 yrs)",
                   3: "Senior     (15–21 yrs)", 4: "Principal  (22+ yrs)"}


def _band(level: int) -> F.Column:
    return F.lit(SENIORITY_BANDS[level])


def seniority_ladder(t: Tables) -> DataFrame:
    """Chains of doctors each exactly seven years more experienced than the previous, up to four levels.

    The output is every chain, so it grows with the fourth power of doctors per experience year. A doctor's
    experience fixes the level at which chains end there, so the doctors are put in order first and their chains
    then grow backwards in place, from broadcast names, which keeps the order: chains are never shuffled, sorted or held.
    """
    years = F.col("years_exp").cast("int")
    order = ["band_level", "years_exp"]
    last = t.doctors.filter(years.between(1, 28)).select(
        F.ceil(years / 7).cast("int").alias("band_level"), "full_name", "specialization", "years_exp")
    parts = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    chains = materialize(last.repartitionByRange(parts, *order, "full_name", "specialization").sortWithinPartitions(*order)).withColumn(
        "seniority_path", F.col("full_name"))
    for step in (1, 2, 3):
        # chains of a doctor table too large to broadcast would be too many to write
        before = F.broadcast(t.doctors.filter(years >= 1).select(years.alias("_years"), F.col("full_name").alias("_name")))
        wanted = years - 7 * step
        chains = (chains.join(before, wanted == F.col("_years"), "left")
                  .filter((wanted < 1) | F.col("_years").isNotNull())
                  .withColumn("seniority_path", F.when(F.col("_years").isNull(), F.col("seniority_path"))
                              .otherwise(F.concat("_name", F.lit(ARROW), "seniority_path")))
                  .drop("_years", "_name"))
    band = F.when(F.col("band_level") == 1, _band(1)).when(F.col("band_level") == 2, _band(2)) \
        .when(F.col("band_level") == 3, _band(3)).otherwise(_band(4))
    return chains.select(
        "band_level", band.alias("experience_band"), "full_name", "specialization", "years_exp", "seniority_path")


def seniority_path_counts(t: Tables) -> DataFrame:
    """Number of seniority chains ending at each doctor per level, without building the chains.

    Chains ending at a doctor with y years at level L+1 number the chains of level
    L ending at any doctor with y-7 years, so each level is one aggregate by
    experience year joined back to the doctors.
    """
    doc = t.doctors.select("doctor_id", "years_exp")
    level = (doc.filter(F.col("years_exp").between(1, 7))
             .withColumn("paths", F.lit(1).cast("decimal(38,0)")).withColumn("band_level", F.lit(1)))
    levels = [level]
    for lvl in (2, 3, 4):
        # one row per experience year: years_exp is a byte, so at most 256 rows
        by_year = F.broadcast(level.groupBy((F.col("years_exp") + 7).alias("_years")).agg(
            F.sum("paths").cast("decimal(38,0)").alias("paths")))
        level = (doc.join(by_year, doc["years_exp"] == by_year["_years"]).drop("_years")
                 .withColumn("band_level", F.lit(lvl)))
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.filter(F.col("paths") > 0).select(
        "doctor_id", F.col("band_level").cast("int"), "years_exp", F.col("paths").cast("decimal(38,0)"))


RISK_CLASSES = [(40, "🔴 Critical Condition"), (25, "🟠 High Risk"), (15, "🟡 Moderate Risk")]


def condition_severity(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Severity score, rank and class per condition over (stay, bill, treatment) triples.

    Treatments are first reduced to a count per stay, and each billed stay then
    weighs its measures by that count: the same figures as joining every
    treatment row, without the join fan-out.
    """
    per_stay = treatment_totals(t).select("admission_id", F.col("num_treatments").alias("w"), "failed_treatments")
    rows = billed_stays(t).join(per_stay, "admission_id")
    w = F.col("w")
    known = (F.col("total_amount").isNotNull() & F.col("insurance_covered").isNotNull()
             & F.col("patient_paid").isNotNull())
    balance = F.col("total_amount") - F.col("insurance_covered") - F.col("patient_paid")
    agg = rows.groupBy("medical_condition").agg(
        F.sum(w).alias("n"),
        F.sum(los_days(as_of=as_of) * w).alias("_los"),
        F.sum(cents("total_amount") * w).alias("_cost"),
        F.sum(F.when(is_enum("admission_type", "Emergency"), w).otherwise(0)).alias("e"),
        F.sum(F.when(is_enum("test_results", "Abnormal"), w).otherwise(0)).alias("a"),
        F.sum(F.when(is_any_enum("status", ["Critical", "Deceased"]), w).otherwise(0)).alias("c"),
        F.sum("failed_treatments").alias("failed_treatments"),
        F.sum(F.when(known, cents(balance) * w)).alias("_bal"),
        F.sum(F.when(known, w)).alias("_bal_n"))
    avg_los = round_ratio(F.col("_los"), F.col("n"), 1)
    avg_cost_cents = round_ratio(F.col("_cost"), F.col("n"), 0)
    scored = agg.withColumns({
        "avg_los": avg_los.cast("decimal(12,1)"),
        "avg_cost": (avg_cost_cents / 100).cast("decimal(16,2)"),
        "avg_outstanding_balance": (round_ratio(F.col("_bal"), F.col("_bal_n"), 0) / 100).cast("decimal(16,2)"),
    })
    los10 = (F.col("avg_los") * 10).cast("decimal(38,0)")
    cost100 = (F.col("avg_cost") * 100).cast("decimal(38,0)")
    n = F.col("n").cast("decimal(38,0)")
    score_num = (F.lit(1500000) * (30 * F.col("e") + 25 * F.col("a") + 25 * F.col("c")).cast("decimal(38,0)")
                 + n * (F.lit(50000) * los10 + cost100))
    scored = scored.withColumn("severity_score", round_ratio(score_num, n * F.lit(1500000), 2).cast("decimal(18,2)"))
    ranked = scored.withColumn("_rank", F.rank().over(Window.orderBy(F.desc("severity_score"))))  # a row per condition
    risk = F.lit("🟢 Manageable")
    for bound, label in reversed(RISK_CLASSES):
        risk = F.when(F.col("severity_score") >= bound, label).otherwise(risk)
    return ranked.orderBy("_rank", "medical_condition").select(
        "medical_condition", F.col("n").cast("long").alias("total_cases"), "avg_los", "avg_cost",
        F.col("e").cast("long").alias("emergency_count"), F.col("a").cast("long").alias("abnormal_count"),
        F.col("c").cast("long").alias("critical_count"), F.col("failed_treatments").cast("long"),
        "avg_outstanding_balance", "severity_score", F.col("_rank").cast("int").alias("severity_rank"),
        risk.alias("risk_classification"))


# Jobs over the tables under one root folder.

def admission_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_summary(Tables(spark, root))


def billing_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return billing_breakdown(Tables(spark, root))


def hospital_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return hospital_scorecard(Tables(spark, root))


def doctor_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return doctor_leaderboard(Tables(spark, root))


def monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue(Tables(spark, root))


def readmissions_job(spark: SparkSession, root: str) -> DataFrame:
    return readmissions(Tables(spark, root))


def above_average_bills_job(spark: SparkSession, root: str) -> DataFrame:
    return above_average_bills(Tables(spark, root))


def cost_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return cost_reconciliation(Tables(spark, root))


def spend_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return spend_quartiles(Tables(spark, root))


def admission_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_trends(Tables(spark, root))


def seniority_ladder_job(spark: SparkSession, root: str) -> DataFrame:
    return seniority_ladder(Tables(spark, root))


def seniority_path_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return seniority_path_counts(Tables(spark, root))


def condition_severity_job(spark: SparkSession, root: str) -> DataFrame:
    return condition_severity(Tables(spark, root))


# Reference SQL (DuckDB) stating what each report returns, over the raw tables.

HOSPITAL_SCORECARD_SQL = f"""
WITH g AS (
  SELECT s.hospital_id, count(*) AS total_admissions, count(DISTINCT s.patient_id) AS unique_patients,
         sum({sqltext.los('s.admission_date', 's.discharge_date')}) AS los_sum, sum(b.total_amount) AS rev,
         sum(b.insurance_covered) AS ins, sum(b.patient_paid) AS paid,
         count(*) FILTER (WHERE {sqltext.enum('s.status', 'Critical')}) AS critical_cases,
         count(*) FILTER (WHERE {sqltext.enum('s.test_results', 'Abnormal')}) AS abnormal_results
  FROM {STAYS} s JOIN billing b ON b.admission_id = s.admission_id
  GROUP BY s.hospital_id HAVING count(*) > 2)
SELECT h.hospital_name, h.type AS hospital_type, h.state, g.total_admissions, g.unique_patients,
       {sqltext.rr('g.los_sum', 'g.total_admissions', 1, 'DECIMAL(12,1)')} AS avg_los_days,
       CAST(g.rev AS DECIMAL(22,2)) AS total_revenue,
       {sqltext.money_mean('g.rev', 'g.total_admissions')} AS avg_bill_per_admission,
       CAST(g.ins AS DECIMAL(22,2)) AS total_insured, CAST(g.paid AS DECIMAL(22,2)) AS total_patient_paid,
       g.critical_cases, g.abnormal_results
FROM g JOIN hospitals h ON h.hospital_id = g.hospital_id
"""

BILLING_BREAKDOWN_SQL = f"""
SELECT p.full_name AS patient_name, s.medical_condition, h.hospital_name, i.provider_name AS insurer,
       i.coverage_type, b.total_amount, b.insurance_covered, b.patient_paid,
       CAST(b.total_amount - b.insurance_covered - b.patient_paid AS DECIMAL(14,2)) AS outstanding_balance,
       {sqltext.rr(sqltext.cents('b.insurance_covered') + ' * 100', sqltext.cents('b.total_amount'), 1, 'DECIMAL(12,1)')} AS insurance_coverage_pct,
       b.payment_status, coalesce(strftime(b.payment_date, '%Y-%m-%d'), 'Not Yet Paid') AS payment_date
FROM billing b JOIN {STAYS} s ON s.admission_id = b.admission_id
JOIN patients p ON p.patient_id = s.patient_id JOIN hospitals h ON h.hospital_id = s.hospital_id
LEFT JOIN insurance_providers i ON i.provider_id = b.provider_id
"""

MONTHLY_REVENUE_SQL = f"""
WITH m AS (SELECT strftime(payment_date, '%Y-%m') AS payment_month, sum(total_amount) AS monthly_total
           FROM billing WHERE payment_date IS NOT NULL GROUP BY 1),
w AS (SELECT payment_month, monthly_total,
             sum(monthly_total) OVER (ORDER BY payment_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(monthly_total) OVER (ORDER BY payment_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
             count(*) OVER (ORDER BY payment_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3 FROM m)
SELECT payment_month, CAST(monthly_total AS DECIMAL(22,2)) AS monthly_total, CAST(run AS DECIMAL(22,2)) AS running_total,
       {sqltext.money_mean('s3', 'n3', 'DECIMAL(22,2)')} AS moving_avg_3month FROM w
"""

READMISSIONS_SQL = f"""
WITH s AS (SELECT st.* FROM {STAYS} st WHERE st.patient_id IN (SELECT patient_id FROM patients)),
l AS (SELECT *, lag(discharge_date) OVER w AS prev_discharge_date, lag(medical_condition) OVER w AS prev_condition
      FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, admission_id))
SELECT l.patient_id, p.full_name, l.admission_id, l.medical_condition, l.admission_date, l.prev_discharge_date,
       CAST(date_diff('day', l.prev_discharge_date, l.admission_date) AS INTEGER) AS days_since_last_discharge,
       l.prev_condition,
       CASE WHEN date_diff('day', l.prev_discharge_date, l.admission_date) <= 30 THEN '🚨 30-Day Readmission'
            WHEN date_diff('day', l.prev_discharge_date, l.admission_date) <= 90 THEN '⚠️  90-Day Readmission'
            ELSE 'Routine Admission' END AS readmission_flag
FROM l JOIN patients p ON p.patient_id = l.patient_id WHERE l.prev_discharge_date IS NOT NULL
"""

ABOVE_AVERAGE_BILLS_SQL = f"""
WITH b AS (SELECT b.*, s.patient_id, s.hospital_id, s.medical_condition
           FROM billing b JOIN {STAYS} s ON s.admission_id = b.admission_id),
c AS (SELECT medical_condition, sum(total_amount) AS tot, count(*) AS n FROM b
      WHERE medical_condition IS NOT NULL GROUP BY 1)
SELECT p.full_name AS patient_name, b.medical_condition, h.hospital_name, b.total_amount AS this_bill,
       {sqltext.money_mean('c.tot', 'c.n')} AS condition_avg_bill,
       CAST({sqltext.rr(sqltext.cents('b.total_amount') + ' * c.n - ' + sqltext.cents('c.tot'), 'c.n', 0)} * 0.01 AS DECIMAL(16,2)) AS above_avg_by,
       b.payment_status
FROM b JOIN c ON c.medical_condition = b.medical_condition
JOIN patients p ON p.patient_id = b.patient_id JOIN hospitals h ON h.hospital_id = b.hospital_id
WHERE b.total_amount * c.n > c.tot
"""

COST_RECONCILIATION_SQL = f"""
WITH t AS (SELECT admission_id, count(*) AS num_treatments, sum(treatment_cost) AS cost,
                  string_agg(treatment_name, ' → ' ORDER BY treatment_date, treatment_id) AS journey
           FROM {TREATS} GROUP BY admission_id)
SELECT p.full_name AS patient_name, s.medical_condition, t.num_treatments,
       CAST(t.cost AS DECIMAL(22,2)) AS total_treatment_cost, b.total_amount AS billed_amount,
       CAST(b.total_amount - t.cost AS DECIMAL(23,2)) AS unexplained_gap,
       CASE WHEN b.total_amount - t.cost > 10000 THEN '🔴 High Gap — Audit Required'
            WHEN b.total_amount - t.cost > 3000 THEN '🟡 Moderate Gap' ELSE '🟢 Within Normal Range' END AS gap_flag,
       t.journey AS treatment_journey, b.payment_status
FROM billing b JOIN {STAYS} s ON s.admission_id = b.admission_id JOIN t ON t.admission_id = b.admission_id
JOIN patients p ON p.patient_id = s.patient_id
"""

SPEND_QUARTILES_SQL = f"""
WITH g AS (SELECT s.patient_id, count(*) AS total_admissions, sum(b.total_amount) AS spend
           FROM {STAYS} s JOIN billing b ON b.admission_id = s.admission_id
           WHERE s.patient_id IN (SELECT patient_id FROM patients) GROUP BY 1),
r AS (SELECT g.*, ntile(4) OVER (ORDER BY spend DESC, patient_id) AS q, sum(spend) OVER () AS tot FROM g)
SELECT r.patient_id, p.full_name, p.blood_type, r.total_admissions, CAST(r.spend AS DECIMAL(22,2)) AS lifetime_spend,
       {sqltext.money_mean('r.spend', 'r.total_admissions')} AS avg_spend_per_admission, CAST(r.q AS INTEGER) AS spend_quartile,
       CASE r.q WHEN 1 THEN 'Platinum — Top 25%' WHEN 2 THEN 'Gold    — Top 50%' WHEN 3 THEN 'Silver  — Top 75%'
            ELSE 'Bronze  — Bottom 25%' END AS patient_tier,
       CAST(r.tot AS DECIMAL(32,2)) AS total_all_patients,
       {sqltext.rr(sqltext.cents('r.spend') + ' * 100', sqltext.cents('r.tot'), 2, 'DECIMAL(5,2)')} AS pct_of_total_revenue
FROM r JOIN patients p ON p.patient_id = r.patient_id
"""

ADMISSION_TRENDS_SQL = f"""
WITH m AS (SELECT strftime(admission_date, '%Y-%m') AS adm_month, count(*) AS total_admissions,
                  count(*) FILTER (WHERE {sqltext.enum('admission_type', 'Emergency')}) AS emergency_count,
                  sum({sqltext.los()}) AS los_sum FROM {STAYS} GROUP BY 1),
w AS (SELECT *, lag(total_admissions) OVER (ORDER BY adm_month) AS prev,
             lead(total_admissions) OVER (ORDER BY adm_month) AS nxt,
             first_value(total_admissions) OVER (ORDER BY adm_month) AS first_m,
             max(total_admissions) OVER () AS peak FROM m)
SELECT adm_month, total_admissions, emergency_count, {sqltext.rr('los_sum', 'total_admissions', 1, 'DECIMAL(12,1)')} AS avg_los,
       prev AS prev_month_admissions, nxt AS next_month_admissions, total_admissions - prev AS mom_change,
       {sqltext.rr('(total_admissions - prev) * 100', 'prev', 1, 'DECIMAL(12,1)')} AS mom_change_pct,
       first_m AS first_month_baseline, peak AS peak_month_admissions FROM w
"""

CONDITION_SEVERITY_SQL = f"""
WITH x AS (SELECT s.*, b.total_amount, b.insurance_covered, b.patient_paid, t.outcome
           FROM {STAYS} s JOIN billing b ON b.admission_id = s.admission_id
           JOIN {TREATS} t ON t.admission_id = s.admission_id),
g AS (SELECT medical_condition, count(*) AS n, sum({sqltext.los()}) AS los_sum, sum({sqltext.cents('total_amount')}) AS cost_sum,
             count(*) FILTER (WHERE {sqltext.enum('admission_type', 'Emergency')}) AS e,
             count(*) FILTER (WHERE {sqltext.enum('test_results', 'Abnormal')}) AS a,
             count(*) FILTER (WHERE {sqltext.enum('status', 'Critical')} OR {sqltext.enum('status', 'Deceased')}) AS c,
             count(*) FILTER (WHERE {sqltext.enum('outcome', 'Failed')}) AS failed,
             sum({sqltext.cents('total_amount - insurance_covered - patient_paid')}) AS bal_sum,
             count(total_amount - insurance_covered - patient_paid) AS bal_n
      FROM x GROUP BY 1),
a AS (SELECT *, {sqltext.rr('los_sum', 'n', 1, 'DECIMAL(12,1)')} AS avg_los,
             CAST({sqltext.rr('cost_sum', 'n', 0)} * 0.01 AS DECIMAL(16,2)) AS avg_cost,
             CAST({sqltext.rr('bal_sum', 'bal_n', 0)} * 0.01 AS DECIMAL(16,2)) AS avg_bal FROM g),
sc AS (SELECT *, {sqltext.rr('1500000 * (30 * e + 25 * a + 25 * c) + n * (50000 * CAST(avg_los * 10 AS HUGEINT) + CAST(avg_cost * 100 AS HUGEINT))', '1500000 * n', 2, 'DECIMAL(18,2)')} AS score FROM a)
SELECT medical_condition, n AS total_cases, avg_los, avg_cost, e AS emergency_count, a AS abnormal_count,
       c AS critical_count, failed AS failed_treatments, avg_bal AS avg_outstanding_balance, score AS severity_score,
       CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS severity_rank,
       CASE WHEN score >= 40 THEN '🔴 Critical Condition' WHEN score >= 25 THEN '🟠 High Risk'
            WHEN score >= 15 THEN '🟡 Moderate Risk' ELSE '🟢 Manageable' END AS risk_classification
FROM sc
"""

ADMISSION_SUMMARY_SQL = f"""
SELECT s.patient_id, p.full_name AS patient_name, {sqltext.age('p.dob')} AS current_age, p.blood_type, h.hospital_name, h.state,
       d.full_name AS doctor_name, d.specialization, dp.dept_name AS department, s.admission_date, s.discharge_date,
       CAST({sqltext.los('s.admission_date', 's.discharge_date')} AS INTEGER) AS los_days, s.admission_type,
       s.medical_condition, s.test_results, s.status AS admission_status,
       CASE WHEN {sqltext.enum('s.test_results', 'Normal')} THEN 'Cleared for Discharge'
            WHEN {sqltext.enum('s.test_results', 'Abnormal')} THEN 'Needs Immediate Attention'
            WHEN {sqltext.enum('s.test_results', 'Inconclusive')} THEN 'Further Tests Required'
            ELSE 'Awaiting Results' END AS clinical_action
FROM {STAYS} s JOIN patients p ON p.patient_id = s.patient_id JOIN hospitals h ON h.hospital_id = s.hospital_id
JOIN doctors d ON d.doctor_id = s.doctor_id JOIN departments dp ON dp.department_id = s.department_id
"""

DOCTOR_LEADERBOARD_SQL = f"""
WITH g AS (SELECT s.doctor_id, count(*) AS total_patients, sum(b.total_amount) AS rev,
                  count(*) FILTER (WHERE {sqltext.enum('s.test_results', 'Normal')}) AS normal_outcomes
           FROM {STAYS} s JOIN billing b ON b.admission_id = s.admission_id GROUP BY 1),
j AS (SELECT g.*, d.full_name AS doctor_name, d.specialization, h.hospital_name FROM g
      JOIN doctors d ON d.doctor_id = g.doctor_id JOIN hospitals h ON h.hospital_id = d.hospital_id),
r AS (SELECT *, rank() OVER (ORDER BY total_patients DESC) AS rv, dense_rank() OVER (ORDER BY rev DESC) AS rr_,
             rank() OVER (ORDER BY total_patients) AS ra, count(*) OVER () AS n FROM j)
SELECT doctor_name, specialization, hospital_name, total_patients, {sqltext.money_mean('rev', 'total_patients')} AS avg_billing,
       CAST(rev AS DECIMAL(22,2)) AS total_revenue_generated, normal_outcomes,
       {sqltext.rr('normal_outcomes * 100', 'total_patients', 1, 'DECIMAL(5,1)')} AS success_rate_pct,
       CAST(rv AS INTEGER) AS rank_by_volume, CAST(rr_ AS INTEGER) AS rank_by_revenue,
       CASE WHEN n = 1 THEN CAST(0 AS DECIMAL(3,2)) ELSE {sqltext.rr('ra - 1', 'n - 1', 2, 'DECIMAL(3,2)')} END AS percentile_by_volume
FROM r
"""

SENIORITY_PATH_COUNTS_SQL = """
WITH RECURSIVE chain(doctor_id, years_exp, band_level) AS (
  SELECT doctor_id, years_exp, 1 FROM doctors WHERE years_exp BETWEEN 1 AND 7
  UNION ALL
  SELECT d.doctor_id, d.years_exp, c.band_level + 1 FROM chain c JOIN doctors d ON d.years_exp = c.years_exp + 7
  WHERE c.band_level < 4)
SELECT doctor_id, CAST(band_level AS INTEGER) AS band_level, years_exp, CAST(count(*) AS DECIMAL(38,0)) AS paths
FROM chain GROUP BY ALL
"""

SENIORITY_LADDER_SQL = """
WITH RECURSIVE chain(band_level, full_name, specialization, years_exp, seniority_path) AS (
  SELECT 1, full_name, specialization, years_exp, full_name FROM doctors WHERE years_exp BETWEEN 1 AND 7
  UNION ALL
  SELECT c.band_level + 1, d.full_name, d.specialization, d.years_exp, c.seniority_path || ' → ' || d.full_name
  FROM chain c JOIN doctors d ON d.years_exp = c.years_exp + 7 WHERE c.band_level < 4)
SELECT CAST(band_level AS INTEGER) AS band_level,
       CASE band_level WHEN 1 THEN 'Junior     (1–7 yrs)' WHEN 2 THEN 'Mid-Level  (8–14 yrs)'
            WHEN 3 THEN 'Senior     (15–21 yrs)' ELSE 'Principal  (22+ yrs)' END AS experience_band,
       full_name, specialization, years_exp, seniority_path
FROM chain
"""

REFERENCE_SQL = {
    "seniority_ladder": SENIORITY_LADDER_SQL,
    "hospital_scorecard": HOSPITAL_SCORECARD_SQL, "billing_breakdown": BILLING_BREAKDOWN_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL, "readmissions": READMISSIONS_SQL,
    "above_average_bills": ABOVE_AVERAGE_BILLS_SQL, "cost_reconciliation": COST_RECONCILIATION_SQL,
    "spend_quartiles": SPEND_QUARTILES_SQL, "admission_trends": ADMISSION_TRENDS_SQL,
    "condition_severity": CONDITION_SEVERITY_SQL, "admission_summary": ADMISSION_SUMMARY_SQL,
    "doctor_leaderboard": DOCTOR_LEADERBOARD_SQL, "seniority_path_counts": SENIORITY_PATH_COUNTS_SQL,
}
