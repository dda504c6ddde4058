"""Treatment bundles against brute force, and readmission risk by its log loss, its ranking and its saved model."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import rows_of
from wardline.plans.bundles import treatment_bundles
from wardline.plans.risk import LEARN_TO, SCORE_FROM, SCORE_TO, discharges, readmission_risk, score_discharges
from wardline.sources.tables import Tables


def test_bundles_equal_brute_force(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    stays = defaultdict(Counter)
    for r in t.treats.select("admission_id", "treatment_name", "treatment_cost").collect():
        stays[r[0]][r[1]] += r[2]
    count, cost = Counter(), Counter()
    for given in stays.values():
        for size in range(2, len(given) + 1):
            for names in combinations(sorted(given, key=str.encode), size):
                count[names] += 1
                cost[names] += sum(given[n] for n in names)
    cent = lambda x: Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)
    want = [(" + ".join(s), len(s), n, cent(Decimal(100 * n) / len(stays)), cent(cost[s] / n))
            for s, n in count.items() if 500 * n >= len(stays)]
    found = treatment_bundles(t)
    assert want and rows_of(found.collect()) == rows_of(want)


def test_no_treatments_no_bundles(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    assert treatment_bundles(Tables(spark, t.root, {"treatments": t["treatments"].limit(0)})).count() == 0


def log_loss(rows):
    return -sum(math.log(risk if came else 1 - risk) for came, risk in rows) / len(rows)


def in_order(rows):
    """Share of pairs of a readmitted and another stay in which the first has the higher risk."""
    back, away = ([r for came, r in rows if came == c] for c in (True, False))
    return sum(a > b for a in back for b in away) / (len(back) * len(away))


def test_risk_is_no_worse_than_the_share(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    stays = discharges(t)
    share = stays.filter(F.col("discharge_date") <= LEARN_TO).agg(F.avg(F.col("readmitted").cast("int"))).first()[0]
    scored = readmission_risk(t, str(tmp_path))
    rows = [(r.readmitted, r.risk) for r in scored.collect()]
    assert len(rows) == stays.filter(F.col("discharge_date").between(SCORE_FROM, SCORE_TO)).count() > 100
    assert log_loss(rows) <= 1.05 * log_loss([(came, share) for came, _ in rows])
    model = PipelineModel.load(str(next((tmp_path / "model").iterdir())))
    again = score_discharges(model, stays.filter(F.col("discharge_date").between(SCORE_FROM, SCORE_TO)))
    assert rows_of(again.collect()) == rows_of(scored.collect())


@pytest.mark.parametrize("rule", ["medical_condition", "stay_length"])
def test_one_deciding_fact_is_learned(spark, data_dir, tmp_path, rule):
    """Made-up stays: everyone has one that is followed by another soon after only if the rule holds."""
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    first = t.stays.dropDuplicates(["patient_id"]).withColumn("long", F.pmod(F.xxhash64("admission_id"), F.lit(12)).cast("int"))
    first = first.withColumn("discharge_date", F.date_add("admission_date", F.col("long")))
    common = first.groupBy("medical_condition").count().orderBy(F.desc("count"), "medical_condition").first()[0]
    decides = F.col("medical_condition") == common if rule == "medical_condition" else F.col("long") >= 9
    # the second stays never end, so that they are neither learned from nor scored
    second = first.filter(decides).withColumns({
        "admission_id": F.col("admission_id") + 10**9, "admission_date": F.date_add("discharge_date", 5),
        "discharge_date": F.lit(None).cast("date")})
    stays = first.unionByName(second).drop("long")
    rows = [(r.readmitted, r.risk) for r in readmission_risk(Tables(spark, t.root, {"admissions": stays}), str(tmp_path)).collect()]
    assert {came for came, _ in rows} == {True, False} and in_order(rows) >= 0.9
