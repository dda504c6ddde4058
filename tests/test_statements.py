"""Bills inserted as whole statements, against running the statements one after another."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from wardline.plans.statements import post_bill_statements
from wardline.sources.tables import Tables


def one_after_another(t):
    """Statement results and the stays billed, by running every insert in turn."""
    subs = sorted(t.bill_submissions.withColumn("at", F.unix_micros("submitted_at")).collect(), key=lambda r: (r.at, r.submission_id))
    costs = {r[0]: r[1] for r in t.treats.groupBy("admission_id").agg(F.sum("treatment_cost")).collect()}
    stays = {r[0] for r in t.admissions.select("admission_id").collect()}
    insurers = {r[0] for r in t.insurance_providers.select("provider_id").collect()}
    billed = {r[0] for r in t.billing.select("admission_id").collect()}
    statements = {}
    for r in subs:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r.at // 86_400_000_000)
        statements.setdefault((day, r.channel), []).append(r)
    out, new = [], set()
    for (day, channel), bills in sorted(statements.items()):
        taken, failed = set(), (None, None)
        for r in bills:
            reason = ("not_null" if r.total_amount is None else
                      "foreign_key" if r.admission_id not in stays or not (r.provider_id is None or r.provider_id in insurers) else
                      "unique" if r.admission_id in billed | taken else
                      "guard" if r.total_amount < costs.get(r.admission_id, 0) else None)
            if reason:
                failed = (r.submission_id, reason)
                break
            taken.add(r.admission_id)
        else:
            billed |= taken
            new |= taken
        message = "Error: Billing total cannot be less than sum of treatment costs." if failed[1] == "guard" else None
        out.append((channel, day, len(bills), "refused" if failed[1] else "committed", *failed, message))
    return out, new


def contested(t, seed):
    """Made-up submissions of few stays by many statements, some of them faulty."""
    pick = random.Random(seed)
    free = [r[0] for r in t.stays.join(t.billing, "admission_id", "left_anti").select("admission_id").orderBy("admission_id").limit(60).collect()]
    rows = []
    for i in range(260):
        at = dt.datetime(2025, 1, pick.randrange(1, 29), pick.randrange(24), pick.randrange(60), tzinfo=dt.timezone.utc)
        total = None if pick.random() < 0.01 else 0.0 if pick.random() < 0.02 else 9e6
        rows.append((i, pick.choice(free) if pick.random() < 0.99 else -1, None, total, None, None, at, pick.choice("abcdef")))
    return submissions(t.spark, rows)


def submissions(spark, rows):
    return spark.createDataFrame(rows, "submission_id long, admission_id long, provider_id long, total_amount double, "
                                 "insurance_covered double, patient_paid double, submitted_at timestamp, channel string") \
        .withColumns({c: F.col(c).cast("decimal(12,2)") for c in ("total_amount", "insurance_covered", "patient_paid")})


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_equals_one_statement_after_another(spark, data_dir, tmp_path, seed):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    if seed:
        t = Tables(spark, t.root, {"bill_submissions": contested(t, seed)})
    want, stays = one_after_another(t)
    out = str(tmp_path / "out")
    assert rows_of(post_bill_statements(t, out=out).collect()) == rows_of(want)
    if seed:
        assert {r[3] for r in want} == {"committed", "refused"} and {r[5] for r in want} >= {"unique", None}
    for _ in range(2):  # a repeated run appends nothing more
        bills = t.continued(out).billing.join(t.billing.select("bill_id"), "bill_id", "left_anti").collect()
        assert sorted(b.admission_id for b in bills) == sorted(stays) and {b.payment_status for b in bills} <= {"Pending"}
        assert len({b.bill_id for b in bills}) == len(bills)
        post_bill_statements(t, out=out)


def test_a_refused_statement_frees_its_stays(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    stay = t.stays.join(t.billing, "admission_id", "left_anti").first()["admission_id"]
    at = [dt.datetime(2025, 1, d, 12, tzinfo=dt.timezone.utc) for d in (1, 1, 2, 3)]
    subs = submissions(spark, [(i, s, None, 9e6, None, None, a, "web") for i, (s, a) in enumerate(zip((stay, -1, stay, stay), at, strict=True))])
    rows = post_bill_statements(Tables(spark, t.root, {"bill_submissions": subs})).orderBy("day").collect()
    assert [(r.status, r.failed_submission_id, r.reason) for r in rows] == [
        ("refused", 1, "foreign_key"), ("committed", None, None), ("refused", 3, "unique")]
