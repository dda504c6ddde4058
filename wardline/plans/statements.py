"""Bills inserted as whole statements: one failing bill refuses every bill sent with it.

Whether a statement commits can depend on earlier ones, since a stay takes one bill. Statements that break no
rule by themselves are settled in rounds: one that comes first for all of its stays commits, which refuses
all others that want one of these stays; the rest go on. A round is a few aggregates over the contested stays, and
each settles at least the first statement of every group that shares stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.expressions import utc_date
from wardline.operators.audit import max_id, number_after
from wardline.operators.mutations import apply_defaults
from wardline.operators.storage import materialize, named_run, scratch_dir, write_once
from wardline.plans.writes import GUARD_MESSAGE, broken_rule, check_bills
from wardline.sources.schema import BILLING_DEFAULTS
from wardline.sources.tables import Tables


def committed_statements(wishes: DataFrame) -> DataFrame:
    """The ``statement`` values that commit, of ``wishes`` with a statement and one of its stays per row.

    Statements run in their own order. One commits unless an earlier committed one has a stay of its.
    """
    wishes = materialize(wishes.select("statement", "admission_id").distinct())
    committed = []
    while not wishes.isEmpty():
        first = wishes.groupBy("admission_id").agg(F.min("statement").alias("first"))
        led = wishes.join(first, "admission_id")
        winners = materialize(led.groupBy("statement").agg(F.bool_and(F.col("statement") == F.col("first")).alias("wins"))
                              .filter("wins").select("statement"))
        committed.append(winners)
        taken = wishes.join(winners, "statement", "left_semi").select("admission_id")
        losers = wishes.join(taken, "admission_id", "left_semi").select("statement").distinct()
        wishes = materialize(wishes.join(losers, "statement", "left_anti"))
    result = committed[0] if committed else wishes.select("statement")
    for more in committed[1:]:
        result = result.unionAll(more)
    return result


def post_bill_statements(t: Tables, out: str | None = None, run: str | None = None) -> DataFrame:
    """Insert submitted bills, one statement per channel and UTC day; returns what became of each statement.

    The first bill that breaks a rule refuses its statement, which then leaves nothing behind: its stays can be
    billed by a later one. With ``out``, the bills of committed statements are appended to billing.
    """
    if out:
        run = named_run(t.spark, out, "post_bill_statements", run, t.bill_submissions)
        t = t.continued(out, run)
    order = F.struct("submitted_at", "submission_id")
    subs = t.bill_submissions.withColumn("statement", F.struct(utc_date("submitted_at").alias("day"), "channel"))
    checked = check_bills(t, subs, t.billing.select("admission_id"))
    again = F.row_number().over(Window.partitionBy("statement", "admission_id").orderBy("submitted_at", "submission_id")) > 1
    bills = materialize(checked.withColumn("_free", F.col("_free") & ~again))
    sound = bills.groupBy("statement").agg(F.bool_and(broken_rule(F.col("_free")).isNull()).alias("sound")).filter("sound")
    committed = materialize(committed_statements(bills.join(sound, "statement", "left_semi")))
    posted = bills.join(committed, "statement", "left_semi")
    taken = posted.select("admission_id", F.col("statement").alias("taken"))  # one per stay at most
    reason = broken_rule(F.col("_free") & ~F.coalesce(F.col("taken") < F.col("statement"), F.lit(False)))
    judged = bills.join(taken, "admission_id", "left").withColumn("reason", reason)
    failed = F.min_by(F.struct("submission_id", "reason"), F.when(F.col("reason").isNotNull(), order))
    result = judged.groupBy("statement").agg(F.count(F.lit(1)).alias("bills"), failed.alias("failed"))
    if out:
        new = number_after(posted, max_id(t.billing, "bill_id"), [("submitted_at", False)], ["submission_id"], "bill_id")
        write_once(apply_defaults(new, "billing", BILLING_DEFAULTS), f"{out}/billing_appends", run=run)
    return result.select(
        "statement.channel", "statement.day", "bills",
        F.when(F.col("failed").isNull(), "committed").otherwise("refused").alias("status"),
        F.col("failed.submission_id").alias("failed_submission_id"), F.col("failed.reason").alias("reason"),
        F.when(F.col("failed.reason") == "guard", GUARD_MESSAGE).alias("message"))


def post_bill_statements_job(spark: SparkSession, root: str) -> DataFrame:
    return post_bill_statements(Tables(spark, root), out=scratch_dir(spark, "bill-statements"))
