"""Sets of treatments often given within one stay, as candidates for bundled prices."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import money_mean, pct
from wardline.operators.storage import materialize
from wardline.sources.tables import Tables

#: A bundle is in at least one of so many stays: 0.2%.
ONE_IN = 500


def treatment_bundles(t: Tables, one_in: int = ONE_IN) -> DataFrame:
    """Every set of two or more treatments that at least one in ``one_in`` treated stays contain, with its mean cost.

    FP-growth finds the sets. Their costs come from the stays' different selections of treatments, which are far
    fewer than the stays: each holds its number of stays and what these paid per treatment, and meets only
    the sets whose rarest treatment it has.
    """
    given = t.treats.groupBy("admission_id", "treatment_name").agg(F.sum("treatment_cost").alias("cost"))
    stays = materialize(given.groupBy("admission_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("treatment_name").alias("name"), "cost"))).alias("items"))
        .select(F.col("items.name").alias("names"), "items"))
    total = stays.count()
    least = -(-total // one_in)
    # half a stay below the limit, so that rounding can't move it
    found = (FPGrowth(itemsCol="names", minSupport=max(least - 0.5, 0) / max(total, 1))
             .fit(stays.select("names")).freqItemsets)
    found = materialize(found.select("items", "freq"))
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("name"), F.col("freq").alias("of"))
    sets = found.filter(F.size("items") > 1).select(F.array_sort("items").alias("bundle"), F.col("freq").alias("stays"))
    rarest = (sets.select("bundle", "stays", F.explode("bundle").alias("name")).join(single, "name")
              .groupBy("bundle", "stays").agg(F.min_by("name", F.struct("of", "name")).alias("name")))
    paid = stays.select("names", F.explode("items").alias("item")).groupBy("names", "item.name").agg(F.sum("item.cost").alias("cost"))
    selections = paid.groupBy("names").agg(F.map_from_entries(F.collect_list(F.struct("name", "cost"))).alias("paid"))
    cost = F.aggregate(F.transform("bundle", lambda name: F.col("paid")[name]),
                       F.lit(0).cast("decimal(38,2)"), lambda a, b: (a + b).cast("decimal(38,2)"))
    priced = (selections.select("names", "paid", F.explode("names").alias("name")).join(rarest, "name")
              .filter(F.size(F.array_except("bundle", "names")) == 0)
              .groupBy("bundle", "stays").agg(F.sum(cost).alias("cost")))
    return priced.select(F.array_join("bundle", " + ").alias("bundle"), F.size("bundle").alias("treatments"), "stays",
                         pct(F.col("stays"), F.lit(total), 2).cast("decimal(5,2)").alias("support_pct"),
                         money_mean(F.col("cost"), F.col("stays")).cast("decimal(16,2)").alias("avg_cost"))


def treatment_bundles_job(spark: SparkSession, root: str) -> DataFrame:
    return treatment_bundles(Tables(spark, root))
