"""The risk that a patient returns within 30 days of a discharge, learned from earlier years' stays."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.storage import materialize, new_attempt, scratch_dir
from wardline.sources.tables import Tables

DAYS = 30
#: Learning ends 30 days before the year does, so that every outcome it uses is known by then.
LEARN_TO = "2023-12-01"
SCORE_FROM, SCORE_TO = "2024-01-01", "2024-12-01"
LABELS = ["admission_type", "medical_condition", "test_results"]
NUMBERS = ["age", "stay_length", "earlier_stays", "days_since_last"]
#: No stay is given a chance nearer to 0 or 1 than this.
CERTAIN = 0.001


def discharges(t: Tables) -> DataFrame:
    """Ended stays with what was known at discharge and whether the patient's next stay began within ``DAYS`` days."""
    order = Window.partitionBy("patient_id").orderBy("admission_date", "admission_id")
    stays = t.stays.join(t.patients.select("patient_id", "dob"), "patient_id").withColumns({
        "next": F.lead("admission_date").over(order), "last": F.lag("discharge_date").over(order),
        "earlier_stays": (F.row_number().over(order) - 1).cast("double")})
    return stays.filter(F.col("discharge_date").isNotNull()).select(
        "admission_id", "discharge_date",
        F.coalesce(F.datediff("next", "discharge_date") <= DAYS, F.lit(False)).alias("readmitted"),
        (F.datediff("discharge_date", "dob") / 365.25).cast("double").alias("age"),
        F.datediff("discharge_date", "admission_date").cast("double").alias("stay_length"), "earlier_stays",
        # a first stay counts as one long after the last
        F.coalesce(F.datediff("admission_date", "last"), F.lit(10_000)).cast("double").alias("days_since_last"),
        *[F.coalesce(F.lower(F.rtrim(c)), F.lit("")).alias(c) for c in LABELS])


def learn_readmission_risk(past: DataFrame) -> PipelineModel:
    """A random forest over ``past`` discharges, no deeper than cross-validation shows to help.

    Depth 0 gives everyone the same chance, so stays that nothing tells apart aren't told apart. Labels are replaced by the
    readmitted share of their stays, drawn towards the share of all where stays are few.
    """
    past = materialize(past.withColumn("label", F.col("readmitted").cast("double")))
    index = [f"{c}_index" for c in LABELS]
    shares = [f"{c}_share" for c in LABELS]
    forest = RandomForestClassifier(numTrees=40, minInstancesPerNode=10, subsamplingRate=0.7, featureSubsetStrategy="all", seed=1)
    steps = Pipeline(stages=[
        StringIndexer(inputCols=LABELS, outputCols=index, handleInvalid="keep"),
        TargetEncoder(inputCols=index, outputCols=shares, targetType="binary", smoothing=20.0, handleInvalid="keep"),
        # as plain numbers, so that trees don't take each share for a label of its own
        SQLTransformer(statement=f"SELECT *, {', '.join(f'{c} + 0.0D AS {c}_of_stays' for c in shares)} FROM __THIS__"),
        Imputer(inputCols=["age"], outputCols=["age"], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_of_stays" for c in shares] + NUMBERS, outputCol="features"), forest])
    classes, rows = past.agg(F.count_distinct("label"), F.count(F.lit(1))).first()
    if classes < 2 or rows < 100:  # too little to compare depths with
        return steps.copy({forest.maxDepth: 0}).fit(past)
    depths = ParamGridBuilder().addGrid(forest.maxDepth, [0, 5]).build()
    loss = MulticlassClassificationEvaluator(metricName="logLoss", eps=CERTAIN)
    return CrossValidator(estimator=steps, estimatorParamMaps=depths, evaluator=loss, numFolds=3, seed=1).fit(past).bestModel


def score_discharges(model: PipelineModel, stays: DataFrame) -> DataFrame:
    """``admission_id``, ``readmitted`` and ``risk`` of discharges, by a learned or reloaded model."""
    scored = model.transform(stays).withColumn("chances", vector_to_array("probability"))
    chance = F.coalesce(F.get("chances", F.lit(1)), F.lit(0.0))
    return scored.select("admission_id", "readmitted", F.least(F.greatest(chance, F.lit(CERTAIN)), F.lit(1 - CERTAIN)).alias("risk"))


def readmission_risk(t: Tables, out: str) -> DataFrame:
    """Score the discharges of 2024 by a model of those before, which is saved in a new folder under ``{out}/model``.

    Load it again with ``PipelineModel.load`` and give it later ``discharges``.
    """
    stays = materialize(discharges(t))
    past = stays.filter(F.col("discharge_date") <= LEARN_TO)
    scored = stays.filter(F.col("discharge_date").between(SCORE_FROM, SCORE_TO))
    if past.isEmpty():
        return scored.select("admission_id", "readmitted", F.lit(0.5).alias("risk"))
    model = learn_readmission_risk(past)
    model.save(new_attempt(f"{out}/model"))
    return score_discharges(model, scored)


def readmission_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return readmission_risk(Tables(spark, root), scratch_dir(spark, "readmission-risk"))
