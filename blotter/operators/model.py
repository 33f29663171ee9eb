"""Arrest prediction for Chicago reports with a Spark ML pipeline.

Features are the offense type and description, the place description, the
beat and ward (categorical, one-hot with a bucket for unseen values), the
domestic flag, and the hour and weekday of the event.  The label is the
arrest flag, which is never a feature, nor is ``updated_on``.  Training
and scoring years are disjoint.  Indexers, encoders and logistic
regression all fit with distributed aggregates, so training scales with
the cluster; scoring is a row-wise transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import scratch_path

CATEGORICAL = ("primary_type", "description", "location_description", "beat", "ward_text",
               "hour_text", "weekday_text")
FORBIDDEN = ("arrest", "updated_on")
# Category given to a missing value (its own level, not a dropped row).
MISSING = "(missing)"


def features(rows: DataFrame) -> DataFrame:
    """Model inputs from organized Chicago rows (``timestamp`` parsed)."""
    ts = F.col("timestamp")
    return rows.select(
        "id", "case_number", F.year(ts).alias("yr"),
        F.col("arrest").cast("double").alias("label"),
        *[F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(MISSING)).otherwise(F.col(c)).alias(c)
          for c in ("primary_type", "description", "location_description", "beat")],
        F.coalesce(F.col("ward").cast("string"), F.lit(MISSING)).alias("ward_text"),
        F.hour(ts).cast("string").alias("hour_text"),
        (F.weekday(ts) + 1).cast("string").alias("weekday_text"),
        F.coalesce(F.col("domestic").cast("double"), F.lit(0.0)).alias("domestic_flag"),
        F.col("domestic").isNull().cast("double").alias("domestic_missing"))


def model_stages(max_iter: int = 50, reg: float = 0.001) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL]
                          + ["domestic_flag", "domestic_missing"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[*idx, enc, asm, lr])


def train(feats: DataFrame, last_train_year: int) -> PipelineModel:
    return model_stages().fit(feats.where(F.col("yr") <= last_train_year))


def score(model: PipelineModel, feats: DataFrame, first_year: int, last_year: int) -> DataFrame:
    scored = model.transform(feats.where(F.col("yr").between(first_year, last_year)))
    return scored.select("id", "case_number", "label",
                         vector_to_array("probability")[1].alias("p_arrest"))


def train_save_score(feats: DataFrame, model_path: str, last_train_year: int = 2019,
                     score_years: tuple[int, int] = (2020, 2022)) -> DataFrame:
    """Fit on years up to ``last_train_year``, save the fitted pipeline,
    reload it and score ``score_years``.

    Every stage of the pipeline reads the features anew, so they are stored
    once; otherwise each would repeat the work behind them."""
    spark, schema, stored = feats.sparkSession, feats.schema, scratch_path(feats.sparkSession, "features")
    feats.write.parquet(stored)
    feats = spark.read.schema(schema).parquet(stored)
    model = train(feats, last_train_year)
    model.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    return score(reloaded, feats, *score_years)


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of scored rows (``label``, ``p_arrest``)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_arrest", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored)
