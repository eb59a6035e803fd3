"""Learning the chance that a detection is a false alarm from analysts' verdicts.

Labels come from each detection's latest usable review: 1 for
``false_alarm``, 0 for ``confirmed`` or ``wrong_item``.  Features use only
the detection's own columns: the words of its item name, the UTC hour and
weekday of its timestamp, its camera and its location, hashed into one
sparse vector.  The whole pipeline, feature derivation included, is a Spark
ML ``PipelineModel``, so the saved model scores new detections as they are.
Detections whose id is divisible by 5 are held out of training and give the
reported area under the ROC curve.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ms_to_day
from ..operators import dedup
from ..operators import reviews as rv
from ..schemas import DETECTED_AT, DETECTION_ID, DETECTION_KEY, LOCATION_ID
from ..session import work_path
from ..sources.tables import read_detections, read_reviews

HOLDOUT_MODULUS = 5
HASH_FEATURES = 1 << 18

# Tokens of a detection: item words, hour and weekday (UTC), camera and location.
TOKENS_SQL = """SELECT *, concat(
    filter(split(lower(item_name), '\\\\s+'), w -> w != ''),
    array(concat('hour=', CAST(pmod(timestamp_detected, 86400000) DIV 3600000 AS STRING)),
          concat('weekday=', CAST(pmod(timestamp_detected DIV 86400000, 7) AS STRING)),
          concat('camera=', CAST(video_camera_oid AS STRING)),
          concat('location=', CAST(geographical_location_oid AS STRING)))
  ) AS tokens
FROM __THIS__"""


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def labeled_survivors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(survivors, survivors with a label and a held-out flag), each computed once and kept for training and scoring."""
    surv = _kept(dedup.dedup_detections(read_detections(spark, folder)), "survivors")
    latest = rv.latest_usable_review(read_reviews(spark, folder)).select(
        *DETECTION_KEY, (F.col("verdict") == "false_alarm").cast("double").alias("label"))
    labeled = surv.join(latest, DETECTION_KEY, "inner").withColumn(
        "held_out", F.pmod(F.col(DETECTION_ID), F.lit(HOLDOUT_MODULUS)) == 0)
    return surv, _kept(labeled, "labeled-survivors")


def build_pipeline() -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=TOKENS_SQL),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.02, maxIter=100),
    ])


def train_false_alarm_model(spark: SparkSession, folder: str, model_path: str) -> tuple[PipelineModel, float]:
    """Fit on labeled survivors outside the held-out set, save, and return (model, held-out AUC)."""
    return train_on(labeled_survivors(spark, folder)[1], model_path)


def train_on(labeled: DataFrame, model_path: str) -> tuple[PipelineModel, float]:
    """``train_false_alarm_model`` for survivors that are labeled already."""
    model = build_pipeline().fit(labeled.where(~F.col("held_out")))
    model.write().overwrite().save(model_path)
    scored = model.transform(labeled.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    labeled.sparkSession.createDataFrame([(float(auc),)], "held_out_auc double").write.mode("overwrite").parquet(
        model_path.rstrip("/") + "_metrics")
    return model, auc


def score(model: PipelineModel, detections: DataFrame) -> DataFrame:
    """p_false_alarm for every detection row given."""
    out = model.transform(detections)
    return out.select(*DETECTION_KEY, vector_to_array("probability")[1].alias("p_false_alarm"))


def false_alarm_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a folder's reviewed detections, save the model, and score every survivor."""
    surv, labeled = labeled_survivors(spark, folder)
    model, _ = train_on(labeled, work_path(spark, "false-alarm-model"))
    return score(model, surv)


def review_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and UTC day: unreviewed survivors and how many of them are likely false alarms.

    The model is trained as in ``false_alarm_model`` and scores only
    survivors without any review row; ``expected_false_alarms`` sums their
    scores, so analysts can start where confirmed work is most likely.
    """
    surv, labeled = labeled_survivors(spark, folder)
    model, _ = train_on(labeled, work_path(spark, "false-alarm-model"))
    reviewed = read_reviews(spark, folder).select(*DETECTION_KEY).distinct()
    open_ = surv.join(reviewed, DETECTION_KEY, "left_anti")
    scored = model.transform(open_).select(
        LOCATION_ID, ms_to_day(DETECTED_AT).alias("detection_day"),
        vector_to_array("probability")[1].alias("__p"))
    return scored.groupBy(LOCATION_ID, "detection_day").agg(
        F.count(F.lit(1)).alias("unreviewed"),
        F.sum("__p").alias("expected_false_alarms"),
    )
