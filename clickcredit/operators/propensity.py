"""Conversion propensity per session.

Each session (a user's session number, from the sessionized staged events)
is described by what happened in it: events by kind, touches and distinct
channels, its length, when it started, how many sessions the user had before,
and the channel of its first touch. Purchases themselves are left out of the
features. The label says whether the user converted within 30 days of the
session's start (at or after it), found with a bucketed "next conversion at
or after" lookup rather than a join of sessions to conversions.

A logistic regression (Spark ML, trained on the executors) is fitted on the
sessions of about 80% of users, chosen by a hash of the user id so a user's
sessions are never split between training and holdout; every session is
then scored, and the holdout area under the ROC curve measures the model.

Sessions without a user or a start time are scored too. Whether their user
converts later can't be known, so their label is NULL and their split is
"unlabelled": they take no part in training or in the measurement.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions import columns as C
from clickcredit.operators import sequences
from clickcredit.session import new_run_dir

USER = "user_pseudo_id"
HORIZON_DAYS = 30
TRAIN_FRACTION = 0.8
# Event names counted as features; any other non-purchase event counts as "other".
EVENT_KINDS = ("page_view", "scroll", "user_engagement", "session_start", "view_item", "add_to_cart", "begin_checkout")
NUMERIC = (
    ["events", "touches", "channels", "minutes", "start_hour", "start_weekday", "prior_sessions", "other_events"]
    + [f"n_{k}" for k in EVENT_KINDS]
)


def _is_known() -> F.Column:
    return F.col(USER).isNotNull() & F.col("session_start").isNotNull()


def session_features(sessions: DataFrame) -> DataFrame:
    """One row per (user, session): features of what happened in it.

    NULL users form one group, as in the session numbers. A missing time counts as the middle of
    the day and of the week, and a session without a user or a time as one with none before it.
    """
    ev = sessions.withColumn("_channel", C.channel("source", "medium"))
    not_purchase = ~C.is_conversion("event_name")
    first_touch = F.min(
        F.when(
            F.col("source").isNotNull(),
            F.struct(F.col("event_at").alias("t"), F.coalesce("_channel", F.lit("(unlabelled)")).alias("c")),
        )
    )
    agg = ev.groupBy(USER, "session_number").agg(
        F.min("event_at").alias("session_start"),
        F.max("event_at").alias("_end"),
        F.count_if(not_purchase).alias("events"),
        F.count_if(F.col("source").isNotNull()).alias("touches"),
        F.count_distinct("_channel").alias("channels"),
        first_touch.alias("_first"),
        *[F.count_if(F.col("event_name") == F.lit(k)).alias(f"n_{k}") for k in EVENT_KINDS],
        F.count_if(not_purchase & ~F.col("event_name").isin(*EVENT_KINDS)).alias("other_events"),
    )
    start = F.col("session_start")
    return agg.select(
        USER,
        "session_number",
        "session_start",
        *[F.col(c).cast("double").alias(c) for c in ["events", "touches", "channels", "other_events"]],
        *[F.col(f"n_{k}").cast("double").alias(f"n_{k}") for k in EVENT_KINDS],
        F.coalesce((C.micros("_end") - C.micros(start)) / F.lit(float(C.MINUTE_US)), F.lit(0.0)).alias("minutes"),
        F.coalesce((C.floor_div(C.micros(start), C.HOUR_US) % 24).cast("double"), F.lit(12.0)).alias("start_hour"),
        F.coalesce(F.dayofweek(C.utc_date(start)).cast("double"), F.lit(4.0)).alias("start_weekday"),
        F.when(_is_known(), F.col("session_number") - F.lit(1)).otherwise(F.lit(0)).cast("double").alias("prior_sessions"),
        F.coalesce(F.col("_first.c"), F.lit("(no touch)")).alias("first_channel"),
    )


def label_sessions(features: DataFrame, conversions: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``converted``: 1.0 when the user converts within ``horizon_days`` of the session start,
    NULL when the user or the start is missing."""
    targets = conversions.where(F.col(USER).isNotNull() & F.col("conversion_at").isNotNull()).select(
        USER, C.micros("conversion_at").alias("t")
    )
    # The lookup drops rows without a time; the label of these doesn't depend on what it finds.
    queries = features.withColumn("t", F.coalesce(C.micros("session_start"), F.lit(0)))
    found = sequences.next_at_or_after(targets, queries, USER)
    within = F.col("next_t").isNotNull() & (F.col("next_t") - F.col("t") < F.lit(horizon_days * C.DAY_US))
    return found.withColumn("converted", F.when(_is_known(), within.cast("double"))).drop("t", "next_t")


def _in_training(user: str) -> F.Column:
    unit = (F.xxhash64(F.col(user)) / F.lit(float(2**64))) + F.lit(0.5)
    return unit < F.lit(TRAIN_FRACTION)


def fit_and_score(labelled: DataFrame, max_iter: int = 50) -> tuple[DataFrame, float]:
    """Fit on the training users, score every session; return (scores, holdout AUC).

    Fitting, measuring and scoring read the sessions several times, so these are stored first.
    """
    split = F.when(F.col("converted").isNull(), "unlabelled").when(_in_training(USER), "train").otherwise("holdout")
    path = f"{new_run_dir(labelled.sparkSession, 'propensity')}/sessions"
    labelled.withColumn("split", split).write.parquet(path)
    data = labelled.sparkSession.read.parquet(path)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="first_channel", outputCol="_channel_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_channel_idx"], outputCols=["_channel_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=list(NUMERIC) + ["_channel_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="converted", maxIter=max_iter, regParam=0.01),
        ]
    )
    fitted = pipeline.fit(data.where(F.col("split") == F.lit("train")))
    # Score with a copy of the regression that does not carry its training summary,
    # which holds the session and need not travel with the scoring tasks.
    model = PipelineModel(stages=fitted.stages[:-1] + [fitted.stages[-1].copy()])
    scored = model.transform(data)
    auc = BinaryClassificationEvaluator(labelCol="converted", rawPredictionCol="rawPrediction").evaluate(
        scored.where(F.col("split") == F.lit("holdout"))
    )
    out = scored.select(
        USER,
        "session_number",
        "session_start",
        "first_channel",
        "converted",
        vector_to_array("probability")[1].alias("propensity"),
        "split",
    )
    return out, auc
