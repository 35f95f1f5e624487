"""Data-driven attribution and propensity jobs over the event log.

These results have no single fixed form; the tests check them against
brute-force computations on small made-up logs and, for the propensity
model, against held-out accuracy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clickcredit.operators import channel_models as M
from clickcredit.operators import propensity as P
from clickcredit.operators import sessions as S
from clickcredit.plans.common import staged_by_bucket, staged_events

LOG = logging.getLogger(__name__)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removal-effect credit per channel from a first-order model of all user journeys."""
    staged = staged_events(spark, data_dir)
    touches = S.channel_touches(staged).distinct()
    transitions = M.journey_transitions(touches, S.conversions(staged))
    return M.markov_credit(transitions)


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley share of each conversion's revenue for each channel on its eligible path."""
    staged = staged_events(spark, data_dir)
    return M.shapley_credit(M.eligible_channel_sets(S.channel_touches(staged), S.conversions(staged)))


def conversion_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session scored with the probability that its user converts within 30 days."""
    staged = staged_by_bucket(spark, data_dir)
    features = P.session_features(S.sessionize_detail(staged))
    labelled = P.label_sessions(features, S.conversions(staged))
    scores, auc = P.fit_and_score(labelled)
    LOG.info("conversion propensity: holdout AUC %.3f", auc)
    return scores
