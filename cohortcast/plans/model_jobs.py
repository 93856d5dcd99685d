"""Learned scores: eBox read propensity, score-based channel routing, opt-out risk.

All three score the members of the run's campaign base (both regions) on
``RUN_DATE`` and learn only from data before their cutoffs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import EBOX, PAPER
from cohortcast.operators import propensity as prop
from cohortcast.plans.campaign_jobs import CAMPAIGN, campaign_run

# Documents received before this instant train the read propensity; the three
# months after it are held out to check it.
READ_TRAIN_BEFORE = datetime(2026, 4, 1)
READ_HELD_OUT_END = datetime(2026, 7, 1)
# A cohort member is routed to the eBox when their read propensity reaches this.
ROUTING_THRESHOLD = 0.5
# Opt-out risk: features as of the training date, label = opt-out within the horizon.
OPT_OUT_TRAIN_AT = datetime(2025, 7, 15)
OPT_OUT_CHECK_AT = datetime(2026, 1, 15)
OPT_OUT_HORIZON_DAYS = 90


def _base_members(run) -> DataFrame:
    return run.base_all.select("member_id", "birth_ymd").dropDuplicates(["member_id"])


def ebox_read_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base member's chance of reading an inbox document, learned from earlier documents."""
    run = campaign_run(spark, data_dir)
    docs = prop.member_documents(run.tables.mailbox, CAMPAIGN)
    return prop.read_propensity(docs, _base_members(run), READ_TRAIN_BEFORE)


def read_propensity_check(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Held-out quality of ``ebox_read_propensity``: AUC, mean score and read rate."""
    run = campaign_run(spark, data_dir)
    docs = prop.member_documents(run.tables.mailbox, CAMPAIGN)
    scores = prop.read_propensity(docs, _base_members(run), READ_TRAIN_BEFORE)
    return prop.propensity_quality(scores, docs, READ_TRAIN_BEFORE, READ_HELD_OUT_END)


def propensity_channel_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort members routed to eBox or paper by a read propensity learned up to the run date.

    Output: region, member_id, p_read, channel.
    """
    run = campaign_run(spark, data_dir)
    cal = run.runs.first
    cutoff = datetime(cal.as_of.year, cal.as_of.month, cal.as_of.day)
    docs = prop.member_documents(run.tables.mailbox, CAMPAIGN)
    scores = prop.read_propensity(docs, _base_members(run), cutoff)
    cohort = run.cohort_all.select("region", "member_id")
    routed = cohort.join(scores, "member_id", "left")
    channel = F.when(F.col("p_read") >= ROUTING_THRESHOLD, F.lit(EBOX)).otherwise(F.lit(PAPER))
    return routed.select("region", "member_id", "p_read", channel.alias("channel"))


def opt_out_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base member's risk of opting out within 90 days, from their reminder history.

    Output: member_id, p_opt_out.
    """
    run = campaign_run(spark, data_dir)
    t = run.tables
    members = _base_members(run)
    everyone = (t.members.select(F.col("member_id"), "birth_ymd")
                .select(prop.canonical_id("member_id").alias("member_id"), "birth_ymd")
                .where(F.col("member_id").isNotNull()).dropDuplicates(["member_id"]))
    training = prop.opt_out_training_set(t.mailbox, t.signals, everyone, CAMPAIGN, OPT_OUT_TRAIN_AT,
                                         OPT_OUT_HORIZON_DAYS)
    model = prop.fit_opt_out_model(training)
    cal = run.runs.first
    now = datetime(cal.as_of.year, cal.as_of.month, cal.as_of.day)
    return prop.score_opt_out(model, prop.reminder_features(t.mailbox, CAMPAIGN, members, now))


def opt_out_risk_check(spark: SparkSession, data_dir: str) -> float:
    """Held-out AUC of the opt-out model: trained at one date, checked on a later one."""
    run = campaign_run(spark, data_dir)
    t = run.tables
    everyone = (t.members.select(prop.canonical_id("member_id").alias("member_id"), "birth_ymd")
                .where(F.col("member_id").isNotNull()).dropDuplicates(["member_id"]))
    model = prop.fit_opt_out_model(prop.opt_out_training_set(t.mailbox, t.signals, everyone, CAMPAIGN,
                                                             OPT_OUT_TRAIN_AT, OPT_OUT_HORIZON_DAYS))
    later = prop.opt_out_training_set(t.mailbox, t.signals, everyone, CAMPAIGN, OPT_OUT_CHECK_AT,
                                      OPT_OUT_HORIZON_DAYS)
    scored = model.transform(later)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    return float(BinaryClassificationEvaluator(labelCol="label").evaluate(scored))
