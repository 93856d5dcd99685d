"""Learned reading and opt-out scores for channel planning.

Read propensity: each member's chance of reading an inbox document, from
their own past documents shrunk toward the population's rate (a beta-binomial
estimate; documents of other kinds count at a lower weight, and members with
little history stay near the average). Everything is a per-member aggregation
over the mailbox; the score table is one row per member.

Opt-out risk: a logistic regression (Spark ML) on per-member features of the
reminders they received, trained on reminders before a cutoff with the label
"opted out within the follow-up window after that reminder".
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.config import CampaignSettings
from cohortcast.functions.ids import canonical_id, opt_out_key
from cohortcast.functions.periods import ts_lit

MICROS_PER_DAY = 86_400_000_000


def member_documents(mailbox: DataFrame, settings: CampaignSettings) -> DataFrame:
    """Distinct documents with a readable recipient and read flag, marked when they are labelled documents.

    Labelled documents are the organisation's delivered inbox documents, the
    ones whose reading the score predicts. Output: document_id, member_id,
    received_ts, is_read, labelled.
    """
    labelled = ((F.col("org") == settings.org) & (F.col("channel") == settings.inbox_channel)
                & (F.col("notify_status") == "DELIVERED"))
    docs = (mailbox.select("document_id", canonical_id("recipient_id").alias("member_id"), "received_ts",
                           "is_read", F.coalesce(labelled, F.lit(False)).alias("labelled"))
            .distinct())
    return docs.where(F.col("member_id").isNotNull() & F.col("is_read").isin(0, 1))


def read_propensity(docs: DataFrame, members: DataFrame, train_before: datetime,
                    other_weight: float = 0.5, prior_weight: float = 2.0, band_weight: float = 20.0) -> DataFrame:
    """Score every member of ``members`` (member_id, birth_ymd) from documents received before ``train_before``.

    ``docs`` as from ``member_documents``. A member's labelled documents count
    fully, their other documents (other organisations, channels or outcomes)
    with ``other_weight``, and ``prior_weight`` documents at the labelled read
    rate of their ten-year age band pull members with little history toward it:

        p_read = (reads + other_weight * other_reads + prior_weight * band_rate)
                 / (documents + other_weight * other_documents + prior_weight)

    A band's rate is itself shrunk toward the overall rate by ``band_weight``
    documents; a member without a birth date gets the overall rate. Output:
    member_id, p_read (in [0, 1], never NULL).
    """
    train = docs.where(F.col("received_ts") < ts_lit(train_before))
    people = members.select("member_id", "birth_ymd").dropDuplicates(["member_id"])
    band = F.floor((F.lit(train_before.year) - F.floor(F.col("birth_ymd") / 10000)) / 10)
    people = people.select("member_id", band.alias("band"))
    w = F.when(F.col("labelled"), F.lit(1.0)).otherwise(F.lit(other_weight))
    per_member = (train.groupBy("member_id")
                  .agg(F.sum(w).alias("w_docs"), F.sum(w * F.col("is_read")).alias("w_reads"),
                       F.sum(F.when(F.col("labelled"), 1.0).otherwise(0.0)).alias("l_docs"),
                       F.sum(F.when(F.col("labelled"), F.col("is_read")).otherwise(0)).alias("l_reads")))
    overall = per_member.agg((F.sum("l_reads") / F.sum("l_docs")).alias("rate")).first()
    rate = float(overall["rate"]) if overall and overall["rate"] is not None else 0.0
    scored = people.join(per_member, "member_id", "left")
    # One row per age band: a table whose size is bounded by the range of ages.
    bands = (scored.where(F.col("band").isNotNull()).groupBy("band")
             .agg(((F.sum(F.coalesce("l_reads", F.lit(0))) + F.lit(band_weight * rate))
                   / (F.sum(F.coalesce("l_docs", F.lit(0.0))) + F.lit(band_weight))).alias("band_rate")))
    scored = scored.join(F.broadcast(bands), "band", "left")
    prior = F.coalesce(F.col("band_rate"), F.lit(rate))
    p = ((F.coalesce("w_reads", F.lit(0.0)) + F.lit(prior_weight) * prior)
         / (F.coalesce("w_docs", F.lit(0.0)) + F.lit(prior_weight)))
    return scored.select("member_id", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p_read"))


def propensity_quality(scores: DataFrame, docs: DataFrame, start: datetime, end: datetime) -> dict[str, float]:
    """Held-out check on documents received in [start, end) by scored members.

    Returns the area under the ROC curve of each document's member score
    against is_read, the document-weighted mean score and the read rate.
    """
    held = (docs.where((F.col("received_ts") >= ts_lit(start)) & (F.col("received_ts") < ts_lit(end))
                       & F.col("labelled"))
            .join(scores, "member_id", "inner")
            .select(F.col("p_read").alias("score"), F.col("is_read").cast("double").alias("label")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    means = held.agg(F.avg("score").alias("mean_score"), F.avg("label").alias("read_rate"),
                     F.count(F.lit(1)).alias("documents")).first()
    return {"auc": float(auc), "mean_score": float(means["mean_score"] or 0.0),
            "read_rate": float(means["read_rate"] or 0.0), "documents": int(means["documents"])}


# -- opt-out risk ------------------------------------------------------------------

OPT_OUT_FEATURES = ("reminders", "unread_share", "read_share", "days_since_last", "age")


def opt_out_events(signals: DataFrame, settings: CampaignSettings) -> DataFrame:
    """Each member key's first active opt-out: member_id, opted_at."""
    return (signals.where((F.col("signal_id") == settings.opt_out_signal) & (F.col("inactive") == 0))
            .select(opt_out_key("target_id").alias("member_id"), "created_ts")
            .groupBy("member_id").agg(F.min("created_ts").alias("opted_at")))


def reminder_features(mailbox: DataFrame, settings: CampaignSettings, members: DataFrame,
                      as_of: datetime, lookback_days: int = 365) -> DataFrame:
    """Per member, features of the campaign reminders received in the year before ``as_of``.

    ``members``: member_id, birth_ymd. Output: member_id and OPT_OUT_FEATURES.
    """
    since = as_of - timedelta(days=lookback_days)
    rem = (mailbox.where((F.col("org") == settings.org) & F.col("doc_name").startswith(settings.reminder_prefix)
                         & (F.col("received_ts") >= ts_lit(since)) & (F.col("received_ts") < ts_lit(as_of)))
           .select("document_id", canonical_id("recipient_id").alias("member_id"), "received_ts", "is_read")
           .distinct().where(F.col("member_id").isNotNull()))
    per = (rem.groupBy("member_id")
           .agg(F.count(F.lit(1)).alias("reminders"),
                F.avg(F.when(F.col("is_read") == 0, 1.0).otherwise(0.0)).alias("unread_share"),
                F.avg(F.when(F.col("is_read") == 1, 1.0).otherwise(0.0)).alias("read_share"),
                F.max("received_ts").alias("last")))
    base = members.select("member_id", "birth_ymd").join(per, "member_id", "left")
    age = F.lit(as_of.year) - F.floor(F.col("birth_ymd") / 10000)
    days = F.timestamp_diff("DAY", F.col("last"), ts_lit(as_of))
    return base.select(
        "member_id",
        F.coalesce("reminders", F.lit(0)).cast("double").alias("reminders"),
        F.coalesce("unread_share", F.lit(0.0)).alias("unread_share"),
        F.coalesce("read_share", F.lit(0.0)).alias("read_share"),
        F.coalesce(days.cast("double"), F.lit(float(lookback_days))).alias("days_since_last"),
        F.coalesce(age.cast("double"), F.lit(60.0)).alias("age"))


def opt_out_training_set(mailbox: DataFrame, signals: DataFrame, members: DataFrame, settings: CampaignSettings,
                         as_of: datetime, horizon_days: int = 90) -> DataFrame:
    """Members not opted out at ``as_of``, their features then, and label 1 if they opt out within the horizon."""
    events = opt_out_events(signals, settings)
    feats = reminder_features(mailbox, settings, members, as_of)
    joined = feats.join(events, "member_id", "left")
    still_in = F.col("opted_at").isNull() | (F.col("opted_at") >= ts_lit(as_of))
    label = (F.col("opted_at").isNotNull() & (F.col("opted_at") < ts_lit(as_of + timedelta(days=horizon_days))))
    return joined.where(still_in).select("member_id", *OPT_OUT_FEATURES, label.cast("double").alias("label"))


def fit_opt_out_model(training: DataFrame):
    """Logistic regression on OPT_OUT_FEATURES (Spark ML, trained in parallel)."""
    assembler = VectorAssembler(inputCols=list(OPT_OUT_FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               standardization=True)
    return Pipeline(stages=[assembler, model]).fit(training)


def score_opt_out(model, features: DataFrame) -> DataFrame:
    """member_id, p_opt_out from a fitted opt-out model."""
    scored = model.transform(features)
    return scored.select("member_id", vector_to_array(F.col("probability"))[1].alias("p_opt_out"))
