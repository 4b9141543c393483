"""Cancellation risk of upcoming bookings, learned from past outcomes.

A logistic regression (Spark MLlib, trained with distributed tree
aggregation) over features every booking carries when it is entered: lead
time, party size, visit hour and weekday, month, site, room, coupon and
promotion use and how much was paid up front, by the first export that holds
the booking: later ones may already show the refund. Past bookings (visit
before ``as_of``) with a known status are the training rows; bookings visiting
from ``as_of`` on that still stand are scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import dec, ntz, wall_clock_micros

CATEGORICAL = ["location", "escape_room"]
# Category value standing for a missing room or site.
MISSING = "(none)"
NUMERIC = [
    "lead_days",
    "participants_f",
    "hour_f",
    "weekday_f",
    "month_f",
    "has_coupon",
    "has_promotion",
    "paid_share",
    "is_deposit",
    "unpaid",
]


def with_first_payment(clean_bookings: DataFrame, exports: DataFrame) -> DataFrame:
    """Current bookings with the net and paid amounts of their first export."""
    first = exports.groupBy("booking_number").agg(
        F.min(F.struct("exported_at", "total_net", "total_paid")).alias("_first")
    )
    joined = clean_bookings.drop("total_net", "total_paid").join(first, "booking_number")
    return joined.select("*", "_first.total_net", "_first.total_paid").drop("_first")


def is_canceled(rules: VenueRules = RULES) -> Column:
    """Whether the status says cancelled, in any letter case and either spelling; false when unknown."""
    spellings = [rules.canceled_status, "cancelled"]
    return F.coalesce(F.lower("status").isin(*spellings), F.lit(False))


def risk_features(clean_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Model features of each booking, known when the booking is entered."""
    lead_hours = (wall_clock_micros("start_time") - wall_clock_micros("created")) / 3_600_000_000.0
    paid, net = F.col("total_paid"), F.col("total_net")
    deposits = [dec(v) for v in rules.exempt_paid if v > 0]
    return clean_bookings.select(
        "booking_number",
        "start_time",
        F.coalesce(F.col("escape_room"), F.lit(MISSING)).alias("escape_room"),
        F.coalesce(F.col("location"), F.lit(MISSING)).alias("location"),
        "status",
        F.coalesce(lead_hours / 24.0, F.lit(0.0)).alias("lead_days"),
        F.coalesce(F.col("participants").cast("double"), F.lit(0.0)).alias("participants_f"),
        F.coalesce(F.hour("start_time").cast("double"), F.lit(0.0)).alias("hour_f"),
        F.coalesce(F.weekday("start_time").cast("double"), F.lit(0.0)).alias("weekday_f"),
        F.coalesce(F.month("start_time").cast("double"), F.lit(0.0)).alias("month_f"),
        F.col("coupons").isNotNull().cast("double").alias("has_coupon"),
        F.col("promotion").isNotNull().cast("double").alias("has_promotion"),
        F.coalesce(F.try_divide(paid.cast("double"), net.cast("double")), F.lit(0.0)).alias("paid_share"),
        F.coalesce(paid.isin(*deposits), F.lit(False)).cast("double").alias("is_deposit"),
        F.coalesce(paid == F.lit(0), F.lit(True)).cast("double").alias("unpaid"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def training_rows(features: DataFrame, as_of: dt.datetime, rules: VenueRules = RULES) -> DataFrame:
    """Past bookings with a known status, labelled 1 when cancelled."""
    return features.filter((F.col("start_time") < ntz(as_of)) & F.col("status").isNotNull()).withColumn(
        "label", is_canceled(rules).cast("double")
    )


def fit_cancellation_model(training: DataFrame) -> PipelineModel:
    """Fit the feature pipeline and logistic regression on labelled rows."""
    return _pipeline().fit(training)


def holdout_auc(features: DataFrame, as_of: dt.datetime, rules: VenueRules = RULES) -> float:
    """Area under the ROC curve on the latest 20% of past visits, trained on those before."""
    rows = training_rows(features, as_of, rules)
    visit = wall_clock_micros("start_time")
    cut = rows.agg(F.percentile_approx(visit, 0.8)).first()[0]
    model = fit_cancellation_model(rows.filter(visit < cut))
    test = rows.filter(visit >= cut)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return float(evaluator.evaluate(model.transform(test)))


def cancellation_risk_scores(
    clean_bookings: DataFrame,
    exports: DataFrame,
    as_of: dt.datetime | None = None,
    rules: VenueRules = RULES,
) -> DataFrame:
    """Probability of cancellation for each standing booking visiting from ``as_of`` on.

    ``as_of`` defaults to the end of the analysed span. ``risk_band`` cuts
    the probability at 0.1 and 0.3 into low, medium and high.
    """
    as_of = as_of or rules.span_end
    features = risk_features(with_first_payment(clean_bookings, exports), rules)
    model = fit_cancellation_model(training_rows(features, as_of, rules))
    upcoming = features.filter((F.col("start_time") >= ntz(as_of)) & ~is_canceled(rules))
    scored = model.transform(upcoming)
    risk = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        "booking_number",
        "start_time",
        F.when(F.col("escape_room") != MISSING, F.col("escape_room")).alias("escape_room"),
        F.when(F.col("location") != MISSING, F.col("location")).alias("location"),
        risk.alias("risk"),
        F.when(risk >= 0.3, F.lit("high")).when(risk >= 0.1, F.lit("medium")).otherwise(F.lit("low")).alias(
            "risk_band"
        ),
    )
