"""Model of the probability of missing a scheduled transfer.

A logistic regression on the scheduled slack and on the difference in typical delay between the departing
and arriving routes: a tight transfer is safe if the departing route is the one that usually runs late.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, exp

from ridegauge.functions.scoring import transfer_risk_percent
from ridegauge.learning.model import (
    Model,
    fit_coefficients,
    clip_to_limit,
    outlier_limit,
    shrink_route_effect,
)
from ridegauge.session import create_literal_df
from ridegauge.storage.scratch import materialize, materialized

FEATURES = {
    "slack_minutes": "slack_seconds / 60",
    "usual_gain_minutes": "(to_usual_delay - from_usual_delay) / 60",
}

# One slack value per heuristic risk band. Each is a pseudo-observation of weight 1, which keeps the model
# close to the bands when the training data is sparse or has only one class.
PRIOR_SLACKS = (-90, 60, 210, 420)


def train(transfers: DataFrame, arrivals: DataFrame) -> Model:
    """Fit on weighted transfer outcomes and the observed arrivals for the same dates."""
    delay_model = Model({}, _compute_typical_delays(arrivals))
    group_cols = ["slack_seconds", "from_usual_delay", "to_usual_delay", "missed"]
    (slack_limit,) = transfers.agg(outlier_limit(col("slack_seconds"))).first()
    clipped = transfers.withColumn(
        "slack_seconds", clip_to_limit(col("slack_seconds"), slack_limit)
    )
    observations = (
        _with_typical_delays(clipped, delay_model)
        .groupBy(group_cols)
        .agg(F.sum("weight").alias("weight"))
    )
    prior = (
        create_literal_df(
            transfers.sparkSession,
            [(slack,) for slack in PRIOR_SLACKS],
            "slack_seconds bigint",
        )
        .withColumn("risk", transfer_risk_percent("slack_seconds") / 100)
        .selectExpr(
            "slack_seconds", "0D", "0D", "stack(2, true, risk, false, 1 - risk)"
        )
    )
    labelled = observations.union(prior).withColumn(
        "label", col("missed").cast("double")
    )
    with materialized(labelled.hint("rebalance"), "examples") as examples:
        coefficients = fit_coefficients(
            LogisticRegression(weightCol="weight"), examples, FEATURES
        )
    return Model(coefficients, delay_model.route_effects)


def with_miss_probability(connections: DataFrame, model: Model) -> DataFrame:
    """Add ``miss_probability`` to a DataFrame with ``route_id``, ``to_route_id`` and ``slack_seconds`` columns."""
    probability = 1 / (1 + exp(-model.weighted_sum(FEATURES)))
    return _with_typical_delays(connections, model).select(
        *connections.columns, probability.alias("miss_probability")
    )


def _compute_typical_delays(arrivals: DataFrame) -> DataFrame:
    (delay_limit,) = arrivals.agg(outlier_limit(col("delay_seconds"))).first()
    mean_delay = avg(clip_to_limit(col("delay_seconds"), delay_limit))
    (network_mean,) = arrivals.agg(mean_delay).first()
    route_effects = arrivals.groupBy("route_id").agg(
        shrink_route_effect(mean_delay - network_mean, count_distinct("trip_id")).alias(
            "value"
        )
    )
    return materialize(route_effects, "usual-delays")


def _with_typical_delays(connections: DataFrame, model: Model) -> DataFrame:
    with_from_delay = model.with_route_effect(
        connections, "route_id", "from_usual_delay", "slack_seconds"
    )
    return model.with_route_effect(
        with_from_delay, "to_route_id", "to_usual_delay", "slack_seconds"
    )
