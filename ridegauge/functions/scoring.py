"""Reliability scoring formulas and all their weights, thresholds and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, when

# Weights of the five timetable signals in the static score.
CONNECTIVITY_WEIGHT = 0.25
FREQUENCY_WEIGHT = 0.125
MINIMUM_SERVICE_WEIGHT = 0.125
TRANSFER_WEIGHT = 0.25
SPACING_WEIGHT = 0.25

# Defaults for routes without transfers or without measurable headways.
DEFAULT_TRANSFER_RISK = 0.5
DEFAULT_VARIABILITY = 1.0

# Rider-facing explanations as (label, SQL condition) pairs, in display order.
ROUTE_LABELS = (
    ("strong stop connectivity", "avg_stop_connectivity > 5"),
    ("frequent scheduled service", "avg_trips_per_hour > 6"),
    ("strong minimum service level", "min_trips_per_hour > 2"),
    ("lower scheduled transfer risk", "avg_transfer_risk < 0.4"),
    ("more even vehicle spacing", "headway_variability_ratio < 0.5"),
)
UNSTABLE_LABEL = "unstable realtime predictions"
UNSCORED_LABEL = "no static data: assumed unreliable"

# Bands are (exclusive upper bound on slack in seconds, risk in percent). Larger slacks get the minimum risk.
TRANSFER_RISK_BANDS = ((0, 90), (120, 70), (300, 40))
MIN_TRANSFER_RISK = 10

# Live risk: the drift at which severity is capped, the risk above which riders are warned,
# and the fraction of the static score deducted at maximum risk.
DRIFT_CAP_SECONDS = 300.0
UNSTABLE_RISK_THRESHOLD = 0.5
LIVE_RISK_PENALTY = 0.2


def transfer_risk_percent(slack_seconds: str) -> Column:
    """Map slack to an integer risk percentage. Integers sum exactly, so rounding cannot push a mean past a threshold."""
    when_clauses = " ".join(
        f"WHEN {slack_seconds} < {limit} THEN {percent}"
        for limit, percent in TRANSFER_RISK_BANDS
    )
    return expr(f"CASE {when_clauses} ELSE {MIN_TRANSFER_RISK} END")


def static_score(
    connectivity: Column,
    frequency: Column,
    min_frequency: Column,
    transfer_risk: Column,
    variability: Column,
) -> Column:
    """Return the weighted sum of the five signals, scaled by 100. The score has no upper bound."""
    return 100 * (
        CONNECTIVITY_WEIGHT * connectivity
        + FREQUENCY_WEIGHT * frequency
        + MINIMUM_SERVICE_WEIGHT * min_frequency
        + TRANSFER_WEIGHT * (1 - coalesce(transfer_risk, lit(DEFAULT_TRANSFER_RISK)))
        + SPACING_WEIGHT / (1 + coalesce(variability, lit(DEFAULT_VARIABILITY)))
    )


def route_labels() -> Column:
    """Return the labels matching a route's signals as a comma-separated string, empty if none match."""
    return concat_ws(
        ", ", *(when(expr(condition), label) for label, condition in ROUTE_LABELS)
    )


def live_risk(mean_drift: Column, drift_stddev: Column) -> Column:
    """Return a risk from 0 to 1, weighting drift mean and standard deviation equally; null if either is null."""

    def severity(seconds: Column) -> Column:
        return when(seconds > DRIFT_CAP_SECONDS, 1.0).otherwise(
            seconds / DRIFT_CAP_SECONDS
        )

    return 0.5 * severity(mean_drift) + 0.5 * severity(drift_stddev)


def live_score(base_score: Column, risk: Column) -> Column:
    """Apply the live risk penalty to the static score. A null score or risk is treated as 0."""
    return coalesce(base_score, lit(0.0)) * (
        1 - LIVE_RISK_PENALTY * coalesce(risk, lit(0.0))
    )
