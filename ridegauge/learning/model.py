"""Linear models stored as tables: saved in a single commit and applied as column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    expr,
    greatest,
    least,
    lit,
    percentile,
    rint,
)

from ridegauge.operators.joins import lookup_join
from ridegauge.session import create_literal_df
from ridegauge.storage.table import Table

# Each row holds either a term's coefficient or a route's effect.
MODEL_SCHEMA = "term string, route_id string, value double"
INTERCEPT = "intercept"

# Prior strength: a route with this many observed trips is shrunk halfway towards the network value.
SHRINKAGE_PRIOR_TRIPS = 3

# Fitted values are rounded to this many digits, because further digits depend on summation order.
ROUNDING_DIGITS = 8

# A value is an outlier if its magnitude exceeds this multiple of the 90th percentile of absolute values.
OUTLIER_FACTOR = 4


@dataclass(frozen=True)
class Model:
    """A small set of ``coefficients`` plus optional route effects, with one ``value`` per ``route_id``."""

    coefficients: Mapping[str, float]
    route_effects: DataFrame | None = None

    @classmethod
    def load(cls, table: Table) -> "Model":
        model_df = table.read()
        coefficients = dict(
            model_df.filter("term IS NOT NULL").select("term", "value").collect()
        )
        return cls(coefficients, model_df.filter("term IS NULL").drop("term"))

    def save(self, table: Table) -> "Model":
        """Overwrite ``table`` with this model and return the reloaded model."""
        model_df = create_literal_df(
            table.spark,
            [(term, None, value) for term, value in self.coefficients.items()],
            MODEL_SCHEMA,
        )
        if self.route_effects is not None:
            model_df = model_df.unionByName(
                self.route_effects, allowMissingColumns=True
            )
        table.replace(model_df)
        return self.load(table)

    def weighted_sum(self, features: Mapping[str, str]) -> Column:
        terms = (
            self.coefficients[name] * expr(feature)
            for name, feature in features.items()
        )
        return sum(terms, lit(self.coefficients[INTERCEPT]))

    def with_route_effect(
        self, df: DataFrame, route_col: str, output_col: str, salt_col: str
    ) -> DataFrame:
        """Add the effect of the route in ``route_col`` as ``output_col``, defaulting to 0 for unseen routes."""
        effects = self.route_effects.select(
            col("route_id").alias(route_col), col("value").alias(output_col)
        )
        return lookup_join(df, effects, [route_col], [salt_col], "left").fillna(
            {output_col: 0.0}
        )


def fit_coefficients(
    estimator: Estimator, examples: DataFrame, features: Mapping[str, str]
) -> dict[str, float]:
    """Fit a linear MLlib estimator and return its coefficients. ``features`` maps names to SQL expressions."""
    feature_array = array(
        *(expr(feature).cast("double") for feature in features.values())
    )
    fitted_model = estimator.fit(
        examples.withColumn("features", array_to_vector(feature_array))
    )
    coefficients = zip(
        [*features, INTERCEPT], [*fitted_model.coefficients, fitted_model.intercept]
    )
    return {name: float(f"{value:.{ROUNDING_DIGITS}g}") for name, value in coefficients}


def outlier_limit(value: Column) -> Column:
    """Aggregate an integer column to its outlier threshold. Larger magnitudes indicate disruptions or bad data."""
    return greatest(
        rint(OUTLIER_FACTOR * percentile(F.abs(value.cast("double")), 0.9)), lit(1.0)
    )


def clip_to_limit(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]`` to bound the influence of outliers."""
    return least(greatest(value.cast("double"), lit(-limit)), lit(limit))


def shrink_route_effect(raw_effect: Column, trip_count: Column) -> Column:
    """Shrink a route's deviation from the network value towards zero, more strongly for routes with fewer trips."""
    return bround(
        raw_effect * trip_count / (trip_count + SHRINKAGE_PRIOR_TRIPS), ROUNDING_DIGITS
    )
