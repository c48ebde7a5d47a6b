"""Per-feed id namespacing, which prevents collisions when transit operators use the same ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    replace,
    substr,
    substring_index,
    when,
)

from ridegauge.functions.text import percent_decode
from ridegauge.operators.staging import Timetable

ID_COLUMNS = (
    "route_id",
    "trip_id",
    "stop_id",
    "parent_station",
    "from_stop_id",
    "to_stop_id",
    "from_route_id",
    "to_route_id",
    "from_trip_id",
    "to_trip_id",
)


def qualify_ids(timetable: Timetable) -> Timetable:
    """Rewrite every id as ``<feed>:<id>``, so that downstream models only match ids within the same feed."""
    encoded_feed_id = replace(
        replace(col("feed_id"), lit("%"), lit("%25")), lit(":"), lit("%3A")
    )

    def qualify_column(col_name: str) -> Column:
        prefixed = concat(encoded_feed_id, lit(":"), col_name)
        # An empty parent_station means no parent, while an empty string in any other id column is a valid id.
        return (
            when(col(col_name) != "", prefixed)
            if col_name == "parent_station"
            else prefixed
        )

    return Timetable(
        *(
            df.withColumns(
                {
                    col_name: qualify_column(col_name)
                    for col_name in ID_COLUMNS
                    if col_name in df.columns
                }
            )
            for df in timetable
        )
    )


def split_qualified_id(df: DataFrame, col_name: str) -> DataFrame:
    """Split a qualified id column into a leading ``feed_id`` column and the original id."""
    encoded_feed_id = substring_index(col_name, ":", 1)
    original_id = substr(col(col_name), length(encoded_feed_id) + 2)
    return df.select(percent_decode(encoded_feed_id).alias("feed_id"), "*").withColumn(
        col_name, original_id
    )
