"""Build the staged tables, feature tables and route score marts from raw timetable tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, explode, expr, lit

from ridegauge.operators import (
    connectivity,
    frequency,
    headways,
    route_scores,
    transfers,
    visits,
)
from ridegauge.operators.staging import (
    RAW_COLUMNS,
    Timetable,
    split_valid_invalid,
    stage,
)
from ridegauge.session import run_concurrently
from ridegauge.storage.scratch import materialized
from ridegauge.storage.warehouse import ROUTE_EXPLANATIONS, ROUTE_RELIABILITY, Warehouse


def publish_staged(warehouse: Warehouse, raw: DataFrame, table: str) -> DataFrame:
    """Overwrite one staged table and return it."""
    return warehouse.table(f"staged/{table}").replace(stage(raw, table))


def publish_feature(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite one feature table and return it."""
    return warehouse.table(f"features/{name}").replace(rows)


def build_marts(
    warehouse: Warehouse, raw: Timetable, strict: bool = False
) -> DataFrame:
    """Overwrite the four staged tables, the eight feature tables and both marts; return the score mart.

    Each table is published atomically and only after its upstream tables. Independent tables are
    built concurrently. With ``strict``, staging uses :func:`stage_with_quarantine`.
    """
    spark = warehouse.spark
    if strict:
        stage_with_quarantine(warehouse, raw)
        stop_times, trips, stops, rules = (
            warehouse.read(f"staged/{table}") for table in raw._fields
        )
    else:
        staging_tasks = (
            partial(publish_staged, warehouse, df, table)
            for table, df in raw._asdict().items()
        )
        stop_times, trips, stops, rules = run_concurrently(spark, *staging_tasks)
    publish = partial(publish_feature, warehouse)

    with materialized(
        visits.sort_visits_by_arrival(
            visits.build_station_visits(stop_times, trips, stops)
        ),
        "visits",
    ) as station_visits:

        def build_stop_features() -> list[DataFrame]:
            with materialized(
                visits.route_stops(station_visits), "route-stops"
            ) as route_stops:
                return run_concurrently(
                    spark,
                    lambda: publish(
                        "stop_connectivity", connectivity.stop_connectivity(route_stops)
                    ),
                    lambda: publish(
                        "route_stop_connectivity",
                        connectivity.route_connectivity(route_stops),
                    ),
                    lambda: publish(
                        "route_headway_stability", headways.route_headways(route_stops)
                    ),
                )

        def build_frequency() -> DataFrame:
            hourly = publish(
                "route_hourly_frequency", frequency.hourly_frequency(stop_times, trips)
            )
            return publish(
                "route_frequency_summary", frequency.frequency_summary(hourly)
            )

        def build_transfer_risk() -> DataFrame:
            transfer_risk = publish(
                "transfer_risk",
                transfers.transfer_risk(
                    transfers.build_connections(station_visits, rules)
                ),
            )
            return publish(
                "route_transfer_risk",
                transfers.route_transfer_risk(
                    transfers.to_weighted_risk(transfer_risk)
                ),
            )

        route_risk, _, (_, route_connectivity, route_headways), route_frequency = (
            run_concurrently(
                spark,
                build_transfer_risk,
                lambda: publish(
                    "transfer_events", visits.transfer_events(station_visits)
                ),
                build_stop_features,
                build_frequency,
            )
        )

    scores = route_scores.route_reliability(
        route_connectivity, route_frequency, route_risk, route_headways
    )
    reliability = warehouse.table(ROUTE_RELIABILITY).replace(scores)
    warehouse.table(ROUTE_EXPLANATIONS).replace(
        route_scores.route_explanations(reliability)
    )
    return reliability


def stage_with_quarantine(warehouse: Warehouse, raw: Timetable) -> DataFrame:
    """Stage only the rows whose numeric values all parse, and return counts of the invalid values.

    Invalid rows are written unchanged to ``quarantine/<table>``, with the names of their failing columns.
    """

    def stage_table(table: str, rows: DataFrame) -> DataFrame:
        valid, invalid = split_valid_invalid(rows, table)
        quarantined, _ = run_concurrently(
            warehouse.spark,
            partial(warehouse.table(f"quarantine/{table}").replace, invalid),
            partial(publish_staged, warehouse, valid, table),
        )
        columns = [name for name in RAW_COLUMNS[table] if name in quarantined.columns]
        invalid_value = concat_ws(
            "", *(expr(f"if(column_name = '{name}', {name}, NULL)") for name in columns)
        )
        return quarantined.withColumn("column_name", explode("failing_columns")).select(
            lit(table).alias("table_name"),
            "column_name",
            invalid_value.alias("bad_value"),
        )

    staging_tasks = (
        partial(stage_table, table, df) for table, df in raw._asdict().items()
    )
    invalid_values = reduce(
        DataFrame.unionByName, run_concurrently(warehouse.spark, *staging_tasks)
    )
    return invalid_values.groupBy("table_name", "column_name", "bad_value").agg(
        count("*").alias("row_count")
    )
