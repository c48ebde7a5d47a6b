"""Scheduled connections between routes and their transfer risk.

An arrival connects to the next departure of every other route and platform at its station. Joining it
to all later departures and keeping the first would be quadratic in a station's traffic. Instead, it is
joined to one *timeline* (a sorted array of departure times) per route and platform served around that
time, and the array is searched. The cost is therefore proportional to the output size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, row_number, sequence, struct

from ridegauge.functions.clock import SECONDS_PER_HOUR
from ridegauge.functions.scoring import transfer_risk_percent
from ridegauge.operators.joins import LOW_SKEW_SALTS, lookup_join
from ridegauge.operators.ordering import ORDER_BLOCK_COLUMN, with_row_number
from ridegauge.operators.timelines import collect_timeline, with_next_time_index
from ridegauge.session import estimate_partition_count
from ridegauge.storage.scratch import materialize

# The maximum wait that counts as a connection, the transfer time used when no rule specifies one,
# and the transfer_type of a rule that forbids the transfer.
MAX_WAIT_SECONDS = 900
DEFAULT_TRANSFER_SECONDS = 180
FORBIDDEN_TRANSFER_TYPE = 3

# Matching is bucketed into periods of this length, which also distributes busy stations across tasks.
PERIOD_SECONDS = 2 * SECONDS_PER_HOUR
PERIOD_START_EXPR = f"period * {PERIOD_SECONDS}"

STOP_PAIR_KEY = ("from_stop_id", "to_stop_id")
MEAN_RISK_EXPR = "sum(weight * risk_percent) / (100 * sum(weight)) AS avg_transfer_risk"
STATION_PERIOD_KEY = ("station_id", "period")
TIMELINE_KEY = (*STATION_PERIOD_KEY, "to_route_id", "to_stop_id")
BOARDING_KEY = ("station_id", "to_route_id", "to_stop_id")


def build_connections(
    visits: DataFrame,
    rules: DataFrame,
    max_wait: int = MAX_WAIT_SECONDS,
    default_transfer_time: int = DEFAULT_TRANSFER_SECONDS,
    name_trips: bool = True,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Return one scored row per connection and distinct rule that permits it; ``weight`` counts duplicate rules.

    ``visits`` holds station visits and ``rules`` the staged transfers. If ``name_trips`` is false,
    ``to_trip_id`` is omitted, which avoids a shuffle of all stop times. If ``arriving`` is given, only
    connections from those visits are returned.
    """
    arrivals = distinct_arrivals(visits if arriving is None else arriving)
    departures = build_departure_timelines(visits, max_wait, name_trips)
    return score_transfers(
        match_arrivals(arrivals, departures, max_wait), rules, default_transfer_time
    )


def transfer_risk(connections: DataFrame) -> DataFrame:
    """Convert the output of :func:`build_connections` to the published schema, with durations in minutes."""
    return explode_by_weight(connections).selectExpr(
        "route_id",
        "route_id AS from_route_id",
        "to_route_id",
        *STOP_PAIR_KEY,
        "station_id",
        "from_trip_id",
        "to_trip_id",
        "wait_seconds / 60 AS buffer_minutes",
        "required_seconds / 60 AS required_minutes",
        "slack_seconds / 60 AS slack_minutes",
        "risk_percent / 100 AS risk_score",
    )


def explode_by_weight(df: DataFrame) -> DataFrame:
    """Repeat every row ``weight`` times."""
    return df.withColumn("weight", explode(sequence(lit(1), "weight"))).drop("weight")


def to_weighted_risk(risk_df: DataFrame) -> DataFrame:
    """Convert a stored :func:`transfer_risk` table to the input schema of :func:`route_transfer_risk`."""
    return risk_df.selectExpr(
        "route_id", "int(rint(risk_score * 100)) AS risk_percent", "1L AS weight"
    )


def route_transfer_risk(connections: DataFrame) -> DataFrame:
    """Compute the mean risk and connection count for each arriving route."""
    return connections.groupBy("route_id").agg(
        expr(MEAN_RISK_EXPR), F.sum("weight").alias("transfer_count")
    )


def rank_transfer_hotspots(connections: DataFrame) -> DataFrame:
    """Rank each station's route pairs by their number of infeasible transfers, highest first."""
    route_pairs = connections.groupBy("station_id", "route_id", "to_route_id").agg(
        expr("sum(weight) AS transfer_count"),
        expr("sum(if(slack_seconds < 0, weight, 0)) AS too_tight_count"),
        expr(MEAN_RISK_EXPR),
        expr("sum(weight * wait_seconds) / (60 * sum(weight)) AS avg_buffer_minutes"),
    )
    # A station's row count is quadratic in its number of routes, so row numbers are assigned in blocks.
    block_key = struct((-col("too_tight_count")).alias("ease"), "route_id")
    with_blocks = materialize(route_pairs, "route-pairs").withColumn(
        ORDER_BLOCK_COLUMN, block_key
    )
    ranked = with_row_number(
        with_blocks, ["station_id"], ["to_route_id"], "station_rank"
    )
    return ranked.select(*route_pairs.columns, col("station_rank").cast("int"))


def distinct_arrivals(visits: DataFrame) -> DataFrame:
    """Deduplicate visits by trip, stop, arrival time, route and station, and add the ``period`` column."""
    columns = [
        "station_id",
        "route_id",
        "stop_id",
        "trip_id",
        "arrival_seconds",
        "ambiguous",
    ]
    valid = visits.filter(
        "route_id IS NOT NULL AND stop_id IS NOT NULL AND arrival_seconds IS NOT NULL"
    )
    deduplicated = (
        valid.filter("NOT repeated")
        if "repeated" in visits.columns
        else valid.select(columns).distinct()
    )
    return (
        deduplicated.select(columns)
        .withColumnsRenamed({"stop_id": "from_stop_id", "trip_id": "from_trip_id"})
        .selectExpr("*", f"{_period_expr('arrival_seconds')} AS period")
    )


def build_departure_timelines(
    visits: DataFrame, max_wait: int, name_trips: bool
) -> DataFrame:
    """Collect, per route, platform and period, the departure ``times`` that arrivals in the period could connect to.

    Times are stored as offsets from the period start so that each fits in two bytes. If several trips depart in
    the same second, ``trips`` keeps the lowest trip id.
    """
    offset_type = "smallint" if PERIOD_SECONDS + max_wait < 1 << 15 else "bigint"
    periods = f"sequence({_period_expr(f'departure_seconds - {max_wait}')}, {_period_expr('departure_seconds - 1')})"
    valid = visits.filter(
        "route_id IS NOT NULL AND stop_id IS NOT NULL AND departure_seconds IS NOT NULL"
    )
    departures = valid.selectExpr(
        "station_id",
        "route_id AS to_route_id",
        "stop_id AS to_stop_id",
        "departure_seconds",
        "trip_id",
    )
    if not name_trips:
        # Split into periods after the shuffle, so the ids of each route and platform are shuffled only once.
        daily_timelines = departures.groupBy(*BOARDING_KEY).agg(
            collect_timeline("departure_seconds").alias("day")
        )
        served_periods = (
            f"array_distinct(flatten(transform(day, departure_seconds -> {periods})))"
        )
        period_times = f"filter(day, leaves -> leaves > opens AND leaves < opens + {PERIOD_SECONDS + max_wait})"
        return (
            daily_timelines.selectExpr(
                "*", f"explode_outer({served_periods}) AS period"
            )
            .selectExpr("*", f"{PERIOD_START_EXPR} AS opens")
            .selectExpr(
                *TIMELINE_KEY,
                f"transform({period_times}, leaves -> {offset_type}(leaves - opens)) AS times",
            )
        )
    # Range partitioning splits large timelines but keeps the rest whole, so those aggregate fully before the second shuffle.
    return (
        departures.selectExpr("*", f"explode_outer({periods}) AS period")
        .withColumn(
            "departure_seconds",
            expr(f"{offset_type}(departure_seconds - {PERIOD_START_EXPR})"),
        )
        .repartitionByRange(
            estimate_partition_count(visits), *TIMELINE_KEY, "departure_seconds"
        )
        .groupBy(*TIMELINE_KEY, "departure_seconds")
        .agg(F.min("trip_id").alias("trip_id"))
        .groupBy(*TIMELINE_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(departure_seconds, trip_id))) AS leaving"
            )
        )
        .selectExpr(
            *TIMELINE_KEY,
            "leaving.departure_seconds AS times",
            "leaving.trip_id AS trips",
        )
    )


def with_transfer_rules(
    departures: DataFrame,
    visits: DataFrame,
    rules: DataFrame,
    default_transfer_time: int,
) -> DataFrame:
    """Add a ``changes`` column to timelines with the transfer rules from each platform of the same station.

    Each platform's entry maps required seconds to a rule count, and is empty if all its rules forbid the transfer.
    Connections matched to these timelines, which far outnumber the rules, can then be scored without a shuffle.
    """
    boardings = (
        visits.select("station_id", "route_id", "stop_id")
        .toDF(*BOARDING_KEY)
        .distinct()
    )
    boardings = materialize(boardings, "boardings")
    platforms = boardings.selectExpr(
        "station_id", "to_stop_id AS from_stop_id"
    ).distinct()
    required = expr(
        f"if(transfer_type = {FORBIDDEN_TRANSFER_TYPE}, NULL, coalesce(min_transfer_time, {default_transfer_time}))"
    )
    count_map = expr(
        "map_from_entries(collect_list(nvl2(required, struct(required, count), NULL))) AS kinds"
    )
    rule_counts = (
        rules.groupBy(*STOP_PAIR_KEY, required.alias("required"))
        .count()
        .groupBy(*STOP_PAIR_KEY)
        .agg(count_map)
    )
    platform_rules = (
        lookup_join(rule_counts, platforms, ["from_stop_id"], ["to_stop_id"])
        .groupBy("station_id", "to_stop_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(from_stop_id, kinds))) AS changes"
            )
        )
    )
    boarding_rules = lookup_join(
        boardings, platform_rules, ["station_id", "to_stop_id"], ["to_route_id"]
    )
    # The timelines are already partitioned by the join key, so only the rules are shuffled.
    return departures.join(boarding_rules.hint("merge"), list(BOARDING_KEY), "left")


def match_arrivals(
    arrivals: DataFrame, departures: DataFrame, max_wait: int, hashed: bool = False
) -> DataFrame:
    """Match each arrival to the next departure of every other route and platform at its station."""
    unambiguous, ambiguous = (
        find_next_departures(
            arrivals.filter(condition), departures, max_wait, hashed=hashed
        )
        for condition in ("NOT ambiguous", "ambiguous")
    )
    # An arrival listed under several routes or stations matches the same departure more than once, so
    # deduplicate by keeping the lowest route and station id. Only these few matches are shuffled again.
    dedup_window = Window.partitionBy(
        "from_trip_id", "from_stop_id", "arrival_seconds", "to_route_id", "to_stop_id"
    )
    ranked = ambiguous.withColumn(
        "choice", row_number().over(dedup_window.orderBy("route_id", "station_id"))
    )
    return unambiguous.union(ranked.filter("choice = 1").drop("choice"))


def find_next_departures(
    arrivals: DataFrame,
    departures: DataFrame,
    max_wait: int,
    on: Sequence[str] = STATION_PERIOD_KEY,
    hashed: bool = False,
) -> DataFrame:
    """Join arrivals to other routes' timelines by the ``on`` columns and add ``wait_seconds`` to the next departure."""
    joined = lookup_join(
        arrivals,
        departures,
        on,
        ["from_trip_id", "arrival_seconds"],
        salts=LOW_SKEW_SALTS,
        hashed=hashed,
    )
    candidates = joined.filter("route_id != to_route_id").selectExpr(
        "*", f"arrival_seconds - {PERIOD_START_EXPR} AS arrives"
    )
    match_exprs = ["get(times, passed) - arrives AS wait_seconds"]
    if "trips" in departures.columns:
        match_exprs.append("get(trips, passed) AS to_trip_id")
    if "changes" in departures.columns:
        # Referencing to_stop_id here too lets the unambiguous and ambiguous branches reuse one shuffle of the timelines.
        match_exprs.append(
            "nvl2(to_stop_id, try_element_at(changes, from_stop_id), NULL) AS kinds"
        )
    return (
        with_next_time_index(candidates, "times", "arrives", PERIOD_SECONDS + max_wait)
        .selectExpr("*", *match_exprs)
        .drop("period", "times", "trips", "changes", "arrives", "passed", "ambiguous")
        .filter(f"wait_seconds <= {max_wait}")
    )


def score_transfers(
    matched: DataFrame, rules: DataFrame, default_transfer_time: int
) -> DataFrame:
    """Add slack and risk to matched arrivals for each distinct rule that permits the transfer.

    Arrivals matched to timelines from :func:`with_transfer_rules` already include their rules and skip the join.
    """
    if "kinds" in matched.columns:
        explode_expr = f"explode(coalesce(kinds, map({default_transfer_time}, 1L))) AS (min_transfer_time, count)"
        permitted = matched.selectExpr("*", explode_expr)
    else:
        is_forbidden = expr(f"transfer_type <=> {FORBIDDEN_TRANSFER_TYPE} AS forbidden")
        rule_counts = rules.groupBy(
            *STOP_PAIR_KEY, "min_transfer_time", is_forbidden
        ).count()
        permitted = lookup_join(
            matched, rule_counts, STOP_PAIR_KEY, ["arrival_seconds"], "left"
        ).filter("forbidden IS NOT TRUE")
    required = f"coalesce(min_transfer_time, {default_transfer_time})"
    return permitted.selectExpr(
        *matched.drop("kinds").columns,
        "coalesce(count, 1) AS weight",
        f"{required} AS required_seconds",
        f"wait_seconds - {required} AS slack_seconds",
    ).withColumn("risk_percent", transfer_risk_percent("slack_seconds"))


def _period_expr(seconds: str) -> str:
    return f"floor(({seconds}) / {PERIOD_SECONDS})"
