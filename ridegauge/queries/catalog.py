"""Looking queries up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridegauge.queries import (
    archives,
    journeys,
    learning,
    live,
    network,
    serving,
    streams,
    timetable,
)

type Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    return {
        name: member
        for module in (
            archives,
            timetable,
            live,
            serving,
            streams,
            journeys,
            network,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """What can be chosen about a query beside its session and input folder. Each has a default."""
    return dict(list(inspect.signature(query).parameters.items())[2:])
