"""Streaming job that processes journey requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ridegauge.operators.journeys import request_summaries
from ridegauge.plans.journeys import published_route_worth, ranked_itineraries
from ridegauge.schemas import JOURNEY_OUTCOME_SCHEMA
from ridegauge.sources import router_answers
from ridegauge.storage.table import Marks
from ridegauge.storage.warehouse import JOURNEY_OUTCOMES, Warehouse
from ridegauge.streaming.batches import for_each_batch


def log_outcomes(
    warehouse: Warehouse,
    requests: DataFrame,
    checkpoint: str,
    routes: DataFrame | None = None,
) -> DataStreamWriter:
    """Append one row per request with its status and its recommended itinerary, if any.

    ``routes`` provides the score of each route. If omitted, each micro-batch uses the warehouse's
    current scores and live windows.
    """
    outcomes_table = warehouse.table(JOURNEY_OUTCOMES).create_if_absent(
        JOURNEY_OUTCOME_SCHEMA
    )

    def process_batch(responses_df: DataFrame, marks: Marks) -> None:
        ranked_df = ranked_itineraries(
            responses_df, published_route_worth(warehouse) if routes is None else routes
        )
        outcomes_table.append(
            request_summaries(router_answers.outcomes(responses_df), ranked_df), marks
        )

    return for_each_batch(
        router_answers.read_answers(requests), checkpoint, process_batch
    )
