"""Serve a stream of feature requests from the feature store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.sources.filesystem import Location
from claimloom.store.lookups import serve_requests
from claimloom.streaming.runtime import EventLog, Schedule


def response_log(spark: SparkSession, location: Location) -> EventLog:
    """Return the log of request outcomes and served values, deduplicated by request id."""
    return EventLog(spark, location, ["request_id"], "requested_at")


def start_serving(
    requests: DataFrame,
    load_features: Callable[[], DataFrame],
    log: EventLog,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that serves requests and appends the responses to a `response_log`.

    `load_features` is called for each micro-batch, so a rebuilt store is served without a restart.
    """

    def serve_batch(batch_df: DataFrame) -> None:
        log.add(serve_requests(load_features(), batch_df.distinct()))

    return schedule.for_each_batch(requests, "serving", serve_batch)
