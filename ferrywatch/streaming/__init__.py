"""Structured Streaming jobs that incrementally update output tables as rows and files arrive."""

from ferrywatch.streaming.daily import DailyUpsertStream, LiveFlagStream
from ferrywatch.streaming.deployments import DeploymentFailureStream
from ferrywatch.streaming.events import (
    BatchMartStream,
    FeedSilenceStream,
    RetryIncidentStream,
)
from ferrywatch.streaming.files import ExtractIngestStream
from ferrywatch.streaming.job import StreamJob
from ferrywatch.streaming.routing import EventRoutingStream
from ferrywatch.streaming.rules import RuleBreachStream
from ferrywatch.streaming.settled import FinalizedDayStream

# Streaming jobs, keyed by CLI name.
STREAM_JOBS: dict[str, type[StreamJob]] = {
    "batch-reliability": BatchMartStream,
    "daily-upsert": DailyUpsertStream,
    "extract-ingest": ExtractIngestStream,
    "failures-after-deployment": DeploymentFailureStream,
    "feed-silences": FeedSilenceStream,
    "late-event-routing": EventRoutingStream,
    "live-flags": LiveFlagStream,
    "retry-incidents": RetryIncidentStream,
    "rule-breaches": RuleBreachStream,
    "settled-days": FinalizedDayStream,
}
