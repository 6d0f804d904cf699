"""Health analytics for data-transfer pipelines: volume, latency, reliability and change detection."""

from ferrywatch.config import Thresholds
from ferrywatch.plans.model import HealthModel
from ferrywatch.plans.publish import publish_scorecard
from ferrywatch.plans.rebuild import rebuild
from ferrywatch.plans.validate import validate
from ferrywatch.sources.extracts import ExtractFolder, Extracts
from ferrywatch.sources.outputs import OutputFolder

__all__ = [
    "ExtractFolder",
    "Extracts",
    "HealthModel",
    "OutputFolder",
    "Thresholds",
    "publish_scorecard",
    "rebuild",
    "validate",
]
