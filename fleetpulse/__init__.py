"""Fleetpulse: Spark analytics over the event logs and state captures of a fleet of database servers."""

from fleetpulse.sources.store import Store
from fleetpulse.sources.telemetry import Telemetry

__all__ = ["Store", "Telemetry"]
