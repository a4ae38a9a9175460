"""Structured Streaming jobs: topic to bronze, bronze to silver, and keeping gold current.

Every job writes through a checkpointed sink, so a restart resumes where the last
committed micro-batch ended: nothing is lost and nothing is written twice. No job uses a
watermark; a reading is never dropped for being late.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Trigger:
    """When a streaming job runs: every ``interval``, or once over all available input."""

    interval: str | None = "15 minutes"
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


AVAILABLE_NOW = Trigger(interval=None, available_now=True)
