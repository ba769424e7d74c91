"""The time window covered by an incremental load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column

from assaymart.functions.times import timestamp_literal
from assaymart.settings import EXTRACT_TIME, FIRST_WATERMARK, OVERLAP


@dataclass(frozen=True)
class LoadWindow:
    """A time interval from ``start`` (exclusive) to ``end`` (inclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def after(
        cls, watermark: datetime, run_time: datetime, overlap: timedelta = OVERLAP
    ) -> LoadWindow:
        """Create a run's window, starting ``overlap`` before the watermark to pick up rows that committed late."""
        return cls(watermark - overlap, run_time)

    def __str__(self) -> str:
        return f"({self.start}, {self.end}]"

    def contains(self, timestamp: Column) -> Column:
        """Check if ``timestamp`` is in the window. Not pushed down to Parquet; use ``LabSource.part`` to skip data."""
        return (timestamp > timestamp_literal(self.start)) & (
            timestamp <= timestamp_literal(self.end)
        )


FIRST_LOAD = LoadWindow.after(FIRST_WATERMARK, EXTRACT_TIME)
