"""The hourly incremental refresh, and the backfill and replay jobs built on it."""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from assaymart.mart.cases import load_cases
from assaymart.mart.history import load_history
from assaymart.mart.log import Load, MartBusyError
from assaymart.mart.measurements import load_measurements
from assaymart.mart.patients import load_order_map, load_patients
from assaymart.mart.store import Mart
from assaymart.mart.tables import (
    CASES,
    HISTORIES,
    LOG_TARGETS,
    MART_TABLES,
    MEASUREMENTS,
    ORDER_MAP,
    PATIENTS,
    Table,
)
from assaymart.operators.incremental import LoadWindow
from assaymart.session import Outcome
from assaymart.settings import FIRST_WATERMARK, OVERLAP, STEP_RETRIES
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

_STEPS: dict[Table, Callable[[LabSource, Mart, LoadWindow], list[Load]]] = {
    PATIENTS: load_patients,
    ORDER_MAP: lambda _, mart, window: load_order_map(mart, window),
    MEASUREMENTS: load_measurements,
    CASES: lambda _, mart, window: load_cases(mart, window),
    HISTORIES: lambda _, mart, window: load_history(mart, window),
}


class StepFailedError(RuntimeError):
    """Raised when a step exhausts its retries. Earlier steps are committed and later steps have not started."""


def refresh(
    source: LabSource,
    mart: Mart,
    run_time: datetime,
    tables: Sequence[Table] = MART_TABLES,
    overlap: timedelta = OVERLAP,
    retry_delay: timedelta = timedelta(0),
    patience: timedelta = timedelta(0),
) -> list[Load]:
    """Incrementally load the mart's tables up to ``run_time``, in order, and return each step's load.

    Each step derives its window from its own watermark and commits its rows atomically with the new watermark, so the
    next refresh resumes an interrupted one. ``patience`` is the timeout for acquiring the lock when another writer,
    such as a streaming micro-batch, holds it.
    """
    with mart.log.exclusive(patience):
        _require_runnable(source, mart, run_time)
        mart.log.seed(LOG_TARGETS, run_time)
        steps = {
            table.name: partial(run_step, table, source, mart, run_time, overlap)
            for table in tables
        }
        return [
            with_retries(step, f"loading {name}", retry_delay)
            for name, step in steps.items()
        ]


def run_step(
    table: Table,
    source: LabSource,
    mart: Mart,
    run_time: datetime,
    overlap: timedelta = OVERLAP,
) -> Load:
    """Run and commit the step that loads ``table``."""
    window = mart.log.load_window(table.target, run_time, overlap)
    with scratch_scope(mart.spark):
        loads = _STEPS[table](source, mart, window)
    mart.log.advance_watermark(table.target, run_time, loads)
    load = next(load for load in loads if load.target == table.target)
    logger.info(
        "%s: %d inserted and %d updated in %s",
        table.name,
        load.inserted,
        load.updated,
        window,
    )
    return load


def with_retries(
    step: Callable[[], Outcome], description: str, delay: timedelta
) -> Outcome:
    """Run an atomic step, retrying on any failure except a lost lock."""
    retries_left = STEP_RETRIES
    while True:
        try:
            return step()
        except MartBusyError:
            raise
        except Exception as error:
            if not retries_left:
                raise StepFailedError(
                    f"{description} failed {STEP_RETRIES + 1} times"
                ) from error
            logger.warning(
                "%s failed and is tried again in %s: %s", description, delay, error
            )
        retries_left -= 1
        time.sleep(delay.total_seconds())


def backfill(
    source: LabSource, mart: Mart, since: datetime, run_time: datetime
) -> list[Load]:
    """Backfill an empty mart from ``since``. The effective start time is ``since`` minus the overlap."""
    if mart.log.marks:
        raise ValueError(
            f"{mart.location} holds a mart already; replay it, or choose an empty location"
        )
    source.require_salt()
    mart.log.seed(LOG_TARGETS, run_time, since)
    return refresh(source, mart, run_time)


def replay(
    source: LabSource, mart: Mart, run_time: datetime, since: datetime = FIRST_WATERMARK
) -> list[Load]:
    """Reprocess all source data after ``since`` to apply missed corrections. Unchanged rows are not rewritten."""
    _require_runnable(source, mart, run_time)
    mart.log.rewind(run_time, since)
    return refresh(source, mart, run_time)


def _require_runnable(source: LabSource, mart: Mart, run_time: datetime) -> None:
    source.require_salt()
    if any(
        load.run_time > run_time
        for table in MART_TABLES
        for load in mart.log.loads_of(table.target)
    ):
        raise ValueError(f"the mart has been loaded beyond {run_time} already")
