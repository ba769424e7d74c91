"""The load log, which tracks each target's watermark and data folders.

The log is a sequence of numbered entries, each a full snapshot of this small state. Data becomes visible only when an
entry references it, so a step's rows and watermark are committed atomically, and rows written by a failed step are
never read. Each entry number can be used only once, which prevents a writer from overwriting a concurrent commit.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    inline,
    lit,
    transform,
    zeroifnull,
)

from assaymart.operators.incremental import LoadWindow
from assaymart.settings import FIRST_WATERMARK, OVERLAP
from assaymart.sources.files import Folder

# Lock lease duration: how long an unresponsive run blocks other writers. Every commit renews the lease.
LOCK_PERIOD = timedelta(hours=6)
_LOCK_POLL_SECONDS = 0.5

_TIME_FIELDS = ("last_watermark", "updated_at", "run_time", "locked_until")
_LOADS_TYPE = "array<struct<target: string, run_time: timestamp_ntz, inserted: bigint, updated: bigint, deleted: bigint>>"
_WATERMARKS_TYPE = (
    "map<string, struct<last_watermark: timestamp_ntz, updated_at: timestamp_ntz>>"
)
_ENTRY_SCHEMA = f"entry bigint, committed {_LOADS_TYPE}, marks {_WATERMARKS_TYPE}, loads {_LOADS_TYPE}"


class MartBusyError(RuntimeError):
    """Raised when another run is modifying the mart."""


@dataclass(frozen=True)
class Watermark:
    """A target's watermark, when it was last updated, and the latest load number at that time."""

    last_watermark: datetime
    updated_at: datetime
    seen: int = 0


@dataclass(frozen=True)
class Load:
    """One data folder of a target. Rows are timestamped ``run_time`` unless they were ``rewritten`` from older loads.

    A large folder may be split into ``buckets`` by an id column that its table specifies.
    """

    target: str
    folder: str
    number: int
    run_time: datetime
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    rewritten: bool = False
    buckets: int = 0

    @property
    def size(self) -> int:
        """The number of rows in the folder."""
        return self.inserted + self.updated + self.deleted


class LoadLog:
    """A snapshot of the log as of this instance's last :meth:`reload` or commit, for consistent reads across tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._entry = 0
        self._holds_lock = False
        self._own_threads = threading.Lock()
        self._locked_until: datetime | None = None
        self.marks: dict[str, Watermark] = {}
        self.loads: list[Load] = []
        self.reload()

    def reload(self) -> None:
        """Refresh the snapshot from the latest entry."""
        latest_entry = self._newest_entry()
        if latest_entry != self._entry:
            state = json.loads(
                self._folder.read_note(_entry_name(latest_entry)),
                object_hook=_parse_time_fields,
            )
            self.marks = {
                target: Watermark(**mark) for target, mark in state["marks"].items()
            }
            self.loads = [Load(**load) for load in state["loads"]]
            self._entry, self._locked_until, self._holds_lock = (
                latest_entry,
                state["locked_until"],
                False,
            )

    @property
    def last_number(self) -> int:
        """The latest load number. Load numbers increase across all targets."""
        return max(
            [
                0,
                *(load.number for load in self.loads),
                *(mark.seen for mark in self.marks.values()),
            ]
        )

    def loads_of(self, target: str, unseen_by: str | None = None) -> list[Load]:
        """Return a target's committed loads, oldest first, optionally only those since target ``unseen_by`` last ran."""
        last_seen_number = self.marks[unseen_by].seen if unseen_by in self.marks else 0
        return [
            load
            for load in self.loads
            if load.target == target and load.number > last_seen_number
        ]

    def stored_rows(self, target: str) -> int:
        """Return a target's current row count."""
        return sum(load.inserted - load.deleted for load in self.loads_of(target))

    def load_window(
        self, target: str, run_time: datetime, overlap: timedelta = OVERLAP
    ) -> LoadWindow:
        """Return the incremental load window for ``target`` at ``run_time``."""
        return LoadWindow.after(self.marks[target].last_watermark, run_time, overlap)

    def status(self) -> DataFrame:
        """Return one row per seeded target with its stored watermark, next window start and row count."""
        marks = self._read_entries(_entry_name(self._entry)).select(
            explode("marks").alias("target", "mark"), "loads"
        )
        target_loads = F.filter("loads", lambda load: load["target"] == col("target"))
        net_row_counts = transform(
            target_loads, lambda load: load["inserted"] - zeroifnull(load["deleted"])
        )
        return marks.select(
            col("target").alias("target_table"),
            "mark.last_watermark",
            "mark.updated_at",
            (col("mark.last_watermark") - lit(OVERLAP)).alias("next_lower_bound"),
            aggregate(
                net_row_counts, lit(0).cast("long"), lambda acc, n: acc + n
            ).alias("stored_rows"),
        )

    def audit(self) -> DataFrame:
        """Return every load ever committed, including empty ones, with its ``entry`` number."""
        return self._read_entries("[0-9]*").select("entry", inline("committed"))

    def seed(
        self,
        targets: Iterable[str],
        now: datetime,
        watermark: datetime = FIRST_WATERMARK,
    ) -> None:
        """Initialize watermarks for targets missing from the log, leaving existing ones unchanged."""
        missing = {
            target: Watermark(watermark, now)
            for target in targets
            if target not in self.marks
        }
        if missing:
            self.commit(marks=missing)

    def rewind(self, now: datetime, watermark: datetime = FIRST_WATERMARK) -> None:
        """Reset all later watermarks to ``watermark``, so that the next run reprocesses everything after it."""
        targets_to_reset = [
            target
            for target, mark in self.marks.items()
            if mark.last_watermark > watermark
        ]
        self.commit(marks=dict.fromkeys(targets_to_reset, Watermark(watermark, now)))

    def advance_watermark(
        self, target: str, run_time: datetime, loads: Sequence[Load]
    ) -> None:
        """Commit a step's loads and advance its watermark to ``run_time``, even if nothing was loaded."""
        self.commit(
            loads, marks={target: Watermark(run_time, run_time, self.last_number)}
        )

    def commit(
        self,
        loads: Sequence[Load] = (),
        marks: Mapping[str, Watermark] | None = None,
        replacing: Sequence[Load] = (),
    ) -> None:
        """Atomically commit loads and watermarks, dropping the loads in ``replacing`` from the current state."""
        self._refuse_if_locked()
        retained_loads = [load for load in self.loads if load not in replacing]
        new_loads = [load for load in loads if load.size]
        self._append(
            {**self.marks, **(marks or {})},
            retained_loads + new_loads,
            self._holds_lock,
            committed=loads,
        )

    def adopt(self, other: LoadLog, subfolder: str, targets: Sequence[str]) -> None:
        """Replace the loads and watermarks of ``targets`` with those of the mart nested in ``subfolder``."""
        loads = [
            replace(load, folder=f"{subfolder}/{load.folder}")
            for load in other.loads
            if load.target in targets
        ]
        marks = {
            target: mark for target, mark in other.marks.items() if target in targets
        }
        self.commit(
            loads,
            marks,
            replacing=[load for load in self.loads if load.target in targets],
        )

    @contextmanager
    def exclusive(self, patience: timedelta = timedelta(0)) -> Iterator[None]:
        """Hold the exclusive write lock. Raises :class:`MartBusyError` if it is not acquired within ``patience``."""
        deadline = time.monotonic() + patience.total_seconds()
        if not self._own_threads.acquire(timeout=patience.total_seconds()):
            raise MartBusyError("this mart is being changed already")
        try:
            self._take_lock(deadline)
            try:
                yield
            finally:
                self.reload()
                if self._holds_lock:
                    self.unlock()
        finally:
            self._own_threads.release()

    def unlock(self) -> None:
        """Release the lock. If another active run holds it, that run's next commit fails."""
        self._append(self.marks, self.loads, lock=False)

    def _take_lock(self, deadline: float) -> None:
        while True:
            self.reload()
            try:
                self._refuse_if_locked()
                return self._append(self.marks, self.loads, lock=True)
            except MartBusyError:
                if time.monotonic() >= deadline:
                    raise
            time.sleep(_LOCK_POLL_SECONDS)

    def _read_entries(self, pattern: str) -> DataFrame:
        return self._spark.read.schema(_ENTRY_SCHEMA).json(
            f"{self._folder.path}/{pattern}"
        )

    def _refuse_if_locked(self) -> None:
        if (
            self._locked_until
            and self._locked_until > utc_now()
            and not self._holds_lock
        ):
            raise MartBusyError(
                f"another run holds the mart until {self._locked_until:%Y-%m-%d %H:%M} UTC"
            )

    def _append(
        self,
        marks: dict[str, Watermark],
        loads: list[Load],
        lock: bool,
        committed: Sequence[Load] = (),
    ) -> None:
        locked_until = utc_now() + LOCK_PERIOD if lock else None
        state = {
            "entry": self._entry + 1,
            "committed": [asdict(load) for load in committed],
            "marks": {target: asdict(mark) for target, mark in marks.items()},
            "loads": [asdict(load) for load in loads],
            "locked_until": locked_until,
        }
        try:
            self._folder.create_note(
                _entry_name(self._entry + 1),
                json.dumps(state, default=datetime.isoformat),
            )
        except FileExistsError as exc:
            raise MartBusyError(
                "another run has changed the mart in the meantime"
            ) from exc
        self.marks, self.loads = marks, loads
        self._entry, self._locked_until, self._holds_lock = (
            self._entry + 1,
            locked_until,
            lock,
        )

    def _newest_entry(self) -> int:
        """Find the latest entry by exponential search of the gapless entry numbers, avoiding a large folder listing."""
        latest_entry, stride = self._entry, 1
        while stride:
            if self._folder.has(_entry_name(latest_entry + stride)):
                latest_entry = latest_entry + stride
                stride = stride * 2
            else:
                stride //= 2
        return latest_entry


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the mart."""
    return datetime.now(UTC).replace(tzinfo=None)


def _entry_name(number: int) -> str:
    return f"{number:010d}"


def _parse_time_fields(record: dict) -> dict:
    return {
        k: datetime.fromisoformat(v) if k in _TIME_FIELDS and v else v
        for k, v in record.items()
    }
