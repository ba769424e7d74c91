"""Replicate mart tables to a relational database for downstream consumers."""

from assaymart.mart.log import Watermark, utc_now
from assaymart.mart.store import Mart
from assaymart.mart.tables import Table
from assaymart.settings import FIRST_WATERMARK
from assaymart.sources.database import Database
from assaymart.sources.database_sink import delete_missing_keys, upsert_rows

_DESTINATION_PREFIX = "delivery."


def deliver(
    mart: Mart, table: Table, database: Database, target_table: str, prune: bool = False
) -> None:
    """Upsert the rows changed since the last delivery into the database table ``target_table``.

    Each destination has its own watermark in the load log, which advances only after the database commits.
    An interrupted delivery is therefore safely retried by the next one.

    With ``prune``, also delete destination rows that are not in the mart. This transfers every key in the table, so
    use it only after a rebuild, deletions or a consolidation.
    """
    destination = _DESTINATION_PREFIX + target_table
    with mart.log.exclusive():
        mart.log.seed([destination], utc_now())
        last_run_time = max(
            [
                FIRST_WATERMARK,
                *(load.run_time for load in mart.log.loads_of(table.target)),
            ]
        )
        changed = mart.changed_since(
            table,
            mart.log.load_window(destination, last_run_time),
            unseen_by=destination,
        )
        upsert_rows(changed, database, target_table, table.key)
        mart.log.advance_watermark(destination, last_run_time, [])
        if prune:
            delete_missing_keys(
                mart.read(table).select(*table.key), database, target_table
            )


def reset_delivery_watermarks(mart: Mart) -> None:
    """Reset each destination's watermark so that its next delivery resends all rows."""
    destinations = [
        name for name in mart.log.marks if name.startswith(_DESTINATION_PREFIX)
    ]
    if destinations:
        mart.log.commit(
            marks=dict.fromkeys(destinations, Watermark(FIRST_WATERMARK, utc_now()))
        )
