"""Incrementally update the mart from source streams. Results are independent of micro-batch boundaries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    map_entries,
    map_zip_with,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from assaymart.functions.documents import panel_size
from assaymart.functions.numbers import VALUE_TYPE
from assaymart.mart.measurements import (
    denormalize,
    select_active_measurements,
    load_measurements,
)
from assaymart.mart.patients import load_patients
from assaymart.mart.results import SourceResults
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, HISTORIES, MEASUREMENTS, ORDER_MAP, Table
from assaymart.operators.grouping import first_per_key
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import BatchKeyFilter, filter_by_batch_keys
from assaymart.operators.merge import ACTION, INSERTED, UPDATED, upsert_newer_versions
from assaymart.sources import schemas
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import materialize, materialize_batch
from assaymart.streaming.running import catch_up, into_mart, once_each

_VERSION = ("version_at", "is_current")
VERSIONED_MEASUREMENTS = Table(
    "fact_measurement_feed",
    key=MEASUREMENTS.key,
    columns={
        **MEASUREMENTS.columns,
        "version_at": "timestamp_ntz",
        "is_current": "boolean",
    },
)

_LIVE_FIELDS = ("measurecontext_id", "value", "unit", "flag")
_LIVE_RECORD = f"struct<measurecontext_id: bigint, value: {VALUE_TYPE}, unit: string, flag: string>"
LIVE_PANELS = Table(
    "live_panel",
    key=("case_id",),
    columns={"case_id": "bigint", "indices_json": f"map<string, {_LIVE_RECORD}>"},
)


def accumulate_patients(
    orders: DataFrame,
    source: LabSource,
    mart: Mart,
    window: LoadWindow,
    update_order_map: bool = True,
) -> DataStreamWriter:
    """Merge each batch of orders created in ``window`` into the patient dimension and, by default, the order map."""
    source.require_salt()

    def process_batch(batch_df: DataFrame, batch_time: datetime) -> None:
        mart.log.commit(
            load_patients(
                source.replacing({schemas.ORDERS: once_each(batch_df)}),
                mart,
                window,
                batch_time,
            )
        )
        if update_order_map:
            catch_up([ORDER_MAP], source, mart, batch_time)

    return into_mart(orders, mart, process_batch)


def refresh_facts(
    lines: DataFrame, source: LabSource, mart: Mart, window: LoadWindow
) -> DataStreamWriter:
    """Merge measurements, cases and histories for each batch of order lines that are ready within ``window``.

    Each line's patient is looked up in the order map on arrival. If an order can arrive after its lines, use
    :mod:`assaymart.streaming.pairing`.
    """

    def process_batch(batch_df: DataFrame, batch_time: datetime) -> None:
        mart.log.commit(
            load_measurements(
                source.replacing({schemas.LINES: once_each(batch_df)}),
                mart,
                window,
                batch_time,
            )
        )
        catch_up([CASES, HISTORIES], source, mart, batch_time)

    return into_mart(lines, mart, process_batch)


def change_feed(current_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Union current and audit rows into a single change feed with an ``is_current`` flag."""
    return current_df.withColumn("is_current", lit(True)).unionByName(
        audit_df.withColumn("is_current", lit(False))
    )


def upsert_versions(
    versions: DataFrame, source: LabSource, mart: Mart, window: LoadWindow
) -> DataStreamWriter:
    """Upsert the latest eligible version of each measurement from a possibly out-of-order :func:`change_feed`.

    The current row wins ties on commit time. Ineligible versions, such as deletions, do not remove stored rows.
    Versions are deduplicated before denormalization, so neither new nor existing wide fact rows are shuffled.
    """
    (key,) = VERSIONED_MEASUREMENTS.key

    def process_batch(batch_df: DataFrame, batch_time: datetime) -> None:
        active_df = select_active_measurements(
            batch_df, "committed_at AS version_at", "is_current"
        )
        headers = SourceResults(
            _restrict_source_to_batch(source, batch_df), window
        ).headers(MEASUREMENTS.columns)
        headers = materialize_batch(
            headers.select(
                *(name for name in headers.columns if name in MEASUREMENTS.columns)
            )
        )
        eligible_df = filter_by_batch_keys(active_df, headers, "orderline_id")
        latest_df = first_per_key(eligible_df, [key], [desc(name) for name in _VERSION])
        existing_df = mart.read_around(
            VERSIONED_MEASUREMENTS, BatchKeyFilter(batch_df, "id"), key
        )
        changes_df = materialize_batch(
            upsert_newer_versions(existing_df, latest_df, key, _VERSION)
        )
        mart.log.commit(
            [
                mart.write(
                    VERSIONED_MEASUREMENTS,
                    denormalize(source, changes_df, headers),
                    batch_time,
                )
            ]
        )

    return into_mart(versions, mart, process_batch)


def assemble_panels(
    measurements: DataFrame, source: LabSource, mart: Mart, window: LoadWindow
) -> DataStreamWriter:
    """Merge each batch of measurements into the stored panels of their order lines.

    Each entry stores its measurement id, so the highest id is kept regardless of arrival order.
    """

    def process_batch(batch_df: DataFrame, batch_time: datetime) -> None:
        batch_results = SourceResults(
            _restrict_source_to_batch(source, batch_df), window
        )
        existing_df = mart.read_around(
            LIVE_PANELS, BatchKeyFilter(batch_df, "measureorderline_id"), "case_id"
        )
        existing_panel = col("stored")
        merged_panel = map_zip_with(
            existing_panel, "indices_json", lambda _, old, new: greatest(old, new)
        )
        changes_df = (
            # Panels are already partitioned by order line id, so joining on that key avoids another shuffle.
            batch_results.cases("orderline_id", panel=_LIVE_FIELDS)
            .withColumnRenamed("orderline_id", "case_id")
            .join(
                existing_df.selectExpr("case_id", "indices_json AS stored").hint(
                    "merge"
                ),
                "case_id",
                "left",
            )
            .withColumn("indices_json", coalesce(merged_panel, "indices_json"))
            .filter(
                ~map_entries(existing_panel).eqNullSafe(map_entries("indices_json"))
            )
            .withColumn(
                ACTION, when(existing_panel.isNull(), INSERTED).otherwise(UPDATED)
            )
        )
        mart.log.commit([mart.write(LIVE_PANELS, changes_df, batch_time)])

    return into_mart(measurements, mart, process_batch)


def live_panel_entries(mart: Mart) -> DataFrame:
    """Explode the panels written by :func:`assemble_panels` into one row per entry."""
    panel = col("indices_json")
    return (
        mart.read(LIVE_PANELS)
        .withColumn("panel_size", panel_size(panel))
        .select(
            "case_id", explode(panel).alias("parametr_name", "result"), "panel_size"
        )
        .select("case_id", "parametr_name", "result.*", "panel_size")
    )


def _restrict_source_to_batch(source: LabSource, measurements: DataFrame) -> LabSource:
    """Prune the source to a batch of measurements and their lines and orders, so only those rows are joined."""
    lines = materialize(
        BatchKeyFilter(measurements, "measureorderline_id").rows_near(
            source.lines, "id"
        )
    )
    orders = BatchKeyFilter(lines, "order_id").rows_near(source.orders, "id")
    return source.replacing(
        {
            schemas.MEASUREMENTS: measurements,
            schemas.LINES: lines,
            schemas.ORDERS: orders,
        }
    )
