"""The measurement fact table: one denormalized row per active measurement.

Lines, orders, patients and assays are joined first, so the far larger measurement table needs only one large join.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from assaymart.functions.rules import (
    abnormal_flag,
    collection_time,
    is_ready_in,
    live_lenient,
    live_strict,
    ready_time,
)
from assaymart.mart.log import Load
from assaymart.mart.store import Mart
from assaymart.mart.tables import MEASUREMENTS, ORDER_MAP
from assaymart.operators.codes import DictionaryEncoder
from assaymart.operators.grouping import GroupSizes, estimate_group_sizes
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import (
    BatchKeyFilter,
    bucketed_join,
    null_safe_join,
    filter_by_batch_keys,
    salted_join,
)
from assaymart.sources import schemas
from assaymart.sources.lab import LabSource, TableSubset
from assaymart.sources.scratch import materialize, materialize_batch

# Highly repetitive columns to dictionary-encode, and the number of rows sampled to find their common values.
_CONTEXT_COLUMNS = (
    "measureparameter_id",
    "ref_min",
    "ref_max",
    "lessflag",
    "moreflag",
    "resultrefcharstatus_raw",
    "was_entered_manually",
    "method_id",
    "unit_id",
)
_CONTEXT_PROBES = 200_000


def live_lines(lines: DataFrame) -> DataFrame:
    """Return the active order lines with the mart's column names and ``ready_at``."""
    return lines.filter(live_strict()).select(
        col("id").alias("orderline_id"),
        "order_id",
        "assay_id",
        ready_time().alias("ready_at"),
    )


def get_live_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the active orders with ``order_id``, ``created_at``, ``collected_at`` and any ``extra_columns``."""
    return orders.filter(live_strict()).select(
        col("id").alias("order_id"),
        col("creationtimestamp").alias("created_at"),
        collection_time().alias("collected_at"),
        *extra_columns,
    )


def select_active_measurements(
    measurements: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the active measurements with the mart's column names. The flags and the unit are not yet resolved."""
    return measurements.filter(live_lenient()).selectExpr(
        "id AS measurecontext_id",
        "measureorderline_id AS orderline_id",
        "measureparameter_id",
        "numericvalue AS value",
        "normalminvalue AS ref_min",
        "normalmaxvalue AS ref_max",
        "lessflag",
        "moreflag",
        "resultrefcharstatus AS resultrefcharstatus_raw",
        "wasenteredmanually AS was_entered_manually",
        "method_id",
        "measuringunit_id AS unit_id",
        *extra_columns,
    )


def select_assays(source: LabSource) -> DataFrame:
    """Return the assay catalogue with the mart's column names."""
    return source.table(schemas.ASSAYS).selectExpr(
        "id AS assay_id", "name AS assay_name", "standardcode AS assay_standardcode"
    )


def build_line_headers(
    source: LabSource, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build a header for each order line that has a matching order and assay."""
    return null_safe_join(
        lines.join(select_assays(source), "assay_id"), orders, ["order_id"]
    )


def attach_patient(orders: DataFrame, order_map: DataFrame) -> DataFrame:
    """Add ``patient_pseudo_id``, which is null for an order with no identified patient."""
    return orders.join(
        order_map.select("order_id", "patient_pseudo_id"), "order_id", "left"
    )


def attach_parameter(source: LabSource, measurements: DataFrame) -> DataFrame:
    """Add ``parametr_name``, and fall back to the parameter's unit where ``unit_id`` is null."""
    parameters = source.table(schemas.PARAMETERS).selectExpr(
        "id AS measureparameter_id",
        "name AS parametr_name",
        "measuringunit_id AS default_unit_id",
    )
    joined = measurements.join(parameters, "measureparameter_id", "left")
    return joined.withColumn("unit_id", coalesce("unit_id", "default_unit_id")).drop(
        "default_unit_id"
    )


def attach_flag(measurements: DataFrame) -> DataFrame:
    """Add the abnormal result ``flag``."""
    return measurements.withColumn(
        "flag", abnormal_flag(col("lessflag"), col("moreflag"))
    )


def attach_unit(source: LabSource, measurements: DataFrame) -> DataFrame:
    """Add ``unit``, which is null if ``unit_id`` has no match in the units table."""
    return measurements.join(
        source.table(schemas.UNITS).selectExpr("id AS unit_id", "name AS unit"),
        "unit_id",
        "left",
    )


def attach_method(source: LabSource, measurements: DataFrame) -> DataFrame:
    """Add ``method_name`` and ``analyser_id``."""
    methods = source.table(schemas.METHODS).selectExpr(
        "id AS method_id", "name AS method_name", "analyser_id"
    )
    return measurements.join(methods, "method_id", "left")


def attach_analyser(source: LabSource, measurements: DataFrame) -> DataFrame:
    """Add ``analyser_name``."""
    analysers = source.table(schemas.ANALYSERS).selectExpr(
        "id AS analyser_id", "name AS analyser_name"
    )
    return measurements.join(analysers, "analyser_id", "left")


def attach_header(
    measurements: DataFrame, headers: DataFrame, group_sizes: GroupSizes | None = None
) -> DataFrame:
    """Join measurements to their order line's header, dropping unmatched rows.

    The join key can be skewed: a standing control line may hold a large share of all measurements. A sort-merge join
    also sorts the rows by line, which lets later runs skip row groups. Pass the lines' ``group_sizes`` if already known.
    """
    group_sizes = group_sizes or estimate_group_sizes(measurements, "orderline_id")
    if group_sizes.buckets:
        return bucketed_join(measurements, headers, "measurecontext_id", group_sizes)
    return salted_join(
        measurements,
        headers.hint("merge"),
        "orderline_id",
        "measurecontext_id",
        sizes=group_sizes,
    )


def denormalize(
    source: LabSource,
    measurements: DataFrame,
    headers: DataFrame,
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Build fact rows from active measurements. For large inputs, dictionary-encode repeated values for the shuffle."""
    group_sizes = group_sizes or estimate_group_sizes(measurements, "orderline_id")
    if group_sizes.buckets:
        context_sample = measurements.select(*_CONTEXT_COLUMNS).sample(
            min(_CONTEXT_PROBES / group_sizes.total, 1.0), seed=0
        )
        context_encoder = DictionaryEncoder(context_sample, "context")
        assay_encoder = DictionaryEncoder(select_assays(source), "assay")
        df = assay_encoder.decode(
            context_encoder.decode(
                attach_header(
                    context_encoder.encode(measurements),
                    assay_encoder.encode(headers),
                    group_sizes,
                )
            )
        )
    else:
        df = attach_header(measurements, headers, group_sizes)
    df = attach_flag(attach_parameter(source, df))
    return attach_analyser(source, attach_method(source, attach_unit(source, df)))


def load_measurements(
    source: LabSource, mart: Mart, window: LoadWindow, stamp: datetime | None = None
) -> list[Load]:
    """Upsert the measurements of the order lines that became ready in the window.

    An order without a patient keeps its measurements, with a null pseudonym. Later source deletes are not propagated.
    Changed rows get ``stamp`` as their ``updated_at``, which defaults to the end of the window.
    """
    lines = live_lines(
        source.part(TableSubset.READY_LINES, window).filter(is_ready_in(window))
    )
    orders = get_live_orders(source.part(TableSubset.ORDERS_OF_LINES, window))
    measurements = select_active_measurements(
        source.part(TableSubset.MEASUREMENTS_OF_LINES, window)
    )
    stamp = stamp or window.end
    if not mart.is_large(MEASUREMENTS):
        headers = build_line_headers(
            source, lines, attach_patient(orders, mart.read(ORDER_MAP))
        )
        group_sizes = estimate_group_sizes(measurements, "orderline_id")
        key_filter = BatchKeyFilter(measurements, "measurecontext_id")
        fact_rows = denormalize(source, measurements, headers, group_sizes)
        return [
            mart.merge(
                MEASUREMENTS, fact_rows, stamp, key_filter, buckets=group_sizes.buckets
            )
        ]
    # Materialize the batch: it is read several times below, and a live source might change between reads.
    lines = materialize_batch(lines)
    order_filter = BatchKeyFilter(lines, "order_id")
    order_map = mart.read_around(ORDER_MAP, order_filter, "order_id")
    orders = attach_patient(order_filter.rows_near(orders, "order_id"), order_map)
    headers = materialize(build_line_headers(source, lines, orders))
    measurements = materialize_batch(
        filter_by_batch_keys(measurements, headers, "orderline_id")
    )
    return [
        mart.merge_wide(
            MEASUREMENTS,
            measurements,
            lambda df: denormalize(source, df, headers),
            stamp,
        )
    ]
