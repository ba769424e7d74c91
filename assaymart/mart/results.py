"""Read interface for reports: measurements, cases and panel entries from a stored mart or the source tables."""

from collections.abc import Collection, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from assaymart.functions.documents import collect_panel, build_result_record
from assaymart.functions.identity import pseudonymize
from assaymart.functions.rules import is_ready_in, order_identity
from assaymart.mart import measurements as fact
from assaymart.mart.cases import (
    attach_demographics,
    get_latest_measurements_by_line,
    filter_named_measurements,
    explode_panels,
)
from assaymart.mart.patients import (
    is_identified,
    pseudonymized_orders,
    aggregate_patients,
)
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, MEASUREMENTS
from assaymart.operators.incremental import FIRST_LOAD, LoadWindow
from assaymart.sources.lab import LabSource, TableSubset


class Results(Protocol):
    """Laboratory results at three grains. Callers specify the columns they need."""

    def measurements(self, *columns: str) -> DataFrame:
        """Return one row per measurement, including reruns."""

    def entries(self, *columns: str) -> DataFrame:
        """Return one row per case and panel entry, with columns from both."""

    def cases(self, *columns: str, panel: Sequence[str] = ()) -> DataFrame:
        """Return one row per case. If ``panel`` lists record fields, add ``indices_json`` with at least those."""

    def most_rows(self) -> int:
        """Return a cheap upper bound on the row count at any grain."""


class StoredResults:
    """Results read from a stored mart."""

    def __init__(self, mart: Mart):
        self._mart = mart

    def measurements(self, *columns: str) -> DataFrame:
        return self._mart.read(MEASUREMENTS).select(*columns)

    def entries(self, *columns: str) -> DataFrame:
        return explode_panels(self._mart.read(CASES)).select(*columns)

    def cases(self, *columns: str, panel: Sequence[str] = ()) -> DataFrame:
        return self._mart.read(CASES).select(
            *columns, *(["indices_json"] if panel else [])
        )

    def most_rows(self) -> int:
        return self._mart.log.stored_rows(MEASUREMENTS.target)


class SourceResults:
    """Results computed on demand from the source, matching what an initial load would store.

    Spark cannot eliminate an outer join whose columns are unused, so joins are added only for requested columns.
    """

    def __init__(self, source: LabSource, window: LoadWindow = FIRST_LOAD):
        self._source = source
        self._window = window

    def measurements(self, *columns: str) -> DataFrame:
        df = fact.attach_header(
            fact.select_active_measurements(self._source.measurements),
            self.headers(columns),
        )
        if _contains_any(columns, "parametr_name", "unit"):
            df = fact.attach_parameter(self._source, df)
        return self._describe(df, columns).select(*columns)

    def entries(self, *columns: str) -> DataFrame:
        return self._describe(
            self._latest().join(self.headers(columns), "orderline_id"), columns
        ).select(*columns)

    def cases(self, *columns: str, panel: Sequence[str] = ()) -> DataFrame:
        if not panel:
            lines_with_results = self._named().select("orderline_id").distinct()
            return (
                self.headers(columns)
                .join(lines_with_results, "orderline_id")
                .select(*columns)
            )
        panels = (
            self._describe(self._latest(), panel)
            .groupBy("orderline_id")
            .agg(
                collect_panel(col("parametr_name"), build_result_record(panel)).alias(
                    "indices_json"
                )
            )
        )
        return panels.join(self.headers(columns), "orderline_id").select(
            *columns, "indices_json"
        )

    def most_rows(self) -> int:
        return self._source.measurements.count()

    def headers(self, columns: Collection[str]) -> DataFrame:
        """Return one row per loadable order line, with at least the line- and order-level fields in ``columns``."""
        source, window = self._source, self._window
        orders = fact.get_live_orders(source.orders)
        if _contains_any(columns, "patient_pseudo_id", "age_years", "sex"):
            pseudonym = when(
                is_identified(window), pseudonymize(order_identity(), source.salt())
            )
            orders = fact.get_live_orders(
                source.orders.withColumn("patient_pseudo_id", pseudonym),
                "patient_pseudo_id",
            )
        if _contains_any(columns, "age_years", "sex"):
            patients = aggregate_patients(
                pseudonymized_orders(source, window), "patient_pseudo_id", "birthdate"
            )
            orders = attach_demographics(orders, patients)
        lines = fact.live_lines(
            source.part(TableSubset.READY_LINES, window).filter(is_ready_in(window))
        )
        return fact.build_line_headers(source, lines, orders).withColumn(
            "case_id", col("orderline_id")
        )

    def _named(self) -> DataFrame:
        return filter_named_measurements(
            fact.attach_parameter(
                self._source, fact.select_active_measurements(self._source.measurements)
            )
        )

    def _latest(self) -> DataFrame:
        """Return the latest measurement per order line and parameter. Deduplicating before later joins limits skew."""
        return get_latest_measurements_by_line(self._named())

    def _describe(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        if _contains_any(columns, "unit"):
            df = fact.attach_unit(self._source, df)
        if _contains_any(
            columns, "method", "method_name", "analyser_id", "analyzer", "analyser_name"
        ):
            df = fact.attach_method(self._source, df).withColumn(
                "method", col("method_name")
            )
        if _contains_any(columns, "analyzer", "analyser_name"):
            df = fact.attach_analyser(self._source, df).withColumn(
                "analyzer", col("analyser_name")
            )
        return fact.attach_flag(df)


def first_load_results(spark: SparkSession, source_dir: str) -> Results:
    """Return the results that an initial load would produce from a directory of source tables."""
    return SourceResults(LabSource.from_folder(spark, source_dir))


def _contains_any(columns: Collection[str], *names: str) -> bool:
    return any(name in columns for name in names)
