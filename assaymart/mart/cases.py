"""The case fact table: one nested result panel per order line, with the patient's age and sex."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, min_by, struct

from assaymart.functions.documents import collect_panel, build_result_record
from assaymart.functions.rules import age_at_collection
from assaymart.mart.log import Load
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, MEASUREMENTS, PATIENTS, UPDATED_AT
from assaymart.operators.grouping import first_per_key, first_per_member
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import (
    BatchKeyFilter,
    null_safe_join,
    filter_by_batch_keys,
)
from assaymart.sources.scratch import materialize_batch

_HEADER_COLUMNS = (
    "order_id",
    "patient_pseudo_id",
    "collected_at",
    "assay_id",
    "assay_name",
    "assay_standardcode",
)


def filter_named_measurements(measurements: DataFrame) -> DataFrame:
    """Keep measurements that have a parameter name. An order line without any produces no case."""
    return measurements.filter(col("parametr_name").isNotNull())


def get_latest_measurements(named_measurements: DataFrame) -> DataFrame:
    """Deduplicate measurements by order line and parameter, keeping the highest id even if its value is null.

    Duplicates are dropped before the shuffle, so a control line with millions of measurements shuffles few rows.
    """
    return first_per_key(
        named_measurements,
        ["orderline_id", "parametr_name"],
        [desc("measurecontext_id")],
    )


def get_latest_measurements_by_line(named_measurements: DataFrame) -> DataFrame:
    """Deduplicate stored measurements like :func:`get_latest_measurements`, partitioning by line to shuffle only once."""
    return first_per_member(
        named_measurements, "orderline_id", "parametr_name", [desc("measurecontext_id")]
    )


def build_panels(named_measurements: DataFrame, bucketed: bool = False) -> DataFrame:
    """Build the ``indices_json`` panel for each ``orderline_id``. Input ``bucketed`` by that key is not shuffled."""
    panel = collect_panel(col("parametr_name"), build_result_record())
    latest = (
        get_latest_measurements(named_measurements)
        if bucketed
        else get_latest_measurements_by_line(named_measurements)
    )
    return latest.groupBy("orderline_id").agg(panel.alias("indices_json"))


def build_cases(
    measurements: DataFrame, patients: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Build one case per order line from stored measurements, taking the header from the most recently updated one.

    Only the narrow headers are joined to patients, as that join key may be skewed. The wide panels stay partitioned by
    line. If the measurements are ``bucketed`` by line, only the columns needed for age and sex are shuffled.
    """
    named_measurements = filter_named_measurements(measurements)
    header_versions = named_measurements.groupBy(
        "orderline_id", *_HEADER_COLUMNS, UPDATED_AT
    ).agg(F.max("measurecontext_id").alias("measurecontext_id"))
    headers = first_per_key(
        header_versions, ["orderline_id"], [desc(UPDATED_AT), desc("measurecontext_id")]
    )
    enriched = attach_demographics(headers, patients)
    if bucketed:
        enriched = headers.join(
            enriched.select("orderline_id", "age_years", "sex").hint("merge"),
            "orderline_id",
        )
    cases = build_panels(named_measurements, bucketed).join(
        enriched.hint("shuffle_hash" if bucketed else "merge"), "orderline_id"
    )
    return cases.withColumn("case_id", col("orderline_id")).select(*CASES.columns)


def attach_demographics(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``sex`` and ``age_years`` at collection. If patients share a pseudonym, use the one with the smallest hash."""
    demographics = (
        patients.groupBy("patient_pseudo_id")
        .agg(
            min_by(struct("birthdate", "sex_normalized"), "natural_key_hash").alias(
                "person"
            )
        )
        .select(
            "patient_pseudo_id",
            "person.birthdate",
            col("person.sex_normalized").alias("sex"),
        )
    )
    joined = null_safe_join(df, demographics, ["patient_pseudo_id"], "left")
    return joined.withColumn("age_years", age_at_collection()).drop("birthdate")


def read_referenced_patients(mart: Mart, df: DataFrame) -> DataFrame:
    """Read the stored patients whose pseudonyms occur in ``df``. The result may include other patients."""
    pseudonym_filter = BatchKeyFilter(
        df.select("patient_pseudo_id").distinct(), "patient_pseudo_id"
    )
    return mart.read_around(PATIENTS, pseudonym_filter, "patient_pseudo_id")


def explode_panels(cases: DataFrame) -> DataFrame:
    """Flatten stored cases to one row per case and panel entry."""
    header_columns = [
        name for name in CASES.columns if name not in ("case_id", "indices_json")
    ]
    return cases.select(
        "*", explode("indices_json").alias("parametr_name", "result")
    ).selectExpr(
        "case_id",
        "parametr_name",
        *header_columns,
        "result.value",
        "result.unit",
        "result.method",
        "result.analyzer",
        "result.ref_range[0] AS ref_min",
        "result.ref_range[1] AS ref_max",
        "result.flag",
        UPDATED_AT,
    )


def find_changed_lines(mart: Mart, window: LoadWindow) -> DataFrame:
    """Return the order lines with a measurement changed in the window, skipping those whose case cannot have changed.

    Hourly windows overlap by a day, so the last run has already built most of these cases from the same measurements.
    Such a case can only change if a new patient shares its pseudonym and supplies a different age or sex.
    """
    unprocessed = mart.changed_since(MEASUREMENTS, window, unseen_by=CASES.target)
    new_patients = mart.inserted_since(PATIENTS, window, unseen_by=CASES.target).select(
        "patient_pseudo_id"
    )
    new_patient_measurements = filter_by_batch_keys(
        mart.changed_since(MEASUREMENTS, window), new_patients, "patient_pseudo_id"
    )
    return unprocessed.union(new_patient_measurements).select("orderline_id").distinct()


def load_cases(mart: Mart, window: LoadWindow) -> list[Load]:
    """Rebuild the full panel of every affected order line."""
    if mart.is_all_changed(MEASUREMENTS, window, unseen_by=CASES.target):
        # Require a single load, as a later one could contain more measurements for a bucketed line.
        if (num_buckets := mart.buckets_of(MEASUREMENTS)) and len(
            mart.log.loads_of(MEASUREMENTS.target)
        ) == 1:
            return [_load_bucketed_cases(mart, num_buckets, window.end)]
        measurements = mart.read(MEASUREMENTS)
        patients = mart.read(PATIENTS)
        line_filter = BatchKeyFilter(
            measurements.select("orderline_id").distinct(), "orderline_id"
        )
    else:
        line_filter = BatchKeyFilter(
            materialize_batch(find_changed_lines(mart, window)), "orderline_id"
        )
        measurements = materialize_batch(
            mart.read_touched(MEASUREMENTS, line_filter, "orderline_id")
        )
        patients = read_referenced_patients(mart, measurements)
    return [
        mart.merge(CASES, build_cases(measurements, patients), window.end, line_filter)
    ]


def _load_bucketed_cases(mart: Mart, num_buckets: int, run_time: datetime) -> Load:
    """Build and write the cases for each measurement bucket in the same task that reads it."""
    regular, skewed = mart.read_bucketed(MEASUREMENTS)
    cases = build_cases(regular, mart.read(PATIENTS), bucketed=True).union(
        build_cases(skewed, read_referenced_patients(mart, skewed))
    )
    line_filter = BatchKeyFilter(
        mart.read(MEASUREMENTS).select("orderline_id").distinct(), "orderline_id"
    )
    return mart.merge(CASES, cases, run_time, line_filter, buckets=num_buckets)
