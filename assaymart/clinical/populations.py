"""Population-level reports: the wide blood count table, abnormal rates, correlations and frequent findings."""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    size,
    sort_array,
    when,
)

from assaymart.functions.documents import count_flags, get_panel_value
from assaymart.functions.rules import FLAG_HIGH, FLAG_LOW, finding
from assaymart.mart.results import Results
from assaymart.operators.correlations import spearman
from assaymart.settings import BLOOD_COUNT_CODE
from assaymart.sources.scratch import materialize

# Core blood count parameters, as named in the panel keys.
BLOOD_PARAMETERS = ("WBC", "RBC", "HGB", "HCT", "MCV", "MCH", "MCHC", "PLT")
_CASE_HEADER_COLUMNS = ("patient_pseudo_id", "collected_at", "age_years", "sex")


def blood_counts(
    results: Results, header: Sequence[str] = _CASE_HEADER_COLUMNS
) -> DataFrame:
    """Return one row per blood count with the ``header`` columns, one column per core parameter and flag counts."""
    panel = col("indices_json")
    return (
        results.cases("case_id", *header, "assay_standardcode", panel=["value", "flag"])
        .filter(col("assay_standardcode") == BLOOD_COUNT_CODE)
        .select(
            "case_id",
            *header,
            *(
                get_panel_value(panel, lit(name)).alias(name.lower())
                for name in BLOOD_PARAMETERS
            ),
            count_flags(panel, FLAG_LOW).alias("low_flags"),
            count_flags(panel, FLAG_HIGH).alias("high_flags"),
        )
    )


def abnormal_shares(results: Results) -> DataFrame:
    """Compute the share of low and high results by parameter, sex and age band. Subtotals are labelled ``all``."""
    age = col("age_years")
    age_band = (
        when(age < 18, "0-17")
        .when(age < 45, "18-44")
        .when(age < 65, "45-64")
        .when(age >= 65, "65+")
    )
    # Pre-aggregate per patient so that the four grouping sets expand fewer rows.
    per_patient = (
        results.entries(
            "parametr_name", "sex", "age_years", "patient_pseudo_id", "value", "flag"
        )
        .dropna(subset="value")
        .withColumn("age_band", age_band)
        .fillna("unknown", ["sex", "age_band"])
        .groupBy("parametr_name", "sex", "age_band", "patient_pseudo_id")
        .agg(
            count("*").alias("results"),
            count_if(col("flag") == FLAG_LOW).alias("low_results"),
            count_if(col("flag") == FLAG_HIGH).alias("high_results"),
        )
    )
    grouping_sets = [
        ["parametr_name", *dimensions]
        for dimensions in (["sex", "age_band"], ["sex"], ["age_band"], [])
    ]
    return (
        per_patient.groupingSets(grouping_sets, "parametr_name", "sex", "age_band")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("results", "low_results", "high_results")
            ),
            count_distinct("patient_pseudo_id").alias("patients"),
        )
        .fillna("all", ["sex", "age_band"])
        .withColumn(
            "abnormal_share",
            (col("low_results") + col("high_results")) / col("results"),
        )
    )


def rank_correlations(results: Results, least_orders: int = 30) -> DataFrame:
    """Compute the Spearman correlation of each parameter pair measured together on at least ``least_orders`` orders."""
    values = (
        results.entries("order_id", "parametr_name", "case_id", "value")
        .dropna(subset="value")
        .groupBy("order_id", "parametr_name")
        .agg(max_by("value", "case_id").alias("value"))
    )
    correlations = spearman(values, "order_id", "parametr_name", "value")
    renamed = correlations.toDF(
        "parameter_a", "parameter_b", "order_count", "correlation"
    )
    return renamed.filter(col("order_count") >= least_orders)


def frequent_findings(
    results: Results, least_percent: int = 1, least_orders: int = 5
) -> DataFrame:
    """Mine itemsets of findings that occur on at least ``least_percent`` percent of orders and ``least_orders``."""
    baskets = materialize(
        results.entries("order_id", "parametr_name", "flag")
        .groupBy("order_id")
        .agg(collect_set(finding(col("parametr_name"), col("flag"))).alias("items"))
        .select("items")
    )
    total_orders = baskets.count()
    min_count = max(math.ceil(total_orders * least_percent / 100), least_orders)
    # FP-growth rounds minSupport up to a count; subtracting 0.5 keeps floating-point error from raising that count.
    model = FPGrowth(minSupport=(min_count - 0.5) / max(total_orders, min_count)).fit(
        baskets
    )
    return model.freqItemsets.filter(col("freq") >= min_count).select(
        array_join(sort_array("items"), "|").alias("findings"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / max(total_orders, 1)).alias("support"),
    )
