"""Check that sketches stay within their error bounds, including at cardinalities too high for exact results."""

from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, max_by

from assaymart.estimates import patients, queries, values
from assaymart.operators.frequencies import heavy_keys
from tests.support.tables import collect_as_dict, rows_of


@pytest.fixture(scope="module")
def entries(spark):
    """Generate 150,000 synthetic results for about 60,000 patients, with one hot key holding a third of the rows."""
    return spark.range(150_000).selectExpr(
        "IF(id < 50000, 'hot', IF(id < 50100, NULL, string(pmod(hash(id), 90000)))) AS patient_pseudo_id",
        "TIMESTAMP_NTZ '2025-01-01' + INTERVAL 5 DAYS * pmod(hash(id, 1), 90) AS collected_at",
        "array('CBC', 'BIO', NULL)[pmod(hash(id, 2), 3)] AS assay_standardcode",
        "IF(id = 7, 'rare', array('HGB', 'PLT')[pmod(hash(id, 3), 2)]) AS parametr_name",
        "IF(id = 7, 'L', array('L', 'L', 'H', NULL)[pmod(hash(id, 4), 4)]) AS flag",
        "CAST(IF(id = 7, 999999999999.999999, pmod(hash(id, 5), 100000) / 7.0) AS decimal(18,6)) AS value",
        "CAST(NULL AS string) AS unit",
        "'1' AS sex",
        "pmod(hash(id, 6), 21) AS age_years",
    )


@pytest.fixture(scope="module")
def results(entries):
    return SimpleNamespace(entries=entries.select, cases=entries.select)


@pytest.fixture(scope="module")
def truth(entries) -> pd.DataFrame:
    return entries.toArrow().to_pandas()


def is_close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(0.05 * (exact if scale is None else scale), 2)


def test_distinct_patients_with_totals(results, truth):
    non_null_pdf = truth.dropna(subset=["patient_pseudo_id", "assay_standardcode"])
    months = non_null_pdf["collected_at"].dt.to_period("M").dt.start_time.dt.date
    actual = rows_of(patients.patients_by_assay_and_month(results))
    assert len(actual) == 3 * (months.nunique() + 1)
    for code, month, case_count, estimate in actual:
        group = non_null_pdf[
            ((code is None) | (non_null_pdf["assay_standardcode"] == code))
            & ((month is None) | (months == month))
        ]
        assert case_count == len(group) and is_close(
            estimate, group["patient_pseudo_id"].nunique()
        )


def test_active_patients(entries, truth):
    orders_df = entries.selectExpr(
        "patient_pseudo_id AS natural_key_hash", "collected_at AS creationtimestamp"
    ).dropna()
    non_null_pdf = truth.dropna(subset="patient_pseudo_id")
    patient_codes = pd.factorize(non_null_pdf["patient_pseudo_id"])[0]
    actual = rows_of(
        patients.estimate_active_patients(patients.build_daily_summaries(orders_df))
    )
    assert len(actual) == 90
    for date, order_count, *estimates in actual:
        days_ago = (pd.Timestamp(date) - non_null_pdf["collected_at"]).dt.days
        assert order_count == (days_ago == 0).sum()
        for window_days, estimate in zip((7, 30, 365), estimates, strict=True):
            assert is_close(
                estimate,
                len(np.unique(patient_codes[days_ago.between(0, window_days - 1)])),
            )


def test_cohort_overlaps(results, truth):
    flagged_pdf = truth.dropna(subset=["patient_pseudo_id", "flag"])
    cohorts = flagged_pdf.groupby(
        flagged_pdf["parametr_name"] + ":" + flagged_pdf["flag"]
    )["patient_pseudo_id"].agg(set)
    actual = rows_of(patients.cohort_overlaps(results))
    assert [row[:2] for row in actual] == list(combinations(cohorts.index, 2))
    for a, b, approx_union, approx_overlap in actual:
        union_size = len(cohorts[a] | cohorts[b])
        assert is_close(approx_union, union_size) and is_close(
            approx_overlap, len(cohorts[a] & cohorts[b]), union_size
        )


def test_percentiles(results, truth):
    groups = truth.groupby(["parametr_name", truth["age_years"] // 10 * 10])["value"]
    actual = rows_of(values.percentiles_by_age(results).drop("unit", "sex"))
    assert [row[:2] for row in actual] == list(groups.groups)
    for name, decade, count, *estimates in actual:
        group = groups.get_group((name, decade))
        assert count == len(group)
        for quantile, estimate in zip(
            values.QUANTILES.values(), estimates, strict=True
        ):
            assert group.min() <= estimate <= group.max()
            assert (group < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (group <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_heavy_keys_are_detected_when_cardinality_far_exceeds_sketch_capacity(spark):
    key = expr(
        "CASE WHEN id < 1000 THEN -1 WHEN id < 1499 THEN -2 WHEN id < 40000 THEN -3 WHEN id < 1e5 THEN id END"
    )
    actual_df = heavy_keys(spark.range(110_000), key, share=0.0075)
    assert collect_as_dict(actual_df, "key_value", "estimated_rows") == pytest.approx(
        {-1: 1000, -3: 38_501}, abs=500
    )
    assert actual_df.first().total_rows == 100_000
    assert heavy_keys(spark.range(0), key, share=0.0075).isEmpty()


def test_heavy_keys_include_control_order_line_and_placeholder_birthdate(
    spark, data_dir
):
    grouped = queries.approx_heavy_keys(spark, str(data_dir / "sf0.01")).groupBy(
        "key_kind"
    )
    top_keys = collect_as_dict(
        grouped.agg(max_by("key_value", "estimated_rows").alias("key")),
        "key_kind",
        "key",
    )
    assert (
        top_keys["orderline"],
        top_keys["birthdate"],
        len(top_keys["identity"]),
    ) == ("5000000001", "1900-01-01", 64)
