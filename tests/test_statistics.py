"""Tests for the iterative outlier trimming and least-squares bias reports, checked against brute-force results."""

import statistics
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from assaymart.clinical.intervals import trimmed_intervals
from assaymart.mart.results import SourceResults, first_load_results
from assaymart.operations.analysers import bias
from assaymart.plans.queries import load_cases, load_measurements
from tests.support.brute_force import components
from tests.support.labs import HGB, day
from tests.support.tables import (
    assert_same_rows,
    collect_as_dict,
    run_reference_query,
    rows_of,
)


def trim_outliers(values: list[Fraction]) -> tuple:
    remaining, iterations = values, 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.variance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            sd = float(variance) ** 0.5
            return (
                len(values),
                iterations,
                len(remaining),
                float(mean),
                sd,
                mean - 1.96 * sd,
                mean + 1.96 * sd,
            )
        remaining, iterations = inliers, iterations + 1


def iter_groups(df: pd.DataFrame, keys: list[str]):
    for key, group in df.groupby(keys, dropna=False):
        yield tuple(None if pd.isna(part) else part for part in key), group


def test_trimmed_intervals(spark, unruly_dir):
    cases_df = run_reference_query(load_cases, unruly_dir).dropna(
        subset=["value", "sex"]
    )
    expected = [
        (*key, *trim_outliers([Fraction(value) for value in group["value"]]))
        for key, group in iter_groups(cases_df, ["parametr_name", "unit", "sex"])
        if len(group) >= 20
    ]
    assert_same_rows(
        rows_of(trimmed_intervals(first_load_results(spark, unruly_dir))), expected
    )


@pytest.mark.parametrize(
    "values",
    [
        [f"{100 + i / 8}" for i in range(60)]
        + [f"{sign}{9**power}" for power in range(3, 13) for sign in "+-"],
        ["140.1"] * 17 + ["140", "140.2"],
        ["999999999999.999999"] * 200,
    ],
    ids=[
        "more outliers than one pass sees",
        "exactly three sigmas away",
        "constant and huge",
    ],
)
def test_trimming_is_exact(spark, lab, values):
    for case_id, value in enumerate(values):
        lab.case(case_id, day(1), value)
    actual_df = trimmed_intervals(
        SourceResults(lab.source(spark)), least_results=2, tail_values=4
    )
    assert_same_rows(
        rows_of(actual_df),
        [("HGB", "g/L", "1", *trim_outliers([Fraction(value) for value in values]))],
    )


def test_trimming_continues_when_one_iteration_exceeds_tail_size(spark, lab):
    values = [100 + i % 50 for i in range(300)] + [5000 + i for i in range(9)]
    for case_id, value in enumerate(values):
        lab.case(case_id, day(1), value)
    actual_df = trimmed_intervals(SourceResults(lab.source(spark)), tail_values=4)
    assert_same_rows(
        rows_of(actual_df),
        [("HGB", "g/L", "1", *trim_outliers([Fraction(value) for value in values]))],
    )


def test_analyser_bias_matches_full_least_squares_fit(spark, unruly_dir):
    df = run_reference_query(load_measurements, unruly_dir)
    df = df.dropna(
        subset=["parametr_name", "unit", "analyser_id", "patient_pseudo_id", "value"]
    )
    expected = []
    for key, group in iter_groups(
        df.query("assay_standardcode != 'QC' and value > 0"), ["parametr_name", "unit"]
    ):
        counts = group["analyser_id"].value_counts().sort_index()
        reference_analyser = counts.idxmax()
        connected = components(zip(group["patient_pseudo_id"], group["analyser_id"]))[
            reference_analyser
        ]
        design_matrix = pd.get_dummies(group["patient_pseudo_id"]).join(
            pd.get_dummies(group["analyser_id"])
        )
        coefficients = np.linalg.lstsq(
            design_matrix.to_numpy(float), np.log(group["value"].to_numpy(float))
        )[0]
        effects = dict(zip(design_matrix.columns, coefficients))
        for analyser, count in counts.items():
            factor = (
                np.exp(effects[analyser] - effects[reference_analyser])
                if analyser in connected
                else None
            )
            expected.append((*key, analyser, count, reference_analyser, factor))
    assert_same_rows(rows_of(bias(first_load_results(spark, unruly_dir))), expected)


def test_analyser_bias_is_not_confounded_by_patient_mix(spark, lab):
    readings = [
        ("low", 1, 100),
        ("low", 1, 100),
        ("low", 1, 100),
        ("low", 2, 110),
        ("high", 2, 220),
        ("apart", 3, 5),
    ]
    for record_id, (patient, method, value) in enumerate(readings):
        lab.order(record_id, day(1), firstname=patient)
        lab.line(record_id, record_id, day(1))
        lab.measurement(record_id, record_id, HGB, value, method_id=method)
    factors = collect_as_dict(
        bias(SourceResults(lab.source(spark))), "analyser_id", "bias_factor"
    )
    assert factors == {1: 1, 2: pytest.approx(1.1), 77: None}
