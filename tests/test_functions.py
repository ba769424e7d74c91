"""Tests for column expressions, with hand-computed expectations. The names and the salt are synthetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from assaymart.functions import documents, identity, numbers, rules, times
from assaymart.operators.incremental import LoadWindow
from tests.support.labs import SALT, day
from tests.support.tables import table

VALUE_TYPE = numbers.VALUE_TYPE


def assert_function_results(
    spark, function, arg_types: list[str], cases: list[tuple]
) -> None:
    """Assert that a column function returns the expected result for each (*arguments, expected) case."""
    df = table(
        spark,
        ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(arg_types)),
        [case[:-1] for case in cases],
    )
    results = df.select(function(*map(col, df.columns))).collect()
    assert [(*case[:-1], result) for case, (result,) in zip(cases, results)] == cases


def test_identity_key_only_lowercases_and_trims_spaces(spark):
    birthdate = date(1980, 2, 29)
    cases = [
        (" АННА ", "Ёлкина", None, birthdate, "анна|ёлкина||1980-02-29"),
        ("анна", "Елкина", "", birthdate, "анна|елкина||1980-02-29"),
        ("\tA  B", "C ", " ", birthdate, "\ta  b|c ||1980-02-29"),
        ("", "", "", birthdate, "|||1980-02-29"),
        (None, "C", "D", birthdate, None),
        ("A", "C", "D", None, None),
    ]
    assert_function_results(
        spark, identity.identity_key, ["string", "string", "string", "date"], cases
    )


def test_hash_and_pseudonym(spark):
    key = "анна|ёлкина||1980-02-29"
    digest = "f26f30d29747d59adc5762e6b1f16aa5d6097348087571964c8084f6fdc2bf2b"
    assert_function_results(
        spark, identity.natural_key_hash, ["string"], [(key, digest), (None, None)]
    )
    pseudonym_cases = [
        (key, SALT, "p_b7ca30186eec"),
        ("ivan|petrov|ilyich|1990-06-15", SALT, "p_30544168bf0e"),
    ]
    assert_function_results(
        spark, identity.pseudonymize, ["string", "string"], pseudonym_cases
    )


def test_modal_value_ignores_nulls_and_prefers_smallest_on_tie(spark):
    df = table(spark, "sex int", [(10,), (9,), (None,), (None,)])
    assert df.agg(identity.modal_value(col("sex"))).first()[0] == 9


def test_review_flag_is_set_above_threshold(spark):
    assert_function_results(
        spark, identity.review_flag, ["int"], [(15, False), (16, True)]
    )


def test_low_flag_takes_precedence(spark):
    cases = [
        (True, True, "L"),
        (None, True, "H"),
        (False, False, None),
        (None, None, None),
    ]
    assert_function_results(spark, rules.abnormal_flag, ["boolean", "boolean"], cases)


def test_load_window_excludes_start_and_includes_end(spark):
    window = LoadWindow.after(watermark=day(2), run_time=day(3))
    cases = [
        (day(1), False),
        (day(1.001), True),
        (day(3), True),
        (day(3.001), False),
        (None, None),
    ]
    assert_function_results(spark, window.contains, ["timestamp_ntz"], cases)


def test_plausible_age(spark):
    new_year = datetime(2026, 1, 1)
    cases = [
        (date(2020, 2, 29), datetime(2023, 2, 28, 23), 2),
        (date(2020, 2, 29), datetime(2023, 3, 1), 3),
        (date(2020, 2, 29), datetime(2024, 2, 29), 4),
        (date(1905, 1, 2), new_year, 120),
        (date(1905, 1, 1), new_year, None),
        (date(2026, 6, 1), new_year, 0),
        (date(2027, 1, 1), new_year, None),
        (date(2027, 1, 1), datetime(2026, 1, 1, 0, 0, 1), 0),
        (None, new_year, None),
    ]
    assert_function_results(
        spark, times.plausible_age, ["date", "timestamp_ntz"], cases
    )


def test_time_functions_ignore_daylight_saving(spark):
    before, within, after = (datetime(2026, 3, 29, hour, 30) for hour in (1, 2, 3))
    assert_function_results(
        spark, times.hour_start, ["timestamp_ntz"], [(within, datetime(2026, 3, 29, 2))]
    )
    assert_function_results(
        spark,
        times.hour_ceiling,
        ["timestamp_ntz"],
        [(before, datetime(2026, 3, 29, 2)), (day(1), day(1))],
    )
    cases = [(before, after, 2), (after, datetime(2026, 3, 29, 2), -1)]
    assert_function_results(
        spark,
        lambda start, end: times.elapsed(start, end, times.HOUR),
        ["timestamp_ntz"] * 2,
        cases,
    )


def test_percent_change_is_rounded_exactly(spark):
    rng = random.Random(0)
    pairs = [
        ("132", "120"),
        ("4.01", "4"),
        ("3.99", "4"),
        ("-1", "-2"),
        ("999999999999.999999", "0.000001"),
    ]
    pairs += [
        ("900450000000.000001", "900000000000.000001"),
        ("-999999999999.999999", "999999999999.999999"),
    ]
    pairs += [
        (rng.randrange(-3000, 3000), rng.choice([2000, -2000, 400, 7]))
        for _ in range(300)
    ]

    def compute_expected(current: Decimal, previous: Decimal) -> Decimal:
        tenths = (Fraction(current) / Fraction(previous) - 1) * 1000
        return (
            Decimal(
                math.floor(abs(tenths) + Fraction(1, 2)) * (1 if tenths > 0 else -1)
            )
            / 10
        )

    cases = [
        (Decimal(a), Decimal(b), compute_expected(Decimal(a), Decimal(b)))
        for a, b in pairs
    ]
    cases += [(Decimal(5), Decimal(0), None), (None, Decimal(1), None)]
    assert_function_results(
        spark, numbers.percent_change, [VALUE_TYPE, VALUE_TYPE], cases
    )


def test_is_plain_number(spark):
    rejected = ["1e3", "+1", ".5", "5.", "NaN", " 3", "4\n", "12,5", "٣", "", None]
    assert_function_results(
        spark,
        numbers.is_plain_number,
        ["string"],
        [("12", True), ("-0.5", True), *((t, False) for t in rejected)],
    )


def test_parse_value_never_loses_precision(spark):
    cases = [
        ("0" * 50 + "12.5" + "0" * 50, Decimal("12.5")),
        ("-0", 0),
        ("100", 100),
        ("999999999999", 10**12 - 1),
    ]
    cases += [("1000000000000", None), ("0.0000001", None), ("1e3", None), (None, None)]
    assert_function_results(spark, numbers.parse_value, ["string"], cases)


def test_delta_check_keeps_zero_baseline_and_omits_missing_values(spark):
    def make_panel(**values) -> list:
        return [
            (name, {"value": None if value is None else Decimal(value)})
            for name, value in values.items()
        ]

    cases = [
        (
            make_panel(A=5, B=3, C=None, D=1, E=1),
            make_panel(E=None, C=1, B=2, A=0),
            {"A_delta_pct": None, "B_delta_pct": 50},
        ),
        (make_panel(A=5), None, {}),
    ]
    assert_function_results(
        spark,
        documents.delta_check,
        [f"map<string, struct<value: {VALUE_TYPE}>>"] * 2,
        cases,
    )
