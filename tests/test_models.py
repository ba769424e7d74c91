"""Model accuracy tests on held-out rows or synthetic data with known ground truth."""

from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, min_by, struct

from assaymart.clinical.queries import blood_count_matrix
from assaymart.mart.results import SourceResults
from assaymart.models import (
    age_curves,
    corrections,
    mixups,
    patterns,
    queries,
    workload,
)
from assaymart.models.patterns import PROFILE
from assaymart.sources.lab import LabSource
from assaymart.sources.schemas import AUDIT_SUFFIX, MEASUREMENTS
from tests.support.labs import BIO, CBC, CONTROL, MCHC, MCV, PLT, UNCODED, WBC, day
from tests.support.tables import (
    area_under_roc,
    collect_as_dict,
    run_reference_query,
    rows_of,
    run_sql,
)


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def matrix(folder) -> pd.DataFrame:
    return (
        run_reference_query(blood_count_matrix, folder)
        .set_index("case_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def vectors(matrix) -> pd.DataFrame:
    profiles = matrix[list(PROFILE)].astype(float)
    log_values = np.log(profiles[(profiles > 0).all(axis=1)])
    return (log_values - log_values.mean()) / log_values.std(ddof=0)


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(df.columns[0]).sort_index()


def test_sex_prediction_generalizes_to_unseen_patients(spark, folder, matrix):
    predictions = to_indexed_pandas(queries.predict_sex(spark, folder))
    assert (
        list(predictions.index) == list(matrix.index)
        and predictions["score"].between(0, 1).all()
    )
    patient_split = np.where(
        matrix["patient_pseudo_id"].str[-1].isin(list("0123")), "test", "train"
    )
    assert list(predictions["split"]) == list(
        np.where(matrix["sex"].isin(["1", "2"]), patient_split, "unlabelled")
    )
    held_out = predictions[predictions["split"] == "test"]
    assert area_under_roc(held_out["sex"] == "1", held_out["score"]) > 0.75


def test_hgb_prediction_outperforms_median_and_last_value_baselines(
    spark, folder, matrix
):
    result = to_indexed_pandas(queries.predict_next_hgb(spark, folder))
    cases = matrix.dropna(
        subset=["patient_pseudo_id", "collected_at", "hgb"]
    ).reset_index()
    cases = cases.astype({"collected_at": "datetime64[us]"}).sort_values(
        ["collected_at", "case_id"]
    )
    paired = pd.merge_asof(
        cases,
        cases,
        on="collected_at",
        by="patient_pseudo_id",
        allow_exact_matches=False,
    )
    assert dict(result["previous_hgb"]) == dict(
        paired.set_index("case_id_x")["hgb_y"].dropna()
    )

    numeric = result.drop(columns="split").astype(float)
    held_out = numeric[result["split"] == "test"]
    median = numeric[result["split"] == "train"]["hgb"].median()
    predictions = (held_out["predicted_hgb"], held_out["previous_hgb"], median)
    model_mae, last_value_mae, median_mae = (
        (held_out["hgb"] - predicted).abs().mean() for predicted in predictions
    )
    assert np.isfinite(numeric["predicted_hgb"]).all() and model_mae < min(
        last_value_mae, 0.8 * median_mae
    )


def test_correction_risk_uses_only_first_versions(spark, folder):
    source = LabSource.from_folder(spark, folder)
    predictions = to_indexed_pandas(
        corrections.predict_correction_risk(source, queries.TRAINING_CUTOFF)
    )
    corrected_ids = run_sql(
        """SELECT id FROM lab_measurecontext m JOIN lab_measurecontext_audit a USING (id) GROUP BY id
        HAVING first(a.numericvalue ORDER BY a.committed_at) IS DISTINCT FROM first(m.numericvalue) ORDER BY id""",
        folder,
    )
    assert (
        list(predictions.index[predictions["corrected"]])
        == corrected_ids["id"].to_pylist()
    )
    held_out = predictions[predictions["split"] == "test"]
    assert area_under_roc(held_out["corrected"], held_out["score"]) > 0.8

    # Check for label leakage: reverting the held-out corrections must not change any score.
    audit_df = source.audit_trail(MEASUREMENTS)
    original_df = (
        audit_df.groupBy("id")
        .agg(min_by(struct("*"), "committed_at").alias("row"))
        .select("row.*")
    )
    reverted_df = original_df.where(
        col("committed_at") >= queries.TRAINING_CUTOFF.isoformat()
    )
    overrides = {
        MEASUREMENTS: source.measurements.join(
            reverted_df, "id", "left_anti"
        ).unionByName(reverted_df),
        MEASUREMENTS + AUDIT_SUFFIX: audit_df.join(reverted_df, "id", "left_anti"),
    }
    rescored = to_indexed_pandas(
        corrections.predict_correction_risk(
            source.replacing(overrides), queries.TRAINING_CUTOFF
        )
    )
    assert np.allclose(rescored["score"], predictions["score"], atol=1e-4)


def test_forecast_captures_weekly_seasonality_and_is_robust_to_spikes(spark, lab):
    lines_per_weekday = [30, 28, 26, 25, 24, 12, 0]
    start = date(2026, 3, 1)
    for offset in range(-69, 22):
        lab.order(offset, day(offset))
        for i in range(
            lines_per_weekday[day(offset).weekday()] * (8 if offset in (-3, 5) else 1)
        ):
            lab.line(offset * 1000 + i, offset, day(offset))
    forecast = (
        workload.forecast_lines(lab.source(spark), start)
        .toPandas()
        .sort_values("forecast_date")
    )
    cbc_forecast = forecast[forecast["assay_id"] == CBC]
    assert list(cbc_forecast["forecast_date"]) == [
        start + timedelta(days) for days in range(21)
    ]
    expected = [
        lines_per_weekday[date_.weekday()] for date_ in cbc_forecast["forecast_date"]
    ]
    assert np.allclose(cbc_forecast["predicted_lines"], expected, atol=0.5)
    assert cbc_forecast["actual_lines"].sum() == sum(expected) + 7 * 25
    assert (
        len(forecast) == 4 * 21
        and (forecast[forecast["assay_id"] != CBC]["predicted_lines"] == 0).all()
    )


def test_clusters_are_compact_and_converged(spark, folder, vectors):
    result = to_indexed_pandas(queries.cluster_blood_counts(spark, folder))
    labels = result["cluster_id"].to_numpy()
    points = vectors.to_numpy()
    assert list(result.index) == list(vectors.index) and set(labels) == set(range(5))
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == k].mean(axis=0), axis=1)
            for k in range(5)
        ],
        axis=1,
    )
    assert np.allclose(result["distance"], distances[np.arange(len(labels)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (result["distance"] ** 2).sum() <= 0.7 * (points**2).sum()


def test_outlier_scores_are_squared_mahalanobis_distances(spark, folder, vectors):
    expected = np.einsum("ij,jk,ik->i", vectors, np.linalg.inv(vectors.cov()), vectors)
    result = to_indexed_pandas(queries.blood_count_outliers(spark, folder))
    assert np.allclose(result["score"], expected) and list(
        result["is_outlier"]
    ) == list(expected > 20.515)


def test_similar_blood_counts_has_high_nearest_neighbour_recall(spark, folder, matrix):
    owners = matrix["patient_pseudo_id"].dropna()
    profiles = matrix.loc[owners.index, list(PROFILE)].astype(float)
    log_values = np.log(profiles[(profiles > 0).all(axis=1)])
    points, owners = (
        (log_values - log_values.mean()) / log_values.std(ddof=0)
    ).to_numpy(), owners[log_values.index].to_numpy()
    kth_distances = [
        np.sort(np.linalg.norm(points[owners != owner] - p, axis=1))[4]
        for owner, p in zip(owners, points)
    ]
    result = to_indexed_pandas(queries.similar_blood_counts(spark, folder))
    assert (result["distance"] <= np.repeat(kth_distances, 5) + 1e-9).mean() > 0.95


def test_age_curves_recover_healthy_range_from_mixed_population(spark):
    rng, size = np.random.default_rng(0), 30_000

    def healthy_median(age):
        return 110 + 40 * (1 - np.exp(-age / 15))

    ages = rng.integers(0, 90, size)
    is_ill = rng.random(size) < 0.2
    deviations = np.where(
        is_ill, rng.normal(-0.35, 0.2, size), rng.normal(0, 0.06, size)
    )
    pdf = pd.DataFrame(
        {
            "case_id": range(size),
            "age_years": ages,
            "value": healthy_median(ages) * np.exp(deviations),
        }
    )
    entries_df = spark.createDataFrame(pdf).selectExpr(
        "*",
        "string(case_id) patient_pseudo_id",
        "'HGB' parametr_name",
        "string(NULL) unit",
        "'1' sex",
    )
    curve = age_curves.reference_curves(
        SimpleNamespace(entries=entries_df.select)
    ).toPandas()
    assert (
        sorted(curve["age_years"]) == list(range(90))
        and curve["patients"].sum() == size
    )
    for column, z in (("lower_limit", -1.96), ("median", 0), ("upper_limit", 1.96)):
        assert np.allclose(
            curve[column],
            healthy_median(curve["age_years"]) * np.exp(0.06 * z),
            rtol=0.03,
        )
    assert curve["healthy_share"].iloc[0] == pytest.approx(0.8, abs=0.03)


def test_swapped_samples_score_higher_than_single_parameter_outliers(spark):
    rng = np.random.default_rng(0)
    n_patients = 300
    n_visits = 5
    n_params = 8
    levels = rng.normal(0, 0.3, (n_patients, 1, n_params)) + rng.normal(
        0, 0.05, (n_patients, n_visits, n_params)
    )
    levels[:20, 3] = levels[19::-1, 3].copy()
    levels[20:40, 3, 0] += np.log(10)
    patient, visit, parameter = np.indices(levels.shape).reshape(3, -1)
    pdf = pd.DataFrame(
        {
            "person": patient,
            "visit": visit,
            "parameter": parameter,
            "value": np.exp(4 + levels.ravel()),
        }
    )
    entries_df = spark.createDataFrame(pdf).selectExpr(
        "person * 10 + visit case_id",
        "string(person) patient_pseudo_id",
        "TIMESTAMP_NTZ '2026-01-01' + INTERVAL 1 DAY * visit collected_at",
        "string(parameter) parametr_name",
        "string(NULL) unit",
        "value",
    )
    result = to_indexed_pandas(
        mixups.mixup_scores(SimpleNamespace(entries=entries_df.select))
    )
    is_swapped = result.index.isin([patient_id * 10 + 3 for patient_id in range(20)])
    assert len(result) == n_patients * (n_visits - 1)
    assert area_under_roc(is_swapped, result["score"]) > 0.99
    assert (
        result["is_suspect"][is_swapped].mean() >= 0.9
        and not result["is_suspect"][~is_swapped].any()
    )


def test_outlier_scores_are_null_when_a_parameter_is_constant(spark, lab):
    rng = np.random.default_rng(0)
    for case_id in range(49):
        lab.case(case_id, day(1), "133.3")
        for parameter in (WBC, MCV, MCHC, PLT):
            lab.measurement(
                100 * parameter + case_id, case_id, parameter, rng.integers(1, 99)
            )
    outliers_df = patterns.outliers(SourceResults(lab.source(spark)))
    assert rows_of(outliers_df) == [(case_id, None, None) for case_id in range(49)]


def test_forecast_outperforms_previous_month_mean(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    forecast = queries.forecast_workload(spark, folder).toPandas()
    february = workload.forecast_lines(
        LabSource.from_folder(spark, folder), date(2026, 2, 1), 28
    ).toPandas()
    baseline = forecast["assay_id"].map(
        february.groupby("assay_id")["actual_lines"].mean()
    )
    errors = [
        (forecast["actual_lines"] - predicted).abs().sum()
        for predicted in (forecast["predicted_lines"], baseline)
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_forecast_includes_old_observations_with_decayed_weights(spark, lab):
    for offset, assay_id in [
        *((offset, CBC) for offset in range(-60, 1)),
        (-799, BIO),
        (-827, CONTROL),
    ]:
        lab.order(offset, day(offset))
        lab.line(offset, offset, day(offset), assay_id=assay_id)
    forecast = collect_as_dict(
        workload.forecast_lines(lab.source(spark), date(2026, 3, 1), 1),
        "assay_id",
        "predicted_lines",
    )
    assert 0 < forecast[BIO] < forecast[CBC] / 1_000 and forecast[UNCODED] == 0
    assert forecast[BIO] / forecast[CONTROL] == pytest.approx(2)


def test_age_curves_are_flat_for_small_groups(spark, lab):
    for case_id, hgb in enumerate([120, 130, 135, 140, 150]):
        lab.case(case_id, day(1), hgb, birthdate=date(1990 + case_id, 1, 1))
    lab.case(9, day(1), 111, sex=2)
    curves = (
        age_curves.reference_curves(SourceResults(lab.source(spark)))
        .toPandas()
        .set_index("sex")
    )
    male, female = curves.loc["1"], curves.loc["2"]
    assert sorted(male["age_years"]) == [32, 33, 34, 35, 36] and set(
        male["support"]
    ) == {5}
    assert (
        np.ptp(male["median"]) < 1e-9
        and (male["lower_limit"] < 125).all()
        and (male["upper_limit"] > 145).all()
    )
    assert (female["support"], female["median"]) == (1, pytest.approx(111))


def test_mixup_scores_handle_rare_or_constant_parameter(spark, lab):
    for case_id in (1, 2, 3):
        lab.case(case_id, day(case_id), 130)
    scores = rows_of(
        mixups.mixup_scores(SourceResults(lab.source(spark))),
        "case_id",
        "score",
        "is_suspect",
    )
    assert scores == [(2, pytest.approx(0), False), (3, pytest.approx(0), False)]
