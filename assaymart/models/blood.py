"""Models that predict a patient's sex and next haemoglobin result from blood counts."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    lit,
    right,
    sqrt,
    stddev,
    struct,
    when,
    zeroifnull,
)

from assaymart.clinical.populations import BLOOD_PARAMETERS, blood_counts
from assaymart.functions.times import DAY, elapsed
from assaymart.mart.history import build_patient_series
from assaymart.mart.results import Results
from assaymart.models.learning import (
    TEST,
    TRAIN,
    clip,
    fit_logistic,
    linear_predictor,
    sigmoid,
    split_by_time,
    filter_training_rows,
    compute_percentile_ranges,
)
from assaymart.operators.asof import aggregate_strictly_before
from assaymart.operators.joins import null_safe_join
from assaymart.operators.series import WindowFrame, previous_row, total
from assaymart.settings import FEMALE, MALE
from assaymart.sources.scratch import materialize

_TEST_SPLIT_SUFFIXES = ("0", "1", "2", "3")
# Blood counts begin to differ by sex at about this age.
_PUBERTY_AGE = 14
# Exponential decay time for the weight of the previous result relative to the patient's historical mean.
_DECAY_DAYS = 30


def sex_scores(results: Results) -> DataFrame:
    """Predict the probability that each blood count is from a male patient, by logistic regression on values and age.

    The train/test split uses the last digit of the pseudonym, so no patient appears in both sets. Patients are weighted
    equally, so the arbitrary sex of a placeholder identity cannot bias the model.
    """
    value_cols = [name.lower() for name in BLOOD_PARAMETERS]
    patient_split = when(
        right("patient_pseudo_id", lit(1)).isin(*_TEST_SPLIT_SUFFIXES), TEST
    ).otherwise(TRAIN)
    cases = materialize(
        blood_counts(results, ("patient_pseudo_id", "age_years", "sex"))
        .withColumn(
            "split",
            when(col("sex").isin(MALE, FEMALE), patient_split).otherwise("unlabelled"),
        )
        .drop("low_flags", "high_flags")
    )
    scaled_features = {
        name: zeroifnull(
            (clip(col(name), low, high) - median)
            * (4 / (high - low) if high > low else 0.0)
        )
        for name, (low, median, high) in compute_percentile_ranges(
            filter_training_rows(cases), [*value_cols, "age_years"]
        ).items()
    }
    terms = [
        term
        for name in scaled_features
        for term in (name, f"{name} * {name}", f"IF(is_child, {name}, 0)")
    ]
    cases = cases.withColumns(
        {"is_child": col("age_years") < _PUBERTY_AGE, **scaled_features}
    )
    cases = cases.withColumn("terms", array(*map(expr, terms)))

    train_cases = filter_training_rows(cases)
    weights = train_cases.groupBy("patient_pseudo_id").agg(
        (1 / count("*")).alias("weight")
    )
    train_df = null_safe_join(train_cases, weights, ["patient_pseudo_id"]).select(
        array_to_vector("terms").alias("features"),
        (col("sex") == MALE).cast("double").alias("label"),
        "weight",
    )
    score = sigmoid(linear_predictor("terms", *fit_logistic(train_df, penalty=2.0)))
    return cases.select("case_id", "sex", "split", score.alias("score"))


def predict_haemoglobin(results: Results, cutoff: datetime) -> DataFrame:
    """Predict haemoglobin from patient history for each blood count that has a prior result.

    A linear model trained on cases before ``cutoff`` combines the previous result, the mean of all prior results and
    the patient's sex, with interaction terms for the recency and number of prior results.
    """
    header_cols = ("patient_pseudo_id", "collected_at", "sex")
    cases = materialize(
        blood_counts(results, header_cols).select("case_id", *header_cols, "hgb")
    )
    cases = cases.dropna(subset=["patient_pseudo_id", "hgb"])
    cases = cases.withColumn("split", split_by_time(col("collected_at"), cutoff))
    low, median, high = compute_percentile_ranges(filter_training_rows(cases), ["hgb"])[
        "hgb"
    ]
    cases = cases.withColumn("label", clip(col("hgb"), low, high) - median)
    features_df = aggregate_strictly_before(
        build_patient_series(cases),
        previous=previous_row(struct("collected_at", "hgb", "label")),
        earlier=total(lit(1), WindowFrame.BEFORE),
        earlier_sum=total(col("label"), WindowFrame.BEFORE),
    ).dropna(subset="previous")

    previous_value = col("previous.label")
    history_mean = col("earlier_sum") / col("earlier")
    recency = exp(
        -elapsed(col("previous.collected_at"), col("collected_at"), DAY) / _DECAY_DAYS
    )
    sex = when(col("sex") == MALE, 1.0).when(col("sex") == FEMALE, -1.0).otherwise(0.0)
    inv_sqrt_count = 1 / sqrt("earlier")
    terms = [
        previous_value,
        history_mean,
        sex,
        (previous_value - history_mean) * recency,
    ]
    features_df = materialize(
        features_df.withColumn(
            "terms", array(*terms, *(term * inv_sqrt_count for term in terms))
        )
    )

    prediction = col("previous.hgb").cast("double")
    train_df = filter_training_rows(features_df).select(
        array_to_vector("terms").alias("features"), "label"
    )
    if train_df.agg(stddev("label")).collect()[0][0]:
        model = LinearRegression(solver="normal", regParam=0.1).fit(train_df)
        prediction = linear_predictor(
            "terms", model.intercept + median, model.coefficients.toArray().tolist()
        )
    return features_df.select(
        "case_id",
        "hgb",
        col("previous.hgb").alias("previous_hgb"),
        "split",
        prediction.alias("predicted_hgb"),
    )
