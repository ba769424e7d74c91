"""Predict which newly stored measurements will later be corrected."""

import json
from datetime import datetime

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    from_json,
    lit,
    log2,
    posexplode,
    rint,
    signum,
    struct,
    to_json,
    try_divide,
    zeroifnull,
)

from assaymart.models.learning import TRAIN, fit_logistic, sigmoid, split_by_time
from assaymart.operators.grouping import first_per_key
from assaymart.operators.joins import broadcast_if_small, null_safe_join
from assaymart.sources import schemas
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import materialize

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def predict_correction_risk(source: LabSource, cutoff: datetime) -> DataFrame:
    """Predict the probability that each measurement's first stored value is later corrected.

    Features come from the first version only, and training uses only versions committed before ``cutoff``. The features
    are low-cardinality categoricals, so the regression is fitted on counts per combination rather than individual rows.
    """
    features = _feature_columns()
    split = split_by_time(col("committed_at"), cutoff).alias("split")
    version = struct(
        "numericvalue",
        split,
        *(feature.alias(name) for name, feature in features.items()),
    )
    first_versions = first_per_key(
        source.audit_trail(schemas.MEASUREMENTS), ["id"], ["committed_at"]
    )
    labelled_df = materialize(
        source.measurements.select("id", version.alias("latest"))
        .join(
            materialize(first_versions.select("id", version.alias("first"))).hint(
                "merge"
            ),
            "id",
            "left",
        )
        .withColumn("first", coalesce("first", "latest"))
        .select(
            col("id").alias("measurecontext_id"),
            (~col("first.numericvalue").eqNullSafe(col("latest.numericvalue"))).alias(
                "corrected"
            ),
            *(f"first.{name}" for name in ("split", *features)),
        )
    )
    is_training = col("split") == TRAIN
    label_counts = array(
        count_if(is_training & ~col("corrected")),
        count_if(is_training & col("corrected")),
    )
    groups = materialize(
        labelled_df.groupBy(*features).agg(label_counts.alias("outcomes"))
    )

    # Add interactions: deviation from the reference range varies by parameter and matters more for manual entries.
    terms = [
        *([name] for name in features),
        ["parameter", "magnitude"],
        ["manual", "magnitude"],
    ]
    groups = groups.withColumn(
        "terms", array(*(to_json(struct(*term), _KEEP_NULLS_OPTIONS) for term in terms))
    )
    train_df = groups.select(
        "terms", posexplode("outcomes").alias("label", "weight")
    ).filter(col("weight") > 0)
    encoder = CountVectorizer(inputCol="terms", outputCol="features").fit(train_df)
    intercept, coefficients = fit_logistic(encoder.transform(train_df), penalty=3.0)
    coef_map = from_json(
        lit(json.dumps(dict(zip(encoder.vocabulary, coefficients)))),
        "map<string, double>",
    )
    log_odds = aggregate(
        "terms", lit(intercept), lambda acc, term: acc + zeroifnull(coef_map[term])
    )
    scores = broadcast_if_small(
        groups.select(*features, sigmoid(log_odds).alias("score")), groups.count()
    )
    return null_safe_join(labelled_df, scores, list(features), "left").select(
        "measurecontext_id", "corrected", "split", "score"
    )


def _feature_columns() -> dict[str, Column]:
    value = col("numericvalue")
    ref_min = col("normalminvalue")
    ref_max = col("normalmaxvalue")
    midpoint = coalesce(
        (zeroifnull(ref_min).cast("double") + ref_max.cast("double")) / 2,
        ref_min.cast("double"),
    )
    log2_ratio = rint(log2(try_divide(value.cast("double"), midpoint))).cast("int")
    return {
        "manual": col("wasenteredmanually"),
        "parameter": col("measureparameter_id"),
        "method": col("method_id"),
        "is_flagged": col("lessflag") | col("moreflag"),
        "sign": signum(value).cast("int"),
        "magnitude": log2_ratio,
    }
