"""Estimation of match weights and linkage of orders to patients."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    least,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from assaymart.functions.labels import first_matching_label
from assaymart.functions.rules import live_strict
from assaymart.identity.linkage.comparison import (
    FIELD_OUTCOMES,
    Outcome,
    compare_records,
)
from assaymart.identity.linkage.records import (
    IDENTITY_FIELDS,
    generate_candidate_pairs,
    count_shared_field_values,
    sample_random_pairs,
    record_id,
    build_identity_records,
)
from assaymart.operators.components import connected_components
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import null_safe_join
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import materialize

_EM_ITERATIONS = 50
# Initial m probabilities for EM, in the order SAME, CLOSE, INITIAL, DIFFERENT.
_INITIAL_MATCH_RATES = (0.9, 0.05, 0.02, 0.03)
# Twins agree on every field but the first name, so a model that assumes independent fields would merge them. This
# outcome is estimated like any other, but always prevents a link.
_VETO_OUTCOME = ("first", Outcome.DIFFERENT)


@dataclass(frozen=True)
class LinkageModel:
    """A fitted model. ``one_person`` and ``two_people`` hold the m and u probabilities by field and outcome."""

    orders: DataFrame
    records: DataFrame
    comparisons: DataFrame
    one_person: np.ndarray
    two_people: np.ndarray
    patient_count: int

    @classmethod
    def fit(cls, source: LabSource, window: LoadWindow) -> LinkageModel:
        """Fit the model on non-deleted orders. Patients are those that a load over ``window`` would produce."""
        orders = source.orders.filter(live_strict()).withColumn(
            "record_id", record_id()
        )
        records = materialize(build_identity_records(orders, window, source.salt()))
        counts = records.selectExpr(
            "count(*)", "greatest(count(pseudonym), 1)", "zeroifnull(sum(orders))"
        )
        record_count, patient_count, order_count = counts.collect()[0]

        outcomes = compare_records(col("own"), col("other")).alias("outcomes")
        candidate_exprs = (
            "other.standing AS other",
            "other.orders AS other_orders",
            "other.pseudonym AS match_pseudo_id",
        )
        output_cols = map(
            expr,
            (
                "own.standing",
                "own.orders",
                *candidate_exprs,
                "rival_orders",
                "lookalikes",
            ),
        )
        comparisons = materialize(
            generate_candidate_pairs(records).select(*output_cols, outcomes)
        )

        random_pairs = sample_random_pairs(records, record_count).select(
            outcomes, lit(0).alias("lookalikes")
        )
        u_probs = _ComparisonCounts.of(random_pairs, count("*")).rates()
        m_probs = _ComparisonCounts.of(comparisons, F.sum("orders")).rates_of_matches(
            u_probs, patient_count, order_count, sure_matches=order_count - record_count
        )
        return cls(orders, records, comparisons, m_probs, u_probs, patient_count)

    @property
    def weights(self) -> np.ndarray:
        """The match weight in bits, log2(m / u), for each field and outcome."""
        return np.log2(self.one_person / self.two_people)

    def weight_table(self) -> DataFrame:
        """Return the m and u probabilities, weight and ``bars_link`` flag for each field and possible outcome."""
        params = np.stack(
            [self.one_person, self.two_people, self.weights], axis=-1
        ).tolist()
        rows = [
            (
                field,
                outcome.name.lower(),
                *field_params[outcome],
                (field, outcome) == _VETO_OUTCOME,
            )
            for (field, outcomes), field_params in zip(FIELD_OUTCOMES.items(), params)
            for outcome in outcomes
        ]
        params_schema = "one_person_rate double, two_people_rate double, weight double"
        schema = f"field string, outcome string, {params_schema}, bars_link boolean"
        return self.orders.sparkSession.createDataFrame(rows, schema)

    def links(self, threshold: float = 0.9) -> DataFrame:
        """Return one row per non-deleted order, with the pseudonyms of its identity as entered and its linked patient.

        The ``link`` column records the decision:

        * ``probable``: the order matches a higher-ranked patient with probability above ``threshold``. Links are
          resolved transitively.
        * ``review``: it matches ``match_pseudo_id`` with probability above 0.5, but is left unlinked because a false
          merge does more harm than a missed match.
        * ``exact`` or ``none``: it has no other match, and its identity as entered is or is not a patient.
        """
        matches = materialize(self._best_matches())
        is_confident = col("match_probability") > threshold
        clusters = connected_components(
            matches.filter(is_confident), "standing", "other"
        ).toDF("standing", "root")
        roots = null_safe_join(
            clusters,
            self.records.selectExpr(
                "standing AS root", "pseudonym AS linked_pseudonym"
            ),
            ["root"],
        )
        link_type = first_matching_label(
            probable=is_confident,
            review=~is_confident,
            exact=col("pseudonym").isNotNull(),
            none=lit(True),
        )
        decisions = self.records.join(
            matches.join(roots, "standing", "left"), "standing", "left"
        ).select(
            "record_id",
            col("pseudonym").alias("typed_pseudo_id"),
            coalesce("linked_pseudonym", "pseudonym").alias("patient_pseudo_id"),
            link_type.alias("link"),
            "match_pseudo_id",
            "match_weight",
            "match_probability",
        )
        orders = self.orders.selectExpr("id AS order_id", "record_id")
        return null_safe_join(orders, decisions, ["record_id"]).drop("record_id")

    def _best_matches(self) -> DataFrame:
        """Return each record's best match (``other``) if it outweighs all alternatives combined, including no match."""
        weight = sum(
            self._weight_of(index, field) for index, field in enumerate(FIELD_OUTCOMES)
        )
        # An existing patient's prior is proportional to their order count, and a new patient's to the patient count.
        odds = F.pow(2.0, "match_weight") * col("other_orders") / self.patient_count
        match = struct("odds", "other", "match_pseudo_id", "match_weight")
        veto_field, veto_outcome = _VETO_OUTCOME
        eligible_pairs = self.comparisons.filter(
            col("outcomes")[list(FIELD_OUTCOMES).index(veto_field)]
            != veto_outcome.value
        )
        return (
            null_safe_join(
                eligible_pairs, count_shared_field_values(self.records), ["standing"]
            )
            .withColumn("match_weight", weight)
            .withColumn("odds", odds)
            .groupBy("standing")
            .agg(
                F.max(match).alias("best"),
                expr("sum(odds * (1 + rival_orders / other_orders)) AS all_odds"),
            )
            .selectExpr(
                "standing", "best.*", "best.odds / (1 + all_odds) AS match_probability"
            )
            .filter(col("match_probability") > 0.5)
        )

    def _weight_of(self, index: int, field: str) -> Column:
        """Return a field's match weight, down-weighting agreement on frequent values such as a default birth date."""
        outcome = col("outcomes")[index]
        base_weight = zeroifnull(get(lit(self.weights[index].tolist()), outcome))
        if field not in IDENTITY_FIELDS:
            return base_weight
        frequency_weight = -log2(col(field) / self.patient_count)
        return when(
            outcome == Outcome.SAME.value, least(base_weight, frequency_weight)
        ).otherwise(base_weight)


@dataclass(frozen=True)
class _ComparisonCounts:
    """Counts grouped by comparison vector (only a few thousand exist) and log2 bucket of ``lookalikes``."""

    indicators: np.ndarray
    lookalikes: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, comparisons: DataFrame, count_expr: Column) -> _ComparisonCounts:
        bucket = expr("pow(2, floor(log2(lookalikes + 1))) - 1 AS lookalikes")
        rows = sorted(
            comparisons.groupBy("outcomes", bucket)
            .agg(count_expr.alias("amount"))
            .collect()
        )
        outcomes = np.array([row.outcomes for row in rows]).reshape(
            -1, len(FIELD_OUTCOMES), 1
        )
        count_arrays = (
            np.array([row[name] for row in rows], dtype=float)
            for name in ("lookalikes", "amount")
        )
        return cls(outcomes == np.arange(Outcome.MISSING), *count_arrays)

    def rates(
        self, sample_weights: np.ndarray | float = 1.0, sure_matches: int = 0
    ) -> np.ndarray:
        """Return smoothed outcome probabilities per field, weighting each comparison vector by ``sample_weights``."""
        counts = (
            np.einsum("c,cfo->fo", self.amounts * sample_weights, self.indicators) + 0.5
        )
        counts[:, Outcome.SAME] += sure_matches
        return counts / counts.sum(axis=1, keepdims=True)

    def rates_of_matches(
        self,
        u_probs: np.ndarray,
        patient_count: int,
        order_count: int,
        sure_matches: int,
    ) -> np.ndarray:
        """Estimate the m probabilities by expectation-maximization.

        ``sure_matches`` counts orders that exactly repeat another order's identity. The probability of chance agreement
        is floored at the fraction of patients who agree in the same way, however rare each field's agreement is alone.
        """
        m_probs = np.tile(_INITIAL_MATCH_RATES, (len(FIELD_OUTCOMES), 1))
        for _ in range(_EM_ITERATIONS):
            log_ratios = np.einsum(
                "cfo,fo->cf", self.indicators, np.log(m_probs / u_probs)
            )
            chance_agreement = np.maximum(
                np.exp(-log_ratios.clip(min=0).sum(axis=1)),
                self.lookalikes / patient_count,
            )
            odds = (
                order_count
                / patient_count**2
                * np.exp(log_ratios.clip(max=0).sum(axis=1))
                / chance_agreement
            )
            m_probs = self.rates(odds / (1 + odds), sure_matches)
        return m_probs
