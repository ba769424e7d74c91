"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a fixed grid of candidate cutoffs. A held-out set of labelled documents gives an exact binomial
(Clopper-Pearson) upper bound on the fraction of good documents that each cutoff would reject in each stratum. A
Bonferroni correction makes these bounds hold simultaneously, so the guarantee covers any set of cutoffs whose bounds
sum to at most the risk budget, even one selected using the same labels. See Angelopoulos et al., "Learn then Test"
(2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, size, when

from assaymart.llm.documents import pack_documents, unpack_documents
from assaymart.llm.quality_signals import SIGNALS, compute_text_signals
from assaymart.operators.joins import BatchKeyFilter, broadcast_if_small, null_safe_join
from assaymart.sources.scratch import materialize

# Always reject texts with fewer than 20 words or over 30% of their words in repeated n-grams, regardless of labels.
BASE_FAILURE_CONDITION = (
    "signals.n_words < 20 OR 100 * signals.n_repeat_words > 30 * signals.n_words"
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a text when the ratio of two signals exceeds a cutoff chosen from an ascending ``grid``."""

    name: str
    numerator: str
    denominator: str
    grid: tuple[float, ...]

    @property
    def ratio(self) -> str:
        """The ratio as a SQL expression over the ``signals`` struct column."""
        return f"signals.{self.numerator} / greatest(signals.{self.denominator}, 1)"


_RATIO_GRID = (0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", _RATIO_GRID),
    QualityRule("capitals", "n_capitals", "word_chars", _RATIO_GRID),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", _RATIO_GRID),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", (0.05, 0.1, 0.15, 0.2, 0.25)
    ),
    QualityRule(
        "word_length",
        "word_chars",
        "n_words",
        (5.0, 6.0, 6.5, 7.0, 7.5, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0),
    ),
)


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the ``cutoffs``, good document count (``n_good``) and ``risk_bound`` for each labelled stratum.

    If the labelled documents are a random sample, then with the given ``confidence`` no stratum's cutoffs reject more
    than ``risk`` of its good documents that pass the base rules. Within that budget, cutoffs are selected greedily to
    reduce misclassifications on the labelled set. ``cutoffs`` maps each rule name to its cutoff, omitting rules that
    give no improvement or for which the stratum has too few labels.

    ``labels`` contains ``doc_id`` and ``quality`` (1 for good, 0 for bad). Label rows with a null are ignored, and a
    document with multiple labels is good if any of them is good. Null is treated as a stratum of its own.
    """
    doc_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(expr("max(quality) > 0 AS is_good"))
    )
    corpus = docs.select("doc_id", "text", col(stratum).cast("string").alias("stratum"))
    candidate_docs = BatchKeyFilter(doc_labels, "doc_id").rows_near(corpus, "doc_id")
    doc_signals = candidate_docs.select(
        "doc_id", "stratum", compute_text_signals(col("text")).alias("signals")
    )
    levels = [
        expr(" + ".join(f"int({rule.ratio} > {cutoff}D)" for cutoff in rule.grid))
        for rule in rules
    ]
    # Documents that exceed the same cutoffs are equivalent for calibration, so grid sizes bound the rows per stratum.
    level_counts = materialize(
        null_safe_join(
            doc_signals.filter(f"NOT ({BASE_FAILURE_CONDITION})"),
            doc_labels,
            ["doc_id"],
        )
        .groupBy("stratum", "is_good", array(*levels).alias("levels"))
        .count()
    )
    num_tests = level_counts.select("stratum").distinct().count() * sum(
        len(rule.grid) for rule in rules
    )
    alpha = (1 - confidence) / max(num_tests, 1)

    def choose_cutoffs(stratum_counts: pa.Table) -> pa.Table:
        return _calibrate_stratum(stratum_counts, rules, risk, alpha)

    schema = (
        "stratum string, cutoffs map<string, double>, n_good long, risk_bound double"
    )
    return materialize(
        level_counts.groupBy("stratum").applyInArrow(choose_cutoffs, schema)
    )


def apply_quality_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the quality signals, ``base_failed``, ``failed_rules`` (rule names) and ``kept`` to every row of ``docs``.

    Null or empty text fails the base rules. A ratio equal to its cutoff passes. In a stratum without cutoffs, only the
    base rules apply. Each row is evaluated independently, regardless of its ID.
    """
    doc_signals = pack_documents(docs).select(
        "doc",
        col("doc")[stratum].cast("string").alias("stratum"),
        compute_text_signals(col("doc.text")).alias("signals"),
    )
    cutoff_lookup = broadcast_if_small(
        cutoffs.select("stratum", "cutoffs"), cutoffs.count(), limit=100_000
    )
    failure_exprs = [
        when(expr(rule.ratio) > col("cutoffs")[rule.name], rule.name) for rule in rules
    ]
    failed_rules = array_compact(array(*failure_exprs))
    return unpack_documents(
        null_safe_join(doc_signals, cutoff_lookup, ["stratum"], "left"),
        **{name: col("signals")[name] for name in SIGNALS},
        base_failed=expr(BASE_FAILURE_CONDITION),
        failed_rules=failed_rules,
        kept=~expr(BASE_FAILURE_CONDITION) & (size(failed_rules) == 0),
    )


def binomial_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound: the rate at which ``P(X <= successes)`` equals ``alpha``."""
    if successes >= trials:
        return 1.0
    counts = np.arange(successes + 1)
    log_binom_coeffs = np.append(
        0.0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = successes / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _calibrate_stratum(
    level_counts: pa.Table, rules: Sequence[QualityRule], risk: float, alpha: float
) -> pa.Table:
    """Calibrate the cutoffs for a single stratum.

    A document's level for a rule is the number of cutoffs it exceeds, so cutoff ``i`` rejects levels above ``i``.
    """
    levels = (
        level_counts["levels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
        .T
    )
    counts = level_counts["count"].to_numpy()
    good_counts = counts * level_counts["is_good"].to_numpy()
    n_good = int(good_counts.sum())

    def compute_bound(n_rejected: int) -> float:
        return (
            binomial_upper_bound(n_rejected, n_good, alpha)
            if n_rejected < risk * n_good
            else 1.0
        )

    # The index one past the end of the grid disables the rule and has zero risk.
    bounds = [
        np.array(
            [
                *map(
                    compute_bound,
                    _sum_rejected_weights(
                        rule_levels, good_counts, len(rule.grid)
                    ).tolist(),
                ),
                0.0,
            ]
        )
        for rule, rule_levels in zip(rules, levels)
    ]
    cutoff_indices = _select_cutoffs(levels, counts - 2 * good_counts, bounds, risk)
    cutoffs = [
        (rule.name, rule.grid[idx])
        for rule, idx in zip(rules, cutoff_indices)
        if idx < len(rule.grid)
    ]
    return pa.table(
        {
            "stratum": level_counts["stratum"][:1],
            "cutoffs": pa.array([cutoffs], pa.map_(pa.string(), pa.float64())),
            "n_good": [n_good],
            "risk_bound": [
                sum(
                    rule_bounds[idx] for rule_bounds, idx in zip(bounds, cutoff_indices)
                )
            ],
        }
    )


def _select_cutoffs(
    levels: np.ndarray,
    rejection_gains: np.ndarray,
    bounds: list[np.ndarray],
    risk: float,
) -> list[int]:
    """Greedily select a cutoff for each rule and return the grid indices.

    ``rejection_gains`` is the gain from rejecting each group of documents: its bad count minus its good count. Each
    step picks the cutoff within the risk budget that has the highest gain over the documents not yet rejected. Ties go
    to the earliest rule's most lenient cutoff. A rule that only catches already rejected documents stays disabled.
    """
    cutoff_indices = [len(rule_bounds) - 1 for rule_bounds in bounds]
    while True:
        remaining_gains = rejection_gains * (
            levels <= np.array(cutoff_indices)[:, None]
        ).all(axis=0)
        remaining_budget = risk - sum(
            rule_bounds[idx] for rule_bounds, idx in zip(bounds, cutoff_indices)
        )
        candidates = [
            (gain, -rule_idx, cutoff_idx)
            for rule_idx, rule_bounds in enumerate(bounds)
            for cutoff_idx, gain in enumerate(
                _sum_rejected_weights(
                    levels[rule_idx], remaining_gains, len(rule_bounds) - 1
                )
            )
            if gain > 0
            and rule_bounds[cutoff_idx] - rule_bounds[cutoff_indices[rule_idx]]
            <= remaining_budget
        ]
        if not candidates:
            return cutoff_indices
        _, negated_rule_idx, cutoff_idx = max(candidates)
        cutoff_indices[-negated_rule_idx] = cutoff_idx


def _sum_rejected_weights(
    levels: np.ndarray, weights: np.ndarray, grid_size: int
) -> np.ndarray:
    """Return the total weight of the documents rejected by each cutoff in a grid."""
    level_weights = np.bincount(levels, weights, grid_size + 1).astype(np.int64)
    return level_weights.sum() - np.cumsum(level_weights)[:-1]
