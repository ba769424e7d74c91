"""The history fact table: each case's previous cases, and its value deltas against the most recent one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    isnull,
    lit,
    map_values,
    size,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from assaymart.functions.documents import (
    delta_check,
    fingerprint,
    count_items,
    null_if_empty,
    shuffle_with_packed_panels,
)
from assaymart.functions.reuse import built_once
from assaymart.mart.log import Load
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, HISTORIES, UPDATED_AT
from assaymart.operators.asof import top_n_before
from assaymart.operators.grouping import top_per_key
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import (
    BatchKeyFilter,
    null_safe_join,
    filter_by_batch_keys,
)
from assaymart.operators.merge import ACTION, INSERTED, UPDATED, with_deletions
from assaymart.operators.series import Series
from assaymart.settings import HISTORY_DEPTH
from assaymart.sources.scratch import materialize_batch

# A typical panel takes about as much memory as this many flat rows.
_PANEL_WEIGHT = 2


@built_once
def on_timeline() -> Column:
    """Return whether a case has a patient and a collection time. Other cases have no history and appear in none."""
    return col("patient_pseudo_id").isNotNull() & col("collected_at").isNotNull()


def build_patient_series(
    df: DataFrame, *partition_columns: str, weight: int = 0
) -> Series:
    """Group stored cases or results into a series per patient and ``partition_columns``, ordered by time and case id."""
    return Series.of(
        df.filter(on_timeline()),
        ["patient_pseudo_id", *partition_columns],
        ["collected_at", "case_id"],
        weight,
    )


def with_history(cases: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Add ``historical_results`` and ``delta_check`` to stored cases, which must cover each patient's full timeline.

    The history holds the latest strictly earlier cases of any assay, newest first. The deltas compare the panel with
    the newest of them. Both columns are null rather than empty.
    """
    series = build_patient_series(
        cases.withColumnRenamed("indices_json", "indices"),
        weight=_PANEL_WEIGHT * (1 + depth),
    )
    timeline_cases = (
        top_n_before(series, "historical_results", ["collected_at", "indices"], depth)
        .withColumnRenamed("indices", "indices_json")
        .withColumn("delta_check", _deltas_since_previous())
        .withColumns({name: null_if_empty(col(name)) for name in HISTORIES.mutable})
    )
    return timeline_cases.unionByName(
        cases.filter(~on_timeline()), allowMissingColumns=True
    )


def get_recomputation_scope(
    mart: Mart, window: LoadWindow, depth: int = HISTORY_DEPTH
) -> DataFrame:
    """Return the ids of the cases that an incremental run must read.

    ``is_affected`` marks the cases changed in the window and every later case of the same patients. The rest are
    the few earlier cases that can appear in their histories, which avoids reading a long timeline in full.

    Hourly windows overlap by a day. Patients with no case added, removed or changed since the last run are skipped,
    because their histories would be unchanged.
    """
    unprocessed = mart.changed_since(CASES, window, unseen_by=HISTORIES.target)
    affected_patients = (
        filter_by_batch_keys(mart.versions(CASES), unprocessed, "case_id")
        .select("patient_pseudo_id")
        .distinct()
    )
    first_changes = materialize_batch(
        filter_by_batch_keys(
            mart.changed_since(CASES, window),
            materialize_batch(affected_patients),
            "patient_pseudo_id",
        )
        .filter(on_timeline())
        .groupBy("patient_pseudo_id")
        .agg(F.min("collected_at").alias("first_change"))
    )
    cases = mart.read_around(
        CASES, BatchKeyFilter(first_changes, "patient_pseudo_id"), "patient_pseudo_id"
    )
    is_affected = window.contains(col(UPDATED_AT)) | expr("collected_at > first_change")
    patient_cases = materialize_batch(
        null_safe_join(cases, first_changes, ["patient_pseudo_id"]).select(
            "case_id",
            "patient_pseudo_id",
            "collected_at",
            "first_change",
            is_affected.alias("is_affected"),
        )
    )
    newest_first = [desc("collected_at"), desc("case_id")]
    lookback_cases = top_per_key(
        patient_cases.filter("collected_at < first_change"),
        ["patient_pseudo_id"],
        newest_first,
        depth,
        "n",
    )
    return (
        patient_cases.filter("collected_at >= first_change")
        .select("case_id", "is_affected")
        .union(lookback_cases.select("case_id", "is_affected"))
        .union(unprocessed.filter(~on_timeline()).selectExpr("case_id", "true"))
    )


def compare_with_stored_history(
    cases: DataFrame, stored: DataFrame, *extra_columns: str
) -> DataFrame:
    """Apply :func:`with_history` and flag changes against ``stored`` in ``history_differs`` and ``deltas_differ``.

    Both flags are null for a case with no stored row. A history is several times as wide as a panel, so to avoid
    shuffling histories, only the fingerprints of the stored row are joined to each case before its history is built.
    """
    history_hash, deltas_hash = (
        fingerprint([stored.schema[name]]) for name in HISTORIES.mutable
    )
    fingerprints = stored.select(
        "case_id",
        history_hash.alias("stored_history"),
        deltas_hash.alias("stored_deltas"),
    )
    cases = cases.select(
        "case_id", "patient_pseudo_id", "collected_at", "indices_json", *extra_columns
    )
    joined = shuffle_with_packed_panels(
        cases, lambda packed: packed.join(fingerprints.hint("merge"), "case_id", "left")
    )
    histories = with_history(materialize_batch(joined))
    return histories.withColumns(
        {
            "history_differs": col("stored_history") != history_hash,
            "deltas_differ": col("stored_deltas") != deltas_hash,
        }
    )


def load_history(mart: Mart, window: LoadWindow) -> list[Load]:
    """Recompute histories for the cases changed in the window and every later case of the same patients."""
    if mart.is_all_changed(CASES, window, unseen_by=HISTORIES.target):
        if mart.is_empty(HISTORIES):
            return [mart.merge(HISTORIES, with_history(mart.read(CASES)), window.end)]
        histories = compare_with_stored_history(mart.read(CASES), mart.read(HISTORIES))
    else:
        scope = materialize_batch(get_recomputation_scope(mart, window))
        case_filter = BatchKeyFilter(scope, "case_id")
        cases = mart.read_touched(CASES, case_filter, "case_id").join(
            scope.hint("merge"), "case_id"
        )
        stored = mart.read_around(HISTORIES, case_filter, "case_id")
        histories = compare_with_stored_history(cases, stored, "is_affected").filter(
            "is_affected"
        )
    return [mart.write(HISTORIES, _select_changed_rows(histories), window.end)]


def renew_timelines(mart: Mart, case_changes: Load) -> Load:
    """Write the history changes for an uncommitted load of changed and deleted cases.

    A regular refresh only recomputes the cases after a case's current position. This recomputes the full timeline of
    each case's previous and current patient, so that no history still references a moved or deleted case.
    """
    preview = mart.preview(case_changes)
    changed_keys = mart.keys_of(CASES, case_changes)
    changed_cases = mart.read_load(CASES, case_changes)
    case_versions = mart.read_touched(
        CASES, BatchKeyFilter(changed_keys, "case_id"), "case_id"
    ).union(changed_cases)
    patient_filter = BatchKeyFilter(
        materialize_batch(case_versions.select("patient_pseudo_id").distinct()),
        "patient_pseudo_id",
    )
    patient_cases = preview.read_touched(CASES, patient_filter, "patient_pseudo_id")
    cases = patient_cases.union(changed_cases.filter("patient_pseudo_id IS NULL"))

    case_filter = BatchKeyFilter(
        materialize_batch(cases.select("case_id").union(changed_keys)), "case_id"
    )
    stored = mart.read_around(HISTORIES, case_filter, "case_id")
    upserts = _select_changed_rows(compare_with_stored_history(cases, stored))
    orphaned_keys = changed_keys.join(changed_cases, "case_id", "left_anti").join(
        stored, "case_id", "left_semi"
    )
    return mart.write(
        HISTORIES, with_deletions(upserts, orphaned_keys), case_changes.run_time
    )


@built_once
def history_summary() -> dict[str, Column]:
    """Return the scalar summary expressions for a history row, keyed by column name."""
    history = col("historical_results")
    deltas = col("delta_check")
    return {
        "history_len": count_items(history["collected_at"]),
        "history_entries": zeroifnull(
            aggregate(history["indices"], lit(0), lambda acc, panel: acc + size(panel))
        ),
        "previous_at": get(history["collected_at"], 0),
        "oldest_at": try_element_at(history["collected_at"], lit(-1)),
        "delta_count": count_items(deltas),
        "max_abs_delta": array_max(transform(map_values(deltas), F.abs)),
    }


def explode_deltas(histories: DataFrame) -> DataFrame:
    """Return one row per case and delta, with a history summary. A case without deltas gets one row with a null delta."""
    return histories.withColumns(history_summary()).select(
        "case_id",
        explode_outer("delta_check").alias("delta_key", "delta_pct"),
        "history_len",
        "history_entries",
        "previous_at",
        "oldest_at",
        UPDATED_AT,
    )


def _select_changed_rows(histories: DataFrame) -> DataFrame:
    """Keep the new and changed rows from :func:`compare_with_stored_history` and add their ``action``."""
    is_new = isnull("history_differs")
    is_changed = expr("history_differs OR deltas_differ")
    actions = when(is_new, lit([INSERTED])).when(is_changed, lit([UPDATED]))
    # Explode instead of filtering: predicate pushdown would inline the whole delta check and evaluate it several times.
    return histories.withColumn(ACTION, explode(actions))


@built_once
def _deltas_since_previous() -> Column:
    return delta_check(col("indices_json"), get("historical_results", 0)["indices"])
