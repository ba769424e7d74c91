"""Command-line interface: ``python -m assaymart <command>``. Any scheduler can run ``refresh`` hourly."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from assaymart.clinical import case_links, courses, deltas, intervals, populations
from assaymart.estimates import patients, values
from assaymart.identity.duplicates import select_master_patients
from assaymart.mart.log import utc_now
from assaymart.mart.patients import pseudonymized_orders
from assaymart.mart.results import Results, StoredResults
from assaymart.mart.store import Mart
from assaymart.mart.tables import STORED_TABLES
from assaymart.models import age_curves, blood, mixups, patterns
from assaymart.operations import analysers
from assaymart.operators.incremental import LoadWindow
from assaymart.plans import (
    consolidation,
    deletions,
    delivery,
    maintenance,
    publishing,
    refresh,
    rotation,
)
from assaymart.quality import mart_checks, result_checks, source_checks
from assaymart.session import build_session
from assaymart.settings import FIRST_WATERMARK, OVERLAP, RETRY_DELAY
from assaymart.sources import schemas
from assaymart.sources.database import Database
from assaymart.sources.extract import extract_increment
from assaymart.sources.lab import LabSource
from assaymart.sources.queries import source_snapshot
from assaymart.sources.staging import stage_sources
from assaymart.streaming.pairing import ARRIVED_ORDERS, WAITING_LINES

# Reports that only require a stored mart.
REPORTS: dict[str, Callable[[Results], DataFrame]] = {
    "abnormal_episodes": courses.episodes,
    "abnormal_followup": courses.followups,
    "abnormal_rates": populations.abnormal_shares,
    "age_reference_curves": age_curves.reference_curves,
    "analyser_agreement": analysers.agreement,
    "analyser_bias": analysers.bias,
    "analyser_drift": analysers.drift,
    "analyser_workload": analysers.workload,
    "approx_cohort_overlap": patients.cohort_overlaps,
    "approx_distinct_patients": patients.patients_by_assay_and_month,
    "approx_reference_percentiles": values.percentiles_by_age,
    "blood_count_matrix": populations.blood_counts,
    "blood_count_outliers": patterns.outliers,
    "cluster_blood_counts": patterns.clusters,
    "comparable_deltas": deltas.same_unit_deltas,
    "delta_alerts": deltas.unusual_deltas,
    "detect_sample_mixups": mixups.mixup_scores,
    "flag_range_mismatch": result_checks.contradicted_flags,
    "frequent_flag_sets": populations.frequent_findings,
    "incomplete_panels": result_checks.missing_results,
    "latest_value": courses.latest_values,
    "nearest_chemistry": case_links.nearest_partners,
    "panel_keys": result_checks.panel_catalogue,
    "parameter_correlations": populations.rank_correlations,
    "patient_trends": courses.trends,
    "personal_baseline": courses.baselines,
    "predict_sex": blood.sex_scores,
    "prior_cases": case_links.previous_cases,
    "repeat_testing": case_links.repeated_tests,
    "repeated_parameters": result_checks.hidden_reruns,
    "similar_blood_counts": patterns.look_alikes,
    "trimmed_reference_intervals": intervals.trimmed_intervals,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "mart" not in options:
        options.run(build_session(), options)
        return
    mart = Mart(build_session(), options.mart)
    if not mart.log.marks and options.run not in (_refresh, _backfill, _unlock):
        raise SystemExit(f"there is no mart at {options.mart}")
    options.run(mart, options)


def _refresh(mart: Mart, options: argparse.Namespace) -> None:
    """Incrementally load all five tables up to the run time."""
    retry_options = dict(retry_delay=RETRY_DELAY, patience=options.wait)
    refresh.refresh(
        _source(mart.spark, options),
        mart,
        options.run_time,
        overlap=options.overlap,
        **retry_options,
    )


def _backfill(mart: Mart, options: argparse.Namespace) -> None:
    """Backfill an empty mart from a start date."""
    refresh.backfill(
        _source(mart.spark, options), mart, options.since, options.run_time
    )


def _replay(mart: Mart, options: argparse.Namespace) -> None:
    """Reset the watermarks to an earlier time and reload everything since then."""
    refresh.replay(_source(mart.spark, options), mart, options.run_time, options.since)


def _rebuild(mart: Mart, options: argparse.Namespace) -> None:
    """Rebuild the mart from scratch, switch readers to it and count the rows that had drifted."""
    report = maintenance.rebuild(
        _source(mart.spark, options), mart, options.run_time, options.since
    )
    report.groupBy("mart_table", "drift").count().orderBy("mart_table", "drift").show(
        truncate=False
    )


def _apply_deletions(mart: Mart, options: argparse.Namespace) -> None:
    """Remove measurements that are soft-deleted in the source, and recompute their cases and histories."""
    deletions.remove_deleted(_source(mart.spark, options), mart, options.run_time)


def _consolidate(mart: Mart, options: argparse.Namespace) -> None:
    """Merge patients into their assigned master records in all tables."""
    consolidation.consolidate(
        mart, mart.spark.read.parquet(options.assignment), options.run_time
    )


def _rotate_salt(mart: Mart, options: argparse.Namespace) -> None:
    """Copy the mart to the output location, recomputing pseudonyms with the source's current salt."""
    source = _source(mart.spark, options)
    orders = (
        source.orders.unionByName(source.audit_trail(schemas.ORDERS))
        if options.with_audit
        else source.orders
    )
    rotation.repseudonymize(
        mart, Mart(mart.spark, options.output), orders, source.salt()
    )


def _publish(mart: Mart, options: argparse.Namespace) -> None:
    """Publish cases and histories as one table per collection year."""
    publishing.publish_years(mart, options.run_time, options.years)


def _export(mart: Mart, options: argparse.Namespace) -> None:
    """Write every case with its history as JSON lines."""
    publishing.export_documents(publishing.cases_with_history(mart), options.output)


def _validate(mart: Mart, options: argparse.Namespace) -> None:
    """Write the inconsistencies between the mart's tables."""
    mart_checks.find_inconsistencies(mart).write.parquet(options.output)


def _report(mart: Mart, options: argparse.Namespace) -> None:
    """Write a report on the stored mart."""
    REPORTS[options.name](StoredResults(mart)).write.parquet(options.output)


def _deliver(mart: Mart, options: argparse.Namespace) -> None:
    """Upsert the rows changed since the last delivery into the tables of a relational database."""
    for table in STORED_TABLES:
        delivery.deliver(
            mart,
            table,
            _database(options.database),
            f"{options.schema}.{table.name}",
            options.prune,
        )


def _compact(mart: Mart, options: argparse.Namespace) -> None:
    """Compact each table's recent loads into one."""
    maintenance.compact(
        mart, (*STORED_TABLES, ARRIVED_ORDERS, WAITING_LINES), options.fully
    )


def _status(mart: Mart, _: argparse.Namespace) -> None:
    """Show each table's watermark and row count."""
    mart.log.status().orderBy("target_table").show(len(mart.log.marks), truncate=False)


def _unlock(mart: Mart, _: argparse.Namespace) -> None:
    """Release the stale lock left by a crashed run."""
    mart.log.unlock()


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate incoming source tables and stage them partitioned by date, so a refresh can skip old rows."""
    stage_sources(spark, options.folder, options.output, by_date=True)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract the orders, order lines and measurements needed to load from a watermark to the run time."""
    extract_increment(
        _source(spark, options),
        options.output,
        options.since,
        options.run_time,
        options.overlap,
    )


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a snapshot of orders, order lines and measurements as of the run time."""
    source_snapshot(spark, options.folder, options.run_time, options.output)


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the orders that resolve to no patient and the rejected measurements, each with its rejection reason."""
    source = _source(spark, options)
    window = LoadWindow.after(options.since, options.run_time)
    source_checks.rejected_orders(source, window).write.parquet(
        f"{options.output}/orders"
    )
    source_checks.rejected_measurements(source, window).write.parquet(
        f"{options.output}/measurements"
    )


def _versions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the version history of all measurements."""
    source_checks.version_history(_source(spark, options)).write.parquet(options.output)


def _masters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a proposed master record for every patient, to be reviewed and then passed to consolidate."""
    orders = pseudonymized_orders(
        _source(spark, options), LoadWindow.after(options.since, options.run_time)
    )
    select_master_patients(orders).write.parquet(options.output)


def _source(spark: SparkSession, options: argparse.Namespace) -> LabSource:
    if options.source.startswith("jdbc:"):
        return _database(options.source).as_source(spark, dict(options.table))
    return LabSource.from_folder(spark, options.source)


def _database(url: str) -> Database:
    env_vars = {"user": "ASSAYMART_DB_USER", "password": "ASSAYMART_DB_PASSWORD"}
    return Database(
        url,
        {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        },
    )


def _parser() -> argparse.ArgumentParser:
    argument_specs = {
        "name": dict(
            choices=REPORTS, metavar="NAME", help=f"one of: {', '.join(REPORTS)}"
        ),
        "--mart": dict(required=True, help="the folder of the mart"),
        "--source": dict(
            required=True, help="a folder of source tables, or a JDBC URL"
        ),
        "--folder": dict(required=True, help="a folder of source tables"),
        "--table": dict(
            nargs=2,
            action="append",
            default=[],
            help="a source table and its name in the database",
        ),
        "--output": dict(required=True, help="a folder that does not exist yet"),
        "--run-time": dict(
            type=datetime.fromisoformat,
            default=utc_now(),
            help="on the source's clock; default: UTC",
        ),
        "--since": dict(
            type=datetime.fromisoformat,
            default=FIRST_WATERMARK,
            help="default: %(default)s",
        ),
        "--overlap": dict(
            type=lambda hours: timedelta(hours=float(hours)),
            default=OVERLAP,
            metavar="HOURS",
        ),
        "--wait": dict(
            type=lambda minutes: timedelta(minutes=float(minutes)),
            default="0",
            metavar="MINUTES",
        ),
        "--years": dict(type=int, nargs="+", help="publish only these years again"),
        "--assignment": dict(
            required=True, help="a Parquet table of natural_key_hash and master_hash"
        ),
        "--database": dict(required=True, help="a JDBC URL"),
        "--schema": dict(
            default="mart",
            help="where the database keeps the tables; default: %(default)s",
        ),
        "--prune": dict(
            action="store_true", help="also delete the rows that the mart does not hold"
        ),
        "--fully": dict(action="store_true", help="rewrite the whole tables"),
        "--with-audit": dict(
            action="store_true",
            help="also look for identities in the orders' audit trail",
        ),
    }
    load_args = ("--source", "--table", "--run-time")
    mart_commands = {
        _refresh: (*load_args, "--overlap", "--wait"),
        _backfill: (*load_args, "--since"),
        _replay: (*load_args, "--since"),
        _rebuild: (*load_args, "--since"),
        _apply_deletions: load_args,
        _consolidate: ("--assignment", "--run-time"),
        _rotate_salt: ("--source", "--table", "--with-audit", "--output"),
        _publish: ("--run-time", "--years"),
        _export: ("--output",),
        _validate: ("--output",),
        _report: ("name", "--output"),
        _deliver: ("--database", "--schema", "--prune"),
        _compact: ("--fully",),
        _status: (),
        _unlock: (),
    }
    commands = {
        run: ("--mart", *arg_names) for run, arg_names in mart_commands.items()
    } | {
        _stage: ("--folder", "--output"),
        _extract: (*load_args, "--since", "--overlap", "--output"),
        _snapshot: ("--folder", "--run-time", "--output"),
        _quarantine: (*load_args, "--since", "--output"),
        _versions: ("--source", "--table", "--output"),
        _masters: (*load_args, "--since", "--output"),
    }
    parser = argparse.ArgumentParser(
        prog="assaymart", description="Keep and use a laboratory data mart."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for run, arg_names in commands.items():
        command = subparsers.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        command.set_defaults(run=run)
        for name in arg_names:
            command.add_argument(name, **argument_specs[name])
    return parser
