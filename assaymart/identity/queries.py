"""Predefined identity queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from assaymart.identity import duplicates, privacy, review
from assaymart.identity.linkage.model import LinkageModel
from assaymart.mart.patients import identified_orders, pseudonymized_orders
from assaymart.operators.incremental import FIRST_LOAD
from assaymart.sources import schemas
from assaymart.sources.lab import LabSource


def demographic_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return patients whose orders disagree on sex or imply an impossible age."""
    return review.find_conflicting_demographics(
        _load_identified_orders(spark, source_dir)
    )


def manual_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return patients flagged for manual review, ranked and with supporting evidence."""
    return review.build_review_queue(_load_pseudonymized_orders(spark, source_dir))


def pseudonym_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the patients whose pseudonyms would collide at each pseudonym length."""
    return privacy.count_collisions_by_length(
        _load_identified_orders(spark, source_dir),
        LabSource.from_folder(spark, source_dir).salt(),
    )


def reidentification_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the patients identifiable from the birth date, sex and dates that the mart stores in cleartext."""
    return privacy.compute_k_anonymity(_load_identified_orders(spark, source_dir))


def similar_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of patients who are probable duplicates caused by a mistyped name."""
    return duplicates.find_probable_duplicates(
        _load_identified_orders(spark, source_dir)
    )


def master_patient_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select one master patient for each group of probable duplicates."""
    return duplicates.select_master_patients(
        _load_pseudonymized_orders(spark, source_dir)
    )


def linked_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clusters of identities linked by corrections that moved orders between them."""
    source = LabSource.from_folder(spark, source_dir)
    return duplicates.find_identity_clusters(
        source.orders.unionByName(source.audit_trail(schemas.ORDERS))
    )


def probabilistic_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link each live order to its most probable patient, even if its identity is mistyped, swapped or incomplete."""
    return LinkageModel.fit(
        LabSource.from_folder(spark, source_dir), FIRST_LOAD
    ).links()


def linkage_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fitted linkage model's error rate and agreement weight for each field."""
    return LinkageModel.fit(
        LabSource.from_folder(spark, source_dir), FIRST_LOAD
    ).weight_table()


def _load_identified_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return identified_orders(
        LabSource.from_folder(spark, source_dir).orders, FIRST_LOAD
    )


def _load_pseudonymized_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return pseudonymized_orders(LabSource.from_folder(spark, source_dir), FIRST_LOAD)
