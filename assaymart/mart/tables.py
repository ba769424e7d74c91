"""Schemas and keys of the mart tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from assaymart.functions.documents import DELTAS_TYPE, HISTORY_TYPE, PANEL_TYPE
from assaymart.functions.numbers import VALUE_TYPE

UPDATED_AT = "updated_at"


@dataclass(frozen=True)
class Table:
    """Definition of a keyed table. Each row also has ``updated_at``, the time of the run that last changed it.

    ``frozen`` columns are immutable after insert. To enable data skipping, each file is sorted by ``sorted_by`` and has
    a Bloom filter on each ``looked_up_by`` column. A large initial load is bucketed on the non-null ``bucketed_by``
    column, so it can be grouped and joined without a shuffle.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str] = field(compare=False)
    frozen: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()
    bucketed_by: str | None = None

    @property
    def target(self) -> str:
        """The table's name in the load log."""
        return f"mart.{self.name}"

    @property
    def mutable(self) -> tuple[str, ...]:
        """The columns that a later run may update."""
        return tuple(
            name for name in self.columns if name not in self.key + self.frozen
        )


PATIENTS = Table(
    "dim_patient",
    key=("natural_key_hash",),
    columns={
        "natural_key_hash": "string",
        "patient_pseudo_id": "string",
        "birthdate": "date",
        "sex_normalized": "string",
        "orders_matched_count": "bigint",
        "needs_manual_review": "boolean",
    },
    frozen=("patient_pseudo_id", "birthdate", "sex_normalized"),
)

# Patient-to-order bridge table, always committed together with PATIENTS. A placeholder identity can have more orders
# than fit in one array, and separate rows let a run append new orders instead of rewriting the set.
# ``is_contested`` marks an order that was already linked to another patient before its identity was corrected.
PATIENT_ORDERS = Table(
    "dim_patient_order",
    key=("natural_key_hash", "order_id"),
    columns={
        "natural_key_hash": "string",
        "order_id": "bigint",
        "is_contested": "boolean",
    },
)

# Maps each merged identity to its master patient. Later orders for that identity also resolve to the master.
PATIENT_ALIASES = Table(
    "dim_patient_alias",
    key=("natural_key_hash",),
    columns={"natural_key_hash": "string", "master_hash": "string"},
)

ORDER_MAP = Table(
    "patient_order_map",
    key=("order_id",),
    columns={"order_id": "bigint", "patient_pseudo_id": "string"},
)

MEASUREMENTS = Table(
    "fact_measurement_raw",
    key=("measurecontext_id",),
    columns={
        "measurecontext_id": "bigint",
        "orderline_id": "bigint",
        "order_id": "bigint",
        "patient_pseudo_id": "string",
        "measureparameter_id": "bigint",
        "assay_id": "bigint",
        "assay_name": "string",
        "assay_standardcode": "string",
        "parametr_name": "string",
        "value": VALUE_TYPE,
        "unit": "string",
        "ref_min": VALUE_TYPE,
        "ref_max": VALUE_TYPE,
        "flag": "string",
        "resultrefcharstatus_raw": "string",
        "was_entered_manually": "boolean",
        "method_id": "bigint",
        "method_name": "string",
        "analyser_id": "bigint",
        "analyser_name": "string",
        "collected_at": "timestamp_ntz",
    },
    frozen=(
        "orderline_id",
        "order_id",
        "measureparameter_id",
        "assay_id",
        "assay_name",
        "assay_standardcode",
        "parametr_name",
    ),
    bucketed_by="orderline_id",
)

CASES = Table(
    "fact_cbc_case",
    key=("case_id",),
    columns={
        "case_id": "bigint",
        "order_id": "bigint",
        "orderline_id": "bigint",
        "patient_pseudo_id": "string",
        "collected_at": "timestamp_ntz",
        "age_years": "int",
        "sex": "string",
        "assay_id": "bigint",
        "assay_name": "string",
        "assay_standardcode": "string",
        "indices_json": PANEL_TYPE,
    },
    frozen=("order_id", "orderline_id", "assay_id", "assay_name", "assay_standardcode"),
    sorted_by=("case_id",),
    looked_up_by=("patient_pseudo_id",),
    bucketed_by="case_id",
)

HISTORIES = Table(
    "fact_patient_history",
    key=("case_id",),
    columns={
        "case_id": "bigint",
        "historical_results": HISTORY_TYPE,
        "delta_check": DELTAS_TYPE,
    },
    sorted_by=("case_id",),
)

# Tables populated by a refresh, in dependency order.
MART_TABLES = (PATIENTS, ORDER_MAP, MEASUREMENTS, CASES, HISTORIES)
STORED_TABLES = (*MART_TABLES, PATIENT_ORDERS, PATIENT_ALIASES)

# Targets seeded into a new load log: the five mart tables, plus the current yearly versions of CASES and HISTORIES.
SEEDED_YEAR = 2026
LOG_TARGETS = (
    *(table.target for table in MART_TABLES),
    *(f"{table.target}_{SEEDED_YEAR}" for table in (CASES, HISTORIES)),
)
