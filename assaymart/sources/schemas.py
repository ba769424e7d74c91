"""Table names and schemas of the operational source tables."""

from collections.abc import Mapping

from assaymart.functions.numbers import VALUE_TYPE

ORDERS = "lab_orders"
LINES = "lab_orderline"
MEASUREMENTS = "lab_measurecontext"
ASSAYS = "lab_assay"
PARAMETERS = "lab_measureparameter"
UNITS = "lab_measuringunits"
METHODS = "lab_method"
ANALYSERS = "lab_analyser"
SALTS = "pseudonymization_config"

# Transactional tables. Each has an audit table of previous row versions.
AUDITED_TABLES = (ORDERS, LINES, MEASUREMENTS)
LOOKUP_TABLES = (ASSAYS, PARAMETERS, UNITS, METHODS, ANALYSERS)
AUDIT_SUFFIX = "_audit"

COLUMNS: Mapping[str, Mapping[str, str]] = {
    ORDERS: {
        "id": "bigint",
        "firstname": "string",
        "lastname": "string",
        "middlename": "string",
        "birthdate": "date",
        "sex": "int",
        "deleted": "boolean",
        "creationtimestamp": "timestamp_ntz",
        "registrationtimestamp": "timestamp_ntz",
        "committed_at": "timestamp_ntz",
    },
    LINES: {
        "id": "bigint",
        "order_id": "bigint",
        "assay_id": "bigint",
        "deleted": "boolean",
        "techvalidated_at": "timestamp_ntz",
        "completiontimestamp": "timestamp_ntz",
        "committed_at": "timestamp_ntz",
    },
    MEASUREMENTS: {
        "id": "bigint",
        "measureorderline_id": "bigint",
        "measureparameter_id": "bigint",
        "numericvalue": VALUE_TYPE,
        "normalminvalue": VALUE_TYPE,
        "normalmaxvalue": VALUE_TYPE,
        "lessflag": "boolean",
        "moreflag": "boolean",
        "resultrefcharstatus": "string",
        "wasenteredmanually": "boolean",
        "method_id": "bigint",
        "measuringunit_id": "bigint",
        "deleted": "boolean",
        "committed_at": "timestamp_ntz",
    },
    ASSAYS: {"id": "bigint", "name": "string", "standardcode": "string"},
    PARAMETERS: {"id": "bigint", "name": "string", "measuringunit_id": "bigint"},
    UNITS: {"id": "bigint", "name": "string"},
    METHODS: {"id": "bigint", "name": "string", "analyser_id": "bigint"},
    ANALYSERS: {"id": "bigint", "name": "string"},
    SALTS: {"salt_value": "string"},
}


def columns_of(table: str) -> Mapping[str, str]:
    """Return the declared column names and types of a table or its audit table."""
    return COLUMNS[table.removesuffix(AUDIT_SUFFIX)]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
