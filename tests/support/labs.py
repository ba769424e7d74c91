"""Builders for small laboratory test datasets. All patients, results and salts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from assaymart.sources import schemas
from assaymart.sources.lab import LabSource, table_file
from assaymart.sources.schemas import AUDIT_SUFFIX, LINES, MEASUREMENTS, ORDERS

INSTANT = timedelta.resolution
HOUR = timedelta(hours=1)
SALT = "fixture-salt"
CBC, BIO, CONTROL, UNCODED = 1, 2, 3, 4
(
    WBC,
    RBC,
    HGB,
    HCT,
    MCV,
    MCH,
    MCHC,
    PLT,
    HGB_IN_DL,
    PADDED_PLT,
    QUOTED,
    EMPTY_NAME,
    UNNAMED,
) = range(1, 14)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
}
_PARAMETER_NAMES = [
    "WBC",
    "RBC",
    "HGB",
    "HCT",
    "MCV",
    "MCH",
    "MCHC",
    "PLT",
    "HGB",
    "PLT ",
    'a."b" \\ ё',
    "",
    None,
]
_LOOKUPS = {
    schemas.ASSAYS: [
        (CBC, "Blood count", "CBC"),
        (BIO, None, "BIO"),
        (CONTROL, "Control", "QC"),
        (UNCODED, "X", None),
    ],
    schemas.PARAMETERS: [
        (i, name, 2 if i == HGB_IN_DL else 1)
        for i, name in enumerate(_PARAMETER_NAMES, 1)
    ],
    schemas.UNITS: [(1, "g/L"), (2, "g/dL"), (3, None)],
    schemas.METHODS: [
        (1, "Flow", 1),
        (2, "Flow", 2),
        (3, None, 77),
        (4, "By hand", None),
    ],
    schemas.ANALYSERS: [(1, "Counter"), (2, "Counter"), (3, None)],
    schemas.SALTS: [(SALT,)],
}


def day(day_number: float) -> datetime:
    """Convert a possibly fractional day number to a timestamp, where day 1 is 2026-03-01."""
    return datetime(2026, 2, 28) + timedelta(days=day_number)


class LabBuilder:
    """Build source tables row by row, using default values for omitted columns."""

    def __init__(self):
        self.tables = {
            name + suffix: []
            for name in schemas.AUDITED_TABLES
            for suffix in ("", AUDIT_SUFFIX)
        }
        for name, rows in _LOOKUPS.items():
            self.tables[name] = [dict(zip(schemas.COLUMNS[name], row)) for row in rows]

    def order(self, order_id: int, at: datetime, **columns) -> None:
        patient = dict(
            firstname="Ivan",
            lastname="Petrov",
            middlename="Ilyich",
            birthdate=date(1990, 6, 15),
            sex=1,
        )
        self._add(ORDERS, order_id, at, {**patient, "creationtimestamp": at, **columns})

    def line(self, line_id: int, order_id: int, at: datetime, **columns) -> None:
        self._add(
            LINES,
            line_id,
            at,
            {"order_id": order_id, "assay_id": CBC, "techvalidated_at": at, **columns},
        )

    def measurement(
        self, measurement_id: int, line_id: int, parameter: int, value, **columns
    ) -> None:
        numeric_value = None if value is None else Decimal(str(value))
        result = dict(
            measureorderline_id=line_id,
            measureparameter_id=parameter,
            numericvalue=numeric_value,
            method_id=1,
        )
        self._add(MEASUREMENTS, measurement_id, day(0), {**result, **columns})

    def case(self, case_id: int, at: datetime, hgb, **order_columns) -> None:
        """Add an order, an order line and a haemoglobin measurement, all with ``case_id`` as their ID."""
        self.order(case_id, at, **order_columns)
        self.line(case_id, case_id, at)
        self.measurement(case_id, case_id, HGB, hgb)

    def result(
        self,
        case_id: int,
        at: datetime,
        hgb,
        flag: str = "",
        assay_id: int = CBC,
        **order_columns,
    ) -> None:
        """Add the same rows as :meth:`case`, with a configurable assay and an optional ``L`` or ``H`` flag."""
        self.order(case_id, at, **order_columns)
        self.line(case_id, case_id, at, assay_id=assay_id)
        self.measurement(
            case_id, case_id, HGB, hgb, lessflag=flag == "L", moreflag=flag == "H"
        )

    def edit(self, table: str, row_id: int, **columns) -> None:
        """Update a row and append its previous version to the audit table."""
        row = next(row for row in self.tables[table] if row["id"] == row_id)
        self.tables[table + AUDIT_SUFFIX].append(dict(row))
        row.update(
            {"committed_at": row["committed_at"] + timedelta(seconds=1), **columns}
        )

    def arrow(self, table: str, rows: list[dict] | None = None) -> pa.Table:
        schema = pa.schema(
            {
                name: _ARROW_TYPES[dtype]
                for name, dtype in schemas.columns_of(table).items()
            }
        )
        return pa.Table.from_pylist(
            self.tables[table] if rows is None else rows, schema
        )

    def source(self, spark: SparkSession) -> LabSource:
        snapshot = {name: self.arrow(name) for name in self.tables}
        return LabSource(
            lambda name: spark.createDataFrame(
                snapshot[name], schemas.to_ddl(schemas.columns_of(name))
            )
        )

    def write(self, folder: Path) -> str:
        folder.mkdir(exist_ok=True)
        for name in self.tables:
            pq.write_table(self.arrow(name), folder / table_file(name))
        return str(folder)

    def _add(self, table: str, row_id: int, at: datetime, columns: dict) -> None:
        self.tables[table].append(
            {"id": row_id, "deleted": False, "committed_at": at, **columns}
        )


def make_edge_case_lab(seed: int, num_orders: int = 240) -> LabBuilder:
    """Generate lab data with hot keys, tied and boundary timestamps, nulls, orphaned rows, outliers and updates."""
    rng, lab = random.Random(seed), LabBuilder()
    hour = timedelta(hours=1)
    # Load window boundaries, a timestamp in Berlin's DST gap, and timestamps far outside every window.
    edge_timestamps = [
        day(19),
        day(20),
        day(23.5),
        day(24.5),
        day(32),
        datetime(1999, 12, 31),
        datetime(2026, 3, 29, 2, 30),
    ]
    edge_timestamps += [
        datetime(1997, 1, 1),
        datetime(2036, 1, 1),
        day(20 - 90),
        datetime(2025, 12, 31),
        day(-20),
    ]

    def maybe_replace(default, *alternatives, rate: float = 0.04):
        return rng.choice(alternatives or [None]) if rng.random() < rate else default

    def random_timestamp() -> datetime:
        aligned_time = day(rng.randrange(28, 64) / 2)
        return maybe_replace(
            maybe_replace(aligned_time, *edge_timestamps, rate=0.25),
            aligned_time + timedelta.resolution,
            rate=0.1,
        )

    def random_patient() -> dict:
        first_name, last_name, birthdate = rng.choice(
            [("Аноним", "Аноним", date(1900, 1, 1))] * 4
            + [
                ("Анна", "Ёлкина", date(1980, 2, 29)),
                ("Анна", "Елкина", date(1980, 2, 29)),
            ]
            * 2
            + [
                ("a|b", "c", date(2026, 9, 1)),
                ("a", "b|c", date(2026, 9, 1)),
                ("", " ", date(1500, 3, 1)),
            ]
            + [(f"Name{rng.randrange(12)}", "Tab\t", date(1961, 3, 24))] * 3
        )
        return dict(
            firstname=maybe_replace(
                maybe_replace(
                    first_name, first_name.upper(), f" {first_name} ", rate=0.3
                )
            ),
            lastname=maybe_replace(last_name),
            middlename=rng.choice([None, "", " "]),
            birthdate=maybe_replace(birthdate),
            sex=rng.choice([1, 1, 2, 2, 0, None]),
        )

    def random_result() -> dict:
        extremes = ("0", "-2", "0.000001", "999999.999999")
        return dict(
            numericvalue=maybe_replace(
                Decimal(
                    maybe_replace(
                        rng.choice(["4", "4.01", "3.99", "5", "7.5"]), *extremes
                    )
                )
            ),
            normalminvalue=maybe_replace(Decimal(4), None, Decimal(9), rate=0.2),
            normalmaxvalue=maybe_replace(Decimal(5), rate=0.2),
            lessflag=maybe_replace(False, True, None, rate=0.4),
            moreflag=maybe_replace(False, True, None, rate=0.4),
            resultrefcharstatus=rng.choice(
                [None, "NORM", "7.5", "1e3", "4\n", "0.0000001", "0012.50000000", "-0"]
            ),
            wasenteredmanually=maybe_replace(False, True, None, rate=0.2),
            method_id=maybe_replace(rng.choice([1, 2]), 3, 4, 88, None, rate=0.2),
            measuringunit_id=maybe_replace(None, 2, 3, 66, rate=0.1),
        )

    def random_id() -> int:
        return rng.randrange(num_orders)

    def next_commit_time(row: dict) -> datetime:
        return row["committed_at"] + rng.choice([1, 12, 24, 25, 60]) * hour

    for order_id in range(1, num_orders + 1):
        created_at = random_timestamp()
        timestamps = dict(
            creationtimestamp=maybe_replace(created_at),
            registrationtimestamp=maybe_replace(None, created_at + hour, rate=0.4),
        )
        lab.order(
            order_id,
            min(created_at, day(31)),
            **random_patient(),
            **timestamps,
            deleted=maybe_replace(False, True, None),
        )
        for _ in range(rng.randrange(4)):
            line_id = len(lab.tables[LINES]) + 1
            validated_at = created_at + rng.choice([0, 1, 12, 24, 25, 96, -1]) * hour
            lab.line(
                line_id,
                maybe_replace(maybe_replace(order_id, 2, rate=0.15), None, 10**12),
                min(validated_at + maybe_replace(0, 24, 30, rate=0.2) * hour, day(31)),
                assay_id=maybe_replace(
                    rng.choice([CBC, CBC, CBC, BIO, BIO, CONTROL, UNCODED]), None, 99
                ),
                techvalidated_at=maybe_replace(validated_at, rate=0.2),
                completiontimestamp=maybe_replace(validated_at - hour, rate=0.2),
                deleted=maybe_replace(False, True, None),
            )
            for parameter in [
                WBC,
                HGB,
                MCV,
                MCHC,
                PLT,
                *rng.choices(range(1, 14), k=rng.randrange(4)),
            ]:
                lab.measurement(
                    len(lab.tables[MEASUREMENTS]) + 1,
                    maybe_replace(maybe_replace(line_id, 3), None, 10**12, rate=0.01),
                    maybe_replace(parameter, None, 999, rate=0.01),
                    None,
                    **random_result(),
                    deleted=maybe_replace(False, None, None, None, True, rate=0.1),
                    committed_at=maybe_replace(
                        lab.tables[LINES][-1]["committed_at"],
                        next_commit_time(lab.tables[LINES][-1]),
                    ),
                )

    update_factories = {
        ORDERS: [
            random_patient,
            random_patient,
            lambda: {"registrationtimestamp": random_timestamp()},
        ],
        LINES: [
            lambda: {"order_id": random_id()},
            lambda: {"techvalidated_at": random_timestamp(), "assay_id": BIO},
        ],
        MEASUREMENTS: [
            random_result,
            random_result,
            lambda: {"measureparameter_id": HGB, "measureorderline_id": random_id()},
        ],
    }
    for name, factories in update_factories.items():
        for row in (
            rng.choices(lab.tables[name], k=len(lab.tables[name]) // 3)
            + lab.tables[name][:1] * 12
        ):
            make_update = rng.choice(
                [*factories, dict, lambda: {"deleted": rng.random() < 0.5}]
            )
            lab.edit(
                name, row["id"], **make_update(), committed_at=next_commit_time(row)
            )
        audit_rows = lab.tables[name + AUDIT_SUFFIX]
        audit_rows += rng.choices(audit_rows, k=len(audit_rows) // 10)
        rng.shuffle(audit_rows)
    lab.tables[schemas.SALTS].append({"salt_value": "second-salt"})
    return lab
