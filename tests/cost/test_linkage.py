"""Cost of generating candidate pairs for record linkage. All names are synthetic."""

import random
from datetime import date, timedelta

from pyspark.sql.functions import lit

from assaymart.identity.linkage.records import (
    generate_candidate_pairs,
    record_id,
    build_identity_records,
)
from assaymart.operators.incremental import FIRST_LOAD
from assaymart.sources.scratch import materialize
from tests.support.labs import day
from tests.support.tables import measured


def test_unmatched_views_are_not_materialized_with_their_records(spark, lab):
    rng, unmatched_count = random.Random(1), 300
    for order_id in range(unmatched_count):
        names = {
            f"{part}name": "".join(rng.choices("абвгдеклмнопрсту", k=8))
            for part in ("first", "last", "middle")
        }
        lab.order(
            order_id, day(1), birthdate=date(1950, 1, 1) + timedelta(order_id), **names
        )
    for order_id, name in enumerate(["Petrov", "Petrov", "Petrof"], unmatched_count):
        lab.order(order_id, day(1), lastname=name)
    orders = lab.source(spark).orders.withColumn("record_id", record_id())
    records = materialize(build_identity_records(orders, FIRST_LOAD, lit("salt")))
    with measured(spark) as cost:
        (pair,) = generate_candidate_pairs(records).collect()
    assert (pair.own.last, pair.other.last) == (
        "petrof",
        "petrov",
    ) and cost.written < 12 * unmatched_count
