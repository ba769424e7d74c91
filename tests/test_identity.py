"""Tests for duplicate patient detection and probabilistic record linkage. All names are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, struct

from assaymart.identity import queries
from assaymart.identity.linkage.comparison import Outcome, compare_records
from assaymart.identity.linkage.model import LinkageModel
from assaymart.identity.linkage.records import (
    generate_candidate_pairs,
    record_id,
    build_identity_records,
)
from assaymart.mart.patients import identified_orders
from assaymart.operators.incremental import FIRST_LOAD
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import materialize
from tests.support.brute_force import components, edit_distance
from tests.support.labs import LabBuilder, day
from tests.support.tables import collect_as_dict, rows_of


@pytest.fixture(scope="module", params=["sample", "unruly"])
def folder(request, data_dir, unruly_dir) -> str:
    return unruly_dir if request.param == "unruly" else str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def patients(spark, folder) -> list[tuple]:
    orders_df = identified_orders(
        LabSource.from_folder(spark, folder).orders, FIRST_LOAD
    )
    return rows_of(
        orders_df.groupBy("natural_key_hash", "identity_key", "birthdate").count()
    )


@pytest.fixture(scope="module")
def true_pairs(patients) -> list[tuple]:
    return [
        (a[0], b[0], distance, a[3], b[3])
        for a, b in combinations(patients, 2)
        if a[2] == b[2]
        and abs(len(a[1]) - len(b[1])) <= 2
        and (distance := edit_distance(a[1], b[1])) <= 2
    ]


def test_similar_patients_matches_brute_force_pairs(spark, folder, true_pairs):
    assert true_pairs and rows_of(queries.similar_patients(spark, folder)) == true_pairs


def test_cluster_member_with_most_orders_is_master(spark, folder, patients, true_pairs):
    clusters = components(pair[:2] for pair in true_pairs)
    order_counts = {patient[0]: patient[3] for patient in patients}
    expected = []
    for patient in order_counts:
        cluster = clusters.get(patient, {patient})
        master = min(cluster, key=lambda member: (-order_counts[member], member))
        expected.append(
            (
                patient,
                master,
                len(cluster),
                sum(order_counts[member] for member in cluster),
            )
        )
    assert (
        rows_of(queries.master_patient_index(spark, folder).drop("master_pseudo_id"))
        == expected
    )


DATA_ENTRY_ERRORS = {
    "typo": lambda person: {
        "lastname": person["lastname"][:3] + "ъ" + person["lastname"][4:]
    },
    "swapped": lambda person: {
        "firstname": person["lastname"],
        "lastname": person["firstname"],
    },
    "initial": lambda person: {"middlename": person["middlename"][0] + "."},
    "no_first_name": lambda person: {"firstname": None},
    "no_birthdate": lambda person: {"birthdate": None},
    "wrong_day": lambda person: {"birthdate": person["birthdate"] + timedelta(days=1)},
    "stray_tab": lambda person: {"firstname": person["firstname"] + "\t"},
}
PERSON_COUNT = 700


@pytest.fixture(scope="module")
def linkage(spark) -> LinkageModel:
    """Fit a model where person n has clean orders 10n and 10n + 1 and, for even n, a data entry error in 10n + 2.

    The data includes siblings who share two names (some of them twins) and 100 people who differ only in last name.
    """
    rng, lab = random.Random(11), LabBuilder()

    def make_name() -> str:
        return "".join(rng.choices("абвгдеклмнопрсту", k=8))

    first_names = [make_name() for _ in range(60)]
    person = {}
    for i in range(PERSON_COUNT):
        overrides = dict(
            firstname=first_names[i % 60],
            birthdate=date(1940, 1, 1) + timedelta(rng.randrange(25_000)),
        )
        if i % 50 == 1:
            overrides["birthdate"] = person["birthdate"]
        if i < 100:
            person = dict(
                firstname="иван",
                lastname=make_name(),
                middlename="иванович",
                birthdate=date(1900, 1, 1),
            )
        else:
            person = {
                **(
                    person
                    if i % 10 == 1
                    else dict(lastname=make_name(), middlename=make_name())
                ),
                **overrides,
            }
        person["sex"] = 1 + i // 2 % 2
        lab.order(10 * i, day(1), **person)
        lab.order(10 * i + 1, day(1), **person)
        if i % 2 == 0:
            lab.order(
                10 * i + 2,
                day(1),
                **person
                | list(DATA_ENTRY_ERRORS.values())[i % len(DATA_ENTRY_ERRORS)](person),
            )
    lab.order(
        -10, day(1), firstname=None, lastname=None, middlename=None, birthdate=None
    )
    return LinkageModel.fit(lab.source(spark), FIRST_LOAD)


def test_links_orders_with_data_entry_errors_without_merging_distinct_people(linkage):
    pseudonyms = collect_as_dict(linkage.links(), "order_id", "patient_pseudo_id")
    # One order has no name or birth date, and two lack the first name needed to distinguish twins.
    assert [pseudonyms.pop(order_id) for order_id in (-10, 1502, 5002)] == [None] * 3
    assert len({pseudonyms[10 * i] for i in range(PERSON_COUNT)}) == PERSON_COUNT
    assert [
        order_id
        for order_id in pseudonyms
        if pseudonyms[order_id] != pseudonyms[order_id // 10 * 10]
    ] == []


def test_match_weights_are_positive_for_agreement_and_negative_for_disagreement(
    linkage,
):
    weights = {
        (row.field, row.outcome): row.weight for row in linkage.weight_table().collect()
    }
    for field in ("first", "last", "middle", "birth", "sex"):
        assert weights[field, "same"] > 0 > weights[field, "different"]
    assert weights["last", "same"] > weights["first", "same"] > weights["sex", "same"]


def make_lab_with_blocks(block_sizes: list[int]) -> LabBuilder:
    """Build blocks of people sharing a last name and birth date, with two orders each and IDs from 10,000 * size.

    Order 10,000 * size - 1 belongs to the block's first person, with a mistyped first name and no middle name.
    """
    rng, lab = random.Random(5), LabBuilder()
    for size in block_sizes:
        block_key = dict(
            lastname=random_name(rng), birthdate=date(1950, 1, 1) + timedelta(5 * size)
        )
        people = [
            dict(firstname=random_name(rng), middlename=random_name(rng), **block_key)
            for _ in range(size)
        ]
        for i, person in enumerate(people * 2):
            lab.order(10_000 * size + i, day(1), **person)
        lab.order(
            10_000 * size - 1,
            day(1),
            firstname="ъ" + people[0]["firstname"][1:],
            middlename=None,
            **block_key,
        )
    return lab


def add_unrelated_people(lab: LabBuilder, count: int) -> list[dict]:
    """Add and return people with random names and birth dates, giving each two orders with negative IDs."""
    rng, people = random.Random(6), []
    for _ in range(count):
        names = {
            field: random_name(rng) for field in ("firstname", "lastname", "middlename")
        }
        people.append(
            {**names, "birthdate": date(1930, 1, 1) + timedelta(rng.randrange(30_000))}
        )
    for i, person in enumerate(people * 2, 1):
        lab.order(-i, day(1), **person)
    return people


def random_name(rng: random.Random) -> str:
    return "".join(rng.choices("абвгдеклмнопрсту", k=8))


def test_links_order_with_two_errors_regardless_of_block_size(spark):
    block_sizes = [5, 33, 2_000]
    lab = make_lab_with_blocks(block_sizes)
    for order_id, person in enumerate(add_unrelated_people(lab, 4_000)[:1_500]):
        lab.order(
            order_id, day(1), **person | {"firstname": person["firstname"][:-1] + "ъ"}
        )
    model = LinkageModel.fit(lab.source(spark), FIRST_LOAD)
    links = {
        row.order_id: row for row in model.links().filter("order_id > 10000").collect()
    }
    for size in block_sizes:
        assert (
            links[10_000 * size - 1].match_pseudo_id
            == links[10_000 * size].patient_pseudo_id
        )
    assert model.comparisons.count() < 1_500 + sum(block_sizes)


def test_candidate_pairs_grow_linearly_when_many_records_share_three_fields(spark):
    def count_candidate_pairs(person_count: int) -> int:
        rng, lab = random.Random(1), LabBuilder()
        for order_id in range(person_count):
            lab.order(order_id, day(1), lastname=random_name(rng))
        lab.order(-1, day(1), lastname=None, middlename=None)
        orders_df = lab.source(spark).orders.withColumn("record_id", record_id())
        pairs = generate_candidate_pairs(
            materialize(build_identity_records(orders_df, FIRST_LOAD, lit("salt")))
        ).collect()
        # The order with only two fields could match anyone, so each person is either paired or counted in rival_orders.
        assert (
            sum(
                pair.other.orders + pair.rival_orders
                for pair in pairs
                if pair.own.last is None
            )
            == person_count
        )
        return len(pairs)

    assert count_candidate_pairs(1_200) < 5 * count_candidate_pairs(300)


def test_links_three_edit_birthdate_error_despite_same_name_patient_with_more_orders(
    spark, lab
):
    for order_id, person in enumerate(add_unrelated_people(lab, 900)[:100], 100):
        lab.order(
            order_id,
            day(1),
            **person | {"birthdate": person["birthdate"] + timedelta(1)},
        )
    # Make all three names common so that name agreement alone is not enough to link two patients.
    rng = random.Random(4)
    common_names = dict(firstname="Ivan", lastname="Petrov", middlename="Ilyich")
    for i, (field, name) in enumerate(list(common_names.items()) * 40):
        names = {name_field: random_name(rng) for name_field in common_names} | {
            field: name
        }
        lab.order(
            1_000 + i,
            day(1),
            birthdate=date(1930, 1, 1) + timedelta(rng.randrange(30_000)),
            **names,
        )
    for order_id, birthdate in enumerate(
        [date(1960, 9, 16)] + [date(1960, 8, 27)] * 2 + [date(1985, 3, 4)] * 5
    ):
        lab.order(order_id, day(1), birthdate=birthdate, **common_names)
    pseudonyms = collect_as_dict(
        LinkageModel.fit(lab.source(spark), FIRST_LOAD).links(),
        "order_id",
        "patient_pseudo_id",
    )
    assert pseudonyms[0] == pseudonyms[1] != pseudonyms[3]


def test_candidate_pair_weights_match_cross_join_for_records_sharing_three_fields(
    spark, lab
):
    rng = random.Random(3)
    dates = [date(1960, 1, 1) + timedelta(rng.randrange(1_500)) for _ in range(40)]
    dates += [
        date(1960, 12, 20),
        date(1961, 1, 20),
        date(1961, 1, 21),
        date(2004, 12, 20),
    ]
    dates += [date(1970, 3, 12), date(1970, 12, 3)]
    names = [
        "ко",
        "кот",
        "кит",
        "котов",
        "китав",
        "котовская",
        "катовская",
        "катавская",
        "котов" + "ъ" * 300,
        "крылов",
    ]
    people = [dict(birthdate=birthdate) for birthdate in dates]
    for i, field in enumerate(("firstname", "lastname", "middlename")):
        shared_names = {
            name_field: random_name(rng)
            for name_field in ("firstname", "lastname", "middlename")
        }
        people += [
            {**shared_names, "birthdate": date(1930 + i, 5, 5), field: name}
            for name in names
        ]
    people += [dict(firstname="а", middlename=None, lastname=name) for name in names]
    people += [
        dict(firstname="б", middlename="в", lastname="г", birthdate=birthdate)
        for birthdate in dates
    ]
    for i, person in enumerate(people):
        for order_idx in range(rng.randint(1, 4)):
            lab.order(10 * i + order_idx, day(1), sex=1 + (i % 5 == 0), **person)
    orders_df = lab.source(spark).orders.withColumn("record_id", record_id())
    records_df = materialize(build_identity_records(orders_df, FIRST_LOAD, lit("salt")))

    left_df, right_df = (
        records_df.select(struct("*").alias(side)) for side in ("own", "other")
    )
    match_count_sql = " + ".join(
        f"int(own.{field} <=> other.{field})"
        for field in ("first", "last", "middle", "birth")
    )
    all_pairs_df = left_df.crossJoin(right_df).filter(
        f"other.standing < own.standing AND {match_count_sql} >= 3"
    )

    def summarize(pairs_df) -> tuple[set, Counter]:
        similar_pairs, order_counts = set(), Counter()
        for pair in pairs_df.withColumn(
            "outcomes", compare_records(col("own"), col("other"))
        ).collect():
            order_counts[pair.own.record_id, *pair.outcomes] += (
                pair.other.orders + pair.rival_orders
            )
            if Outcome.DIFFERENT not in pair.outcomes[:4]:
                similar_pairs.add((pair.own.record_id, pair.other.record_id))
        return similar_pairs, order_counts

    assert summarize(generate_candidate_pairs(records_df)) == summarize(
        all_pairs_df.withColumn("rival_orders", lit(0))
    )


def test_first_name_mismatch_rate_is_learned_even_though_mismatch_prevents_linking(
    spark, lab
):
    rng = random.Random(2)
    for order_id, person in enumerate(add_unrelated_people(lab, 900)[:100]):
        lab.order(order_id, day(1), **person | {"firstname": random_name(rng)})
    model = LinkageModel.fit(lab.source(spark), FIRST_LOAD)
    (veto_row,) = model.weight_table().filter("bars_link").collect()
    assert (veto_row.field, veto_row.outcome) == ("first", "different")
    assert veto_row.one_person_rate == pytest.approx(0.1, abs=0.01)
    assert model.links().filter("link != 'exact'").isEmpty()
