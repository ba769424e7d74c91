"""Boundary and tie-breaking tests for the identity reports, with hand-computed expectations. All data is synthetic."""

from collections import Counter
from datetime import date
from hashlib import sha256

from assaymart.identity import queries
from assaymart.sources.schemas import ORDERS
from tests.support.labs import INSTANT, SALT, day


def test_detects_sex_conflicts_and_implausible_ages(lab, ask):
    people = [("Tied", [1, 2, None]), ("Mostly", [1, 1, 2, 0]), ("Plain", [1, None])]
    for patient_idx, (name, sex_codes) in enumerate(people):
        for order_idx, sex in enumerate(sex_codes):
            lab.order(10 * patient_idx + order_idx, day(1), lastname=name, sex=sex)
    for order_id, birthdate in enumerate(
        [date(2026, 3, 1), date(2026, 3, 2), date(1905, 3, 2), date(1905, 3, 1)], 50
    ):
        lab.order(order_id, day(1.5), birthdate=birthdate)
    assert ask(queries.demographic_conflicts, "* EXCEPT (natural_key_hash)") == [
        (1, 1, False, 0, 1),
        (1, 1, False, 1, 0),
        (3, 2, True, 0, 0),
        (4, 3, False, 0, 0),
    ]


def test_review_queue_requires_more_than_fifteen_orders_and_uses_half_open_24_hour_window(
    lab, ask
):
    for order_id in range(16):
        lab.order(
            order_id, day(1 + order_id % 2), middlename=[None, "", " "][order_id % 3]
        )
    for order_id in range(100, 117):
        lab.order(
            order_id, day(2) - INSTANT if order_id % 2 else day(1), lastname="Busier"
        )
    for order_id in range(200, 215):
        lab.order(order_id, day(1), lastname="Fifteen")
    actual = ask(
        queries.manual_review_queue,
        "queue_position",
        "order_days",
        "peak_orders_24h",
        "spellings",
    )
    assert actual == [(1, 1, 17, 1), (2, 2, 8, 3)]


def test_pseudonym_collisions_are_counted_by_salted_hash_prefix(lab, ask):
    for order_id in range(1_400):
        lab.order(order_id, day(1), lastname=f"n{order_id // 2}")
    hashes = [
        sha256(f"ivan|n{i}|ilyich|1990-06-15{SALT}".encode()).hexdigest()
        for i in range(700)
    ]
    prefix_counts = Counter(digest[:4] for digest in hashes).values()
    collisions = [count for count in prefix_counts if count > 1]
    shortest, *_, longest = ask(queries.pseudonym_collisions, "*")
    assert collisions and shortest == (
        4,
        700,
        len(prefix_counts),
        len(collisions),
        sum(collisions),
        2 * sum(collisions),
    )
    assert longest == (16, 700, 700, 0, 0, 0)


def test_group_of_five_meets_k_anonymity_threshold(lab, ask):
    for order_id in range(4):
        lab.order(order_id, day(1 + order_id // 2), lastname=f"Name{order_id}")
    lab.order(4, day(1), birthdate=date(1990, 1, 1))
    lab.order(5, day(2), birthdate=date(1990, 1, 1), registrationtimestamp=day(0))
    lab.order(6, day(1), lastname="Unstated", sex=None)
    assert ask(queries.reidentification_risk, "*") == [
        ("birth_year", 6, 2, 1, 1, 5),
        ("birth_year_first_month", 6, 3, 2, 6, 4),
        ("birthdate", 6, 3, 2, 6, 4),
        ("birthdate_first_day", 6, 4, 2, 6, 2),
    ]


def test_corrections_link_identities_into_one_connected_component(lab, ask):
    for order_id, (original, *corrections) in enumerate(
        [["A", "B", "C"], ["C", "D"], ["B", "A"], ["E", " e "], ["F", None]]
    ):
        lab.order(order_id, day(1), lastname=original, deleted=True)
        for name in corrections:
            lab.edit(ORDERS, order_id, lastname=name)
    hashes = {
        name: sha256(f"ivan|{name}|ilyich|1990-06-15".encode()).hexdigest()
        for name in "abcd"
    }
    expected = [
        (hashes[name], min(hashes.values()), 4, link_count)
        for name, link_count in zip("abcd", (2, 2, 3, 1))
    ]
    assert ask(queries.linked_identities, "*") == sorted(expected)
