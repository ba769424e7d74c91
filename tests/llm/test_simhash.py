import random
from collections import Counter
from itertools import product

import pytest

from assaymart.llm import queries
from assaymart.llm.anchors import Band, split_into_bands, link_fingerprints
from assaymart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import rows_of, table


def signed(fingerprint: int) -> int:
    return (fingerprint + 2**63) % 2**64 - 2**63


def expected_groups(rows) -> list[tuple]:
    """Compute the expected (doc_id, fingerprint, component_id) for each row by brute force."""
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    component_ids = {}
    for group in brute_force.hamming_groups([fp for _, fp in fingerprints], 4):
        min_doc_id = min(
            (
                doc_id
                for doc_id, fp in fingerprints
                if fp in group and doc_id is not None
            ),
            default=None,
        )
        component_ids |= dict.fromkeys(group, min_doc_id)
    return [(doc_id, fp, component_ids[fp]) for doc_id, fp in fingerprints]


def get_connected_components(fingerprints, edges) -> set[frozenset[int]]:
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return set(components.values())


def test_bands_cover_all_bits_and_satisfy_pigeonhole_bound():
    for num_bands, distance in product(range(1, 7), range(9)):
        bands = split_into_bands(num_bands, distance)
        assert sum(band.width for band in bands) == 64
        assert sum(band.threshold + 1 for band in bands) > distance


def test_band_anchors_form_perfect_covering_code(spark):
    band = Band(shift=57, width=7, threshold=1)
    all_values_df = spark.range(128)
    fingerprints_df = all_values_df.selectExpr("shiftleft(id, 57) AS fingerprint")
    index_counts, probe_counts = (
        Counter(rows_of(assign_anchors(fingerprints_df), "anchor"))
        for assign_anchors in (band.homes, band.visitors)
    )
    assert index_counts == dict.fromkeys(
        index_counts, 1 + 7
    ) and probe_counts == dict.fromkeys(index_counts, 1 + 7 + 21)


@pytest.mark.parametrize(
    ("distance", "sections", "tile_rows"),
    [(4, 3, 100), (4, 2, 5_000), (1, 1, 500), (7, None, 5_000)],
)
def test_connected_components_match_brute_force(spark, distance, sections, tile_rows):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(250)]
    neighbours = [
        flip_random_bits(centre, num_bits)
        for centre in centres
        for num_bits in (distance, distance + 1)
    ]
    dense_cluster = [rng.getrandbits(20) << 44 for _ in range(350)]
    fingerprints = sorted(set(map(signed, centres + neighbours + dense_cluster)))
    edges = link_fingerprints(
        table(spark, "fingerprint long", zip(fingerprints)),
        distance,
        sections,
        tile_rows,
    ).collect()
    assert get_connected_components(fingerprints, edges) == brute_force.hamming_groups(
        fingerprints, distance
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    edges = link_fingerprints(spark.range(2_048).toDF("fingerprint"), 4).collect()
    assert (
        len(get_connected_components(range(2_048), edges)) == 1
        and len(edges) < 20 * 2_048
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (300, "ONE"),
        (301, "Two\nWORDS"),
        (None, "all alone"),
        (302, "a tie between two shingles"),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows))
    expected = expected_groups(rows)
    actual = rows_of(
        find_near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(actual) == Counter(
        (doc_id, signed(fp), component_id) for doc_id, fp, component_id in expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    groups = brute_force.hamming_groups([fp for _, fp, _ in expected], 4)
    expected_doc_ids = Counter(
        next(component_id for _, fp, component_id in expected if fp in group)
        for group in groups
    )
    assert (
        deduplicated_df.columns == docs_df.columns
        and Counter(row.doc_id for row in deduplicated_df.collect()) == expected_doc_ids
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_groups(sample_texts.items())
    ]
    assert rows_of(queries.simhash_groups(spark, sample_dir)) == expected
