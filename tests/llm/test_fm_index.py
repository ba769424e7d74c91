import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from assaymart.llm.arrays import lengths_to_offsets
from assaymart.llm.fm_index import FmIndex, MinTree, WaveletTree

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def sequences_with_owners(max_symbol: int):
    owner_and_sequence = st.tuples(
        st.integers(-2, 4), st.lists(st.integers(0, max_symbol), max_size=20)
    )
    return st.lists(owner_and_sequence, min_size=1, max_size=6)


def flat(sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    owners, symbols = zip(*sequences)
    return (
        np.array(sum(symbols, []), np.int32),
        lengths_to_offsets(np.array(list(map(len, symbols)))),
        np.array(owners),
    )


@hypothesis_settings
@given(sequences_with_owners(2), sequences_with_owners(3))
def test_matching_statistics_match_naive_search(indexed, unindexed):
    def longest_match(query_owner: int, suffix: list[int]) -> int:
        candidates = [
            bytes(symbols) for owner, symbols in indexed if owner < query_owner
        ]
        return max(
            (
                n
                for n in range(len(suffix) + 1)
                for text in candidates
                if bytes(suffix[:n]) in text
            ),
            default=0,
        )

    queries = indexed + unindexed
    expected = [
        longest_match(owner, symbols[i:])
        for owner, symbols in queries
        for i in range(len(symbols))
    ]
    assert (
        FmIndex(*flat(indexed)).matching_statistics(*flat(queries)).tolist() == expected
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9), min_size=1, max_size=200))
def test_wavelet_tree_lf_mapping_matches_linear_scan(sequence):
    symbols = sorted(set(sequence))
    rows = np.tile(np.arange(len(sequence) + 1)[:, None], len(symbols))
    expected = [
        [sorted(sequence).index(s) + sequence[:row].count(s) for s in symbols]
        for row in rows[:, 0]
    ]
    assert (
        WaveletTree(np.array(sequence)).last_to_first(np.array(symbols), rows).tolist()
        == expected
    )


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    sequence = np.random.default_rng(0).zipf(1.5, 50_000) % 10_000
    probabilities = np.unique(sequence, return_counts=True)[1] / len(sequence)
    assert (
        WaveletTree(sequence).bits / len(sequence)
        < 1 - (probabilities * np.log2(probabilities)).sum()
        < 6
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 5), max_size=70), st.integers(0, 6))
def test_min_tree_finds_next_value_below_bound(values, bound):
    starts = np.arange(len(values) + 1)
    expected = [
        next(i for i, value in enumerate([*values, -1]) if i >= start and value < bound)
        for start in starts
    ]
    assert (
        MinTree(np.array(values, np.int8))
        .next_below(starts, np.full(len(starts), bound))
        .tolist()
        == expected
    )
