import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from assaymart.llm import queries
from assaymart.llm.mixing import mix_sources, compute_source_targets
from assaymart.llm.slots import sample_allocations, permute
from tests.llm.brute_force import words
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import get_executed_plan, rows_of

WEIGHTS = {"a": 3, "b": 1, None: 2}


@pytest.fixture(scope="module")
def numbered(spark):
    """Build a corpus of three 3,000-word sources in which each word encodes its source and position."""
    rng, rows = random.Random(0), []
    for source in WEIGHTS:
        offsets = [0, *sorted(rng.choices(range(3_000), k=80)), 3_000]
        rows += [
            ("\n".join(f"{source}:{i}" for i in range(*span)), source)
            for span in zip(offsets, offsets[1:])
        ]
    return corpus(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], "source string"
    )


def run_small_mix(docs, **options):
    return mix_sources(
        docs,
        WEIGHTS,
        share=1.5,
        max_epochs=2,
        block_words=32,
        shard_blocks=50,
        **options,
    )


def test_excess_is_redistributed_until_no_source_exceeds_epoch_cap():
    sizes = {"a": 10, "b": 90, "c": 300, "empty": 0, "unweighted": 0}
    targets = compute_source_targets(
        sizes, {"a": 3, "b": 1, "c": 2, "empty": 5}, share=1.5, max_epochs=2
    )
    assert targets == {"a": 20, "b": 180, "c": 400, "empty": 0, "unweighted": 0}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_each_key_produces_valid_permutation(size):
    orders = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key << 50, np.uint64)
        )
        for key in range(3)
    ]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 16 or len({tuple(order) for order in orders}) == 3


def test_allocations_approximate_multinomial_and_sum_to_totals():
    totals = np.array([60_000, 0, 30_000, 10_050])
    counts = np.array(
        [
            allocation
            for _, allocation in sample_allocations(
                totals, 100, np.random.default_rng(0)
            )
        ]
    )
    assert counts.sum(axis=0).tolist() == totals.tolist()
    assert counts.sum(axis=1).tolist() == [100] * 1_000 + [50]
    assert counts[:500, 0].mean() == pytest.approx(60, abs=1) and counts[
        :500, 0
    ].var() == pytest.approx(24, rel=0.25)


def test_blocks_documents_and_usage_are_consistent(numbered):
    mix = run_small_mix(numbered)
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    for source, histogram in {
        "a": {2: 3_000},
        "b": {1: 2_500},
        None: {2: 2_000, 1: 1_000},
    }.items():
        assert (
            Counter(
                count
                for word, count in word_counts.items()
                if word.startswith(f"{source}:")
            )
            == histogram
        )

    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    assert sum(len(block.words) != 32 for block in blocks) <= 5
    for block in blocks:
        start = int(block.words[0].partition(":")[2])
        assert start % 32 == 0 and block.words == [
            f"{block.source}:{start + i}" for i in range(len(block.words))
        ]

    documents = mix.documents().collect()
    assert Counter(word for row in documents for word in words(row.text)) == word_counts
    words_per_doc = Counter(row.doc_id for row in documents for _ in words(row.text))
    assert all(
        row.taken == words_per_doc[row.doc_id] <= 2 * row.size
        for row in mix.usage().collect()
    )


def test_mix_depends_on_seed_but_not_partitioning(numbered, large_spark):
    repartitioned = large_spark.createDataFrame(numbered.toArrow()).repartition(7)
    span_columns = ("shard", "slot", "doc_id", "start", "end")
    baseline = rows_of(run_small_mix(numbered).spans, *span_columns)
    assert baseline == rows_of(run_small_mix(repartitioned).spans, *span_columns)
    assert baseline != rows_of(run_small_mix(numbered, seed=1).spans, *span_columns)


def test_slots_are_not_broadcast(numbered):
    assert "Broadcast" not in get_executed_plan(run_small_mix(numbered).spans)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(*row, None, "x") for row in make_edge_case_rows()] + [
        (7, "same text", source, None) for source in "aab"
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*rows, (8, "left out", "c", "x")], "source string, lang string")
    )
    mix = mix_sources(docs, WEIGHTS, share=3, max_epochs=2)
    assert Counter(rows_of(mix.usage(), "doc_id", "taken")) == Counter(
        [(row[0], 2 * len(words(row[1]))) for row in rows] + [(8, 0)]
    )
    expected = Counter(2 * [row for row in rows if words(row[1])])
    assert (
        Counter(rows_of(mix.documents(), "doc_id", "text", "source", "lang"))
        == expected
    )
    assert_conflicting_columns_preserved(mix.documents())


def test_handles_empty_corpus(spark):
    mix = run_small_mix(corpus(spark, [], "source string"))
    assert (
        mix.usage().collect()
        == mix.documents().collect()
        == mix.blocks().collect()
        == []
    )


def test_query_matches_target_word_count_per_source(spark, sample_dir, sample_texts):
    sources = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert (
            0 <= row.taken <= 2 * row.size == 2 * len(words(sample_texts[row.doc_id]))
        )
        sources[row.source, row.source_size, row.target].append(row)
    for (_, size, target), rows in sources.items():
        assert sum(row.size for row in rows) == size and sum(
            row.taken for row in rows
        ) == round(target)
    assert sum(target for *_, target in sources) == pytest.approx(
        1.5 * sum(size for _, size, _ in sources)
    )
    rates = [
        target / (3, 1, 2)[i % 3]
        for i, (_, size, target) in enumerate(sorted(sources))
        if target < 2 * size
    ]
    assert min(rates) == pytest.approx(max(rates))
