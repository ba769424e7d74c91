import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from assaymart.llm import queries
from assaymart.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import rows_of


def reference_karmarkar_karp(sizes: list[int], num_parts: int) -> list[int]:
    partitions = [[size] + [0] * (num_parts - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: loads[0] - loads[-1]
        )
        partitions.append(sorted(map(sum, zip(first, reversed(second))), reverse=True))
    return partitions[0]


def loads_of(manifest) -> list[int]:
    """Return the sorted shard sizes in bytes, after checking that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in manifest:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return sorted(sum(row.size for row in rows) for rows in shards.values())


def test_differencing_matches_textbook_example():
    assert partition_by_differencing([8, 7, 6, 5, 4], 2).tolist() == [1, 0, 1, 0, 0]


@pytest.mark.parametrize("parts", [1, 2, 3, 7, 40, 200])
def test_differencing_loads_match_reference_implementation(parts):
    sizes = random.Random(parts).sample(range(1, 10**12), 150)
    assert np.bincount(
        partition_by_differencing(sizes, parts), sizes, parts
    ).tolist() == reference_karmarkar_karp(sizes, parts)


@pytest.mark.parametrize("copies", [400, 2_000])
def test_multi_round_balancing_handles_large_duplicate_group(large_spark, copies):
    rng = random.Random(1)
    texts = [f"{i}".ljust(int(rng.lognormvariate(4, 1))) for i in range(4_000)] + [
        "copy" * 25
    ] * copies
    docs_df = corpus(large_spark, enumerate(texts))
    manifest = assign_shards(docs_df, shards=5, bucket_items=100).collect()
    assert len({row.shard for row in manifest if row.doc_id >= 4_000}) == 1
    shard_sizes = loads_of(manifest)
    if copies * 116 > sum(shard_sizes) / 5:
        assert shard_sizes.pop() == copies * 116
    assert shard_sizes[-1] - shard_sizes[0] <= 40


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    docs_df = corpus(
        spark, [(doc_id, "x" * (doc_id % 3) + str(doc_id)) for doc_id in range(300)]
    )
    assert rows_of(assign_shards(docs_df.coalesce(1), 7)) == rows_of(
        assign_shards(docs_df.repartition(5), 7)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    manifest = assign_shards(docs_df, shards=3).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(row[:3] for row in manifest) == Counter(
        (i, len(text) + 16, zlib.crc32(text)) for i, text in encoded
    )
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {text for _, text in encoded}
    )
    assert len(loads_of(manifest)) == 3

    write_shards(docs_df, str(tmp_path / "shards"), shards=3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(rows_of(written_df, "doc_id", "shard")) == Counter(
        (row.doc_id, row.shard) for row in manifest
    )
    assert_conflicting_columns_preserved(written_df)


def test_handles_empty_corpus(spark):
    assert assign_shards(corpus(spark, []), shards=4).collect() == []


def test_query_produces_forty_balanced_shards(spark, sample_dir, sample_texts):
    manifest = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in manifest) == list(sample_texts)
    assert {(row.shard, row.law, row.grown_shard) for row in manifest} == {
        (n, "bytes", None) for n in range(40)
    }
    shard_sizes = loads_of(manifest)
    assert shard_sizes[-1] < 1.002 * shard_sizes[0]
