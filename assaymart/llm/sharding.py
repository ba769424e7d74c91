"""Split a corpus into shards of nearly equal byte size, keeping duplicate texts in the same shard.

Groups of identical texts are assigned using the largest differencing method of Karmarkar and Karp (1982). It runs in
multiple passes so that no single task processes every group: groups are hashed into buckets, differencing splits each
bucket into one bundle per shard, and the bundles become the items of the next pass. A large group stays alone in its
bundle and therefore reaches the final pass unchanged. One bucket of small items also passes through unbundled, which
lets the final pass even out the shard sizes.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from assaymart.llm.documents import (
    document_sort_key,
    select_keyed_texts,
    pack_documents,
    unpack_documents,
)
from assaymart.operators.joins import null_safe_join
from assaymart.operators.series import WindowFrame, Series, total
from assaymart.session import shuffle_partitions
from assaymart.sources.scratch import materialize

ROW_OVERHEAD = 16
BUCKET_ITEMS = 20_000
# Minimum number of items in a bucket per output bundle, so that every pass reduces the row count.
_MIN_ITEMS_PER_BUNDLE = 8


def assign_shards(
    docs: DataFrame,
    shards: int,
    overhead: int = ROW_OVERHEAD,
    bucket_items: int = BUCKET_ITEMS,
) -> DataFrame:
    """Build the shard manifest: each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A row's size is the UTF-8 byte length of its text plus ``overhead``. Rows with identical texts share a shard, even
    if that causes skew; null and empty texts are treated as equal. Slots are zero-based row numbers within a shard,
    ordered by ``doc_id`` with nulls last, and duplicate rows each get their own slot. If there are fewer distinct
    texts than shards, some shards stay empty. No text is shuffled, and the result is independent of input partitioning.
    """
    metadata = select_keyed_texts(docs).select(
        "doc_id", "version", _size(overhead), crc32("text").alias("text_crc32")
    )
    rows = materialize(metadata.withColumn("row", monotonically_increasing_id()))
    assigned = materialize(
        null_safe_join(
            rows, _assign_groups_to_shards(rows, shards, bucket_items), ["version"]
        )
    )
    numbered = Series.of(
        assigned.withColumn("order", document_sort_key()), ["shard"], ["order", "row"]
    )
    numbered = numbered.running(rows_through=total(lit(1), WindowFrame.THROUGH)).rows
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "rows_through - 1 AS slot"
    )


def write_shards(
    docs: DataFrame, folder: str, shards: int, overhead: int = ROW_OVERHEAD
) -> None:
    """Write the corpus as Parquet to a new folder, partitioned by shard as in :func:`assign_shards`."""
    assignments = _assign_groups_to_shards(
        select_keyed_texts(docs).select("version", _size(overhead)),
        shards,
        BUCKET_ITEMS,
    )
    rows = unpack_documents(
        null_safe_join(pack_documents(docs), materialize(assignments), ["version"]),
        shard=col("shard"),
    )
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def partition_by_differencing(sizes: list[int], num_parts: int) -> np.ndarray:
    """Return each item's part index, with parts numbered in descending order of total size.

    Every item starts as its own partial partition. The two partitions with the widest spread between their largest
    and smallest parts are merged, pairing the largest part of one with the smallest of the other, until one remains.
    """
    # A partition stores only its non-empty parts, as (load, root item), in descending order of load.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges: list[tuple[int, int]] = []
    while len(heap) > 1:
        (_, tiebreak, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        for index in range(num_parts - len(second), len(first)):
            (load, root), (other_load, child) = first[index], second.pop()
            first[index] = (load + other_load, root)
            merges.append((root, child))
        merged = sorted(first + second, reverse=True)
        min_load = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_load - merged[0][0], tiebreak, merged))

    part_indices = np.zeros(len(sizes), np.int32)
    for _, _, partition in heap:
        part_indices[[root for _, root in partition]] = np.arange(len(partition))
    for root, child in reversed(merges):
        part_indices[child] = part_indices[root]
    return part_indices


def _size(overhead: int) -> Column:
    return (octet_length("text").cast("long") + overhead).alias("size")


def _assign_groups_to_shards(
    rows: DataFrame, shards: int, bucket_items: int
) -> DataFrame:
    """Assign a ``shard`` to each distinct text ``version``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    groups = materialize(
        rows.groupBy(col("version").alias("item")).agg(F.sum("size").alias("size"))
    )
    return _assign_items_to_shards(
        groups, shards, max(bucket_items, _MIN_ITEMS_PER_BUNDLE * shards)
    ).toDF("version", "shard")


def _assign_items_to_shards(
    items: DataFrame, shards: int, bucket_items: int, depth: int = 0
) -> DataFrame:
    """Recursively assign a ``shard`` to each ``item``, balancing total ``size`` across shards."""

    def partition_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("item")
        return bucket.append_column(
            "part",
            pa.array(partition_by_differencing(bucket["size"].to_pylist(), shards)),
        )

    def assign_parts(rows: DataFrame) -> DataFrame:
        by_bucket = rows.repartition(
            min(num_buckets, shuffle_partitions(rows.sparkSession)), "bucket"
        ).groupBy("bucket")
        return by_bucket.applyInArrow(
            partition_bucket, "item long, size long, bucket long, part int"
        )

    num_buckets = max(math.floor(items.count() / bucket_items), 1)
    bucketed = items.withColumn(
        "bucket", pmod(xxhash64("item", lit(depth)), num_buckets)
    )
    if num_buckets == 1:
        return assign_parts(bucketed).selectExpr("item", "part AS shard")

    bundle_id = xxhash64(lit(depth), "bucket", "part").alias("bundle")
    bundled = assign_parts(bucketed.filter("bucket > 0")).select(
        "item", "size", bundle_id
    )
    members = materialize(
        bundled.union(bucketed.filter("bucket = 0").select("item", "size", "item"))
    )
    bundles = materialize(
        members.groupBy("bundle").agg(F.sum("size")).toDF("item", "size")
    )
    assignments = _assign_items_to_shards(
        bundles, shards, bucket_items, depth + 1
    ).toDF("bundle", "shard")
    return members.join(assignments, "bundle").select("item", "shard")
