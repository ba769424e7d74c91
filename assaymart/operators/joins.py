"""Joins that stay balanced when one key is hot and cheap when one side is small."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from assaymart.operators.grouping import GroupSizes, estimate_group_sizes
from assaymart.session import shuffle_partitions

MAX_BROADCAST_KEYS = 1_000_000
MAX_IN_LIST_KEYS = 1_000
_SALTS_PER_PARTITION = 16
_SCAN_RANGES = 32


def null_safe_join(
    many: DataFrame, one: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's row, with null keys matching each other.

    Use it wherever a key of ``many`` may be hot. Adaptive execution splits a skewed join only if both inputs come
    straight from a shuffle and nothing downstream relies on the join's partitioning. A plain join next to an
    aggregation on the same keys fails both conditions; a null-safe one is partitioned differently and meets them.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    same_key = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return many.join(one.withColumnsRenamed(aliases), same_key, how).drop(
        *aliases.values()
    )


def copartitioned_join(
    rows: DataFrame, one: DataFrame, key: str, others: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on an id and on ``others``, which may be null, so that rows partitioned by the id stay where they are."""
    # As an equality, the others would become part of the key by which both sides are shuffled.
    agree = struct(*others).between(col("_others"), col("_others"))
    one = (
        one.withColumn("_others", struct(*others))
        .drop(*others)
        .withColumnRenamed(key, "_other_id")
    )
    return rows.join(one, (col(key) == col("_other_id")) & agree, how).drop(
        "_other_id", "_others"
    )


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """An inner or left join on an id, with the rows of each hot id spread over many tasks by ``row_id``.

    Adaptive execution splits a task by the bytes it reads, which comes far too late when narrow rows are about to be
    widened and written. So the ids that would fill half a partition are found first, with a sketch of fixed size.
    A null id matches nothing: an inner join drops it before the shuffle, and a left join spreads it like a hot one.
    """
    partitions = shuffle_partitions(many.sparkSession)
    sizes = sizes or estimate_group_sizes(many, key)
    many = many.dropna(subset=key) if how == "inner" else many
    one = one.dropna(subset=key)
    if not sizes.hot(partitions) and how == "inner":
        return null_safe_join(many, one, [key])
    return null_safe_join(
        *_add_salt(many, one, row_id, sizes, partitions), [key, "_salt"], how
    ).drop("_salt")


def bucketed_join(
    many: DataFrame, one: DataFrame, row_id: str, sizes: GroupSizes
) -> DataFrame:
    """An inner :func:`salted_join` with one task per bucket of ``many``, so that its sort stays in memory at any size.

    Apart from the rows of hot ids, each task gives the rows of its own bucket of the id, ordered by that id.
    """
    key = sizes.key
    # The salt of an id that is not hot is 0, so its route is the id itself.
    salted, copied = (
        side.dropna(subset=key)
        .withColumn("_route", expr(f"{key} ^ _salt"))
        .repartition(sizes.buckets, "_route")
        for side in _add_salt(many, one, row_id, sizes, sizes.buckets)
    )
    return copartitioned_join(
        salted.drop(key), copied.hint("merge"), "_route", ["_salt"]
    ).drop("_route", "_salt")


def broadcast_if_small(
    keys: DataFrame, count: int, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Mark a narrow table of ``count`` rows for broadcast if that is within ``limit``, and else for a shuffle."""
    return broadcast(keys) if count <= limit else keys.hint("merge")


def bitmap_anti_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """An anti join on an id against a far larger table, whose ids are shuffled as words of up to 64."""
    words = _build_bitmap_words(others, key).hint("merge")
    return rows.join(words, _is_bit_set(key), "left_anti")


def drop_superseded(
    rows: DataFrame,
    newer: DataFrame,
    key: Sequence[str],
    version: str,
    count: int,
    limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """The rows whose key has no higher ``version`` among the ``count`` rows of ``newer``.

    Ids that are too many to broadcast one by one go as a bitmap of up to ``limit`` words. Only if they are too
    scattered for that, or the key is not an id, are ``rows`` shuffled.
    """
    newer = newer.select(*key, version).toDF(
        *(f"_newer_{name}" for name in key), "_version"
    )
    is_older = col(version) < col("_version")
    if count > limit and rows.select(*key).dtypes == [(key[0], "bigint")]:
        words = _build_bitmap_words(newer, f"_newer_{key[0]}", "_version")
        if words.count() <= limit:
            bit = f"getbit(_bits, int({key[0]} & 63))"
            is_listed = expr(
                f"shiftright({key[0]}, 6) <=> _word AND (_word IS NULL OR {bit} = 1)"
            )
            return rows.join(broadcast(words), is_listed & is_older, "left_anti")
    same_key = expr(" AND ".join(f"{name} <=> _newer_{name}" for name in key))
    return rows.join(
        broadcast_if_small(newer, count, limit), same_key & is_older, "left_anti"
    )


def prefilter_by_key_hash(
    table: DataFrame, key: str, keys: DataFrame, words: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """At least the rows whose ``key`` is among ``keys``, which has one column of the same type, and few others.

    However long and many the keys are, only a bitmap of their hashes is broadcast, of at most so many ``words``.
    """
    slots = keys.select(pmod(xxhash64(*keys.columns), lit(64 * words)).alias("_slot"))
    is_marked = _is_bit_set(f"pmod(xxhash64({key}), {64 * words})")
    return table.join(
        broadcast(_build_bitmap_words(slots, "_slot")), is_marked, "left_semi"
    )


class BatchKeyFilter:
    """The keys that a batch touches, ready to pick their rows out of large tables without shuffling those whole.

    Up to ``listed`` keys become a filter of the scan, by which Parquet skips row groups and pages. Up to ``limit`` keys
    are broadcast, and ids then get two more filters. The ranges in which they lie are pushed into the scan. And if they
    are too many to broadcast one by one, they go as a bitmap of up to ``limit`` words. Should they be too scattered for
    that, their span is divided into about ``limit`` blocks at most, and only the rows of touched blocks are shuffled.
    Texts that are too many to broadcast go as a bitmap of their hashes, which lets few other rows into the shuffle.
    """

    def __init__(
        self,
        batch: DataFrame,
        key: str,
        limit: int = MAX_BROADCAST_KEYS,
        listed: int = MAX_IN_LIST_KEYS,
    ):
        self._keys = batch.selectExpr(f"{key} AS _key").dropna()
        self._limit = limit
        self._listed = min(listed, limit)

    @property
    def is_listed(self) -> bool:
        """Whether the keys have already been found to be few, so that picking their rows takes no further job."""
        return vars(self).get("_list") is not None

    @property
    def need_no_shuffle(self) -> bool:
        """Whether :meth:`rows_near` gives the touched rows and no others."""
        return (
            self._list is not None
            or self._extent.size <= self._limit
            or self._bitmap is not None
        )

    def rows_of(self, table: DataFrame, key: str) -> DataFrame:
        """The rows of ``table`` whose ``key`` is touched."""
        near = self.rows_near(table, key)
        if self.need_no_shuffle:
            return near
        return near.join(
            self._keys.distinct().hint("merge"), expr(f"{key} <=> _key"), "left_semi"
        )

    def rows_near(self, table: DataFrame, key: str) -> DataFrame:
        """Those rows, and as few others as can be left out without a shuffle."""
        if self._list is not None:
            return table.filter(f"{key} IN ({self._list})" if self._list else "false")
        size, low, _ = self._extent
        if size == 0:
            return table.filter("false")
        are_ids = isinstance(low, int)
        if are_ids:
            table = table.filter(
                " OR ".join(
                    f"{key} >= {first} AND {key} <= {last}"
                    for first, last in self._ranges
                )
            )
        if size <= self._limit:
            return table.join(
                broadcast(self._keys), expr(f"{key} <=> _key"), "left_semi"
            )
        if not are_ids:
            return prefilter_by_key_hash(table, key, self._keys, max(self._limit, 1))
        if self._bitmap is not None:
            return table.join(broadcast(self._bitmap), _is_bit_set(key), "left_semi")
        blocks = self._keys.select(
            self._block("_key", self._limit).alias("_block")
        ).distinct()
        return table.join(
            broadcast(blocks),
            self._block(key, self._limit) == col("_block"),
            "left_semi",
        )

    @cached_property
    def _list(self) -> str | None:
        """The keys as SQL constants, or None if they are too many. Sorting makes it one job for all partitions."""
        if not self._listed:
            return None
        first = [key for (key,) in self._keys.orderBy("_key").take(self._listed + 1)]
        if len(first) > self._listed or not all(
            isinstance(key, int | str) for key in first
        ):
            return None
        return ", ".join(map(_sql_literal, dict.fromkeys(first)))

    @cached_property
    def _extent(self) -> Row:
        return self._keys.selectExpr(
            "count(*) AS size", "min(_key)", "max(_key)"
        ).collect()[0]

    @cached_property
    def _bitmap(self) -> DataFrame | None:
        """The ``_bits`` of each ``_word`` of 64 consecutive ids that has any, or None if those words are too many."""
        _, low, high = self._extent
        if not isinstance(low, int):
            return None
        words = _build_bitmap_words(self._keys, "_key")
        return (
            words
            if (high >> 6) - (low >> 6) < self._limit or words.count() <= self._limit
            else None
        )

    @cached_property
    def _ranges(self) -> list[tuple[int, int]]:
        """A batch is mostly recent ids and a few old ones, and a single range would cover all that lie between."""
        _, low, high = self._extent
        if high - low <= self._limit:
            return [(low, high)]
        blocks = self._keys.groupBy(self._block("_key", _SCAN_RANGES)).agg(
            F.min("_key"), F.max("_key")
        )
        return sorted((first, last) for _, first, last in blocks.collect())

    def _block(self, key: str, blocks: int) -> Column:
        """The block of an id, when the span of the touched ids is divided into about this many at most."""
        _, low, high = self._extent
        return shiftright(key, min(((high - low) // blocks).bit_length(), 63))


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The rows of a large table whose ``key`` occurs in ``batch``."""
    return BatchKeyFilter(batch, key).rows_of(table, key)


def _add_salt(
    many: DataFrame, one: DataFrame, row_id: str, sizes: GroupSizes, partitions: int
) -> tuple[DataFrame, DataFrame]:
    """``many`` with a ``_salt`` that spreads the rows of hot and null ids, and ``one`` with a copy for each salt."""
    key = sizes.key
    most = _SALTS_PER_PARTITION * partitions
    hot = sizes.hot(partitions)
    cases = (
        f"WHEN {key} = {value} THEN {math.ceil(most * rows / sizes.total)}"
        for value, rows in hot.items()
    )
    salts = f"CASE WHEN {key} IS NULL THEN {most} {' '.join(cases)} ELSE 1 END"
    salted = many.withColumn("_salt", expr(f"pmod(hash({row_id}), {salts})"))
    return salted, one.withColumn("_salt", expr(f"explode(sequence(0, {salts} - 1))"))


def _build_bitmap_words(rows: DataFrame, key: str, *within: str) -> DataFrame:
    bits = expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS _bits")
    return rows.groupBy(shiftright(key, 6).alias("_word"), *within).agg(bits)


def _is_bit_set(key: str) -> Column:
    return expr(f"shiftright({key}, 6) = _word AND getbit(_bits, int({key} & 63)) = 1")


def _sql_literal(key: int | str) -> str:
    """An id or a text in SQL. A text is given by its bytes, which need no escaping."""
    return f"{key}L" if isinstance(key, int) else f"string(X'{key.encode().hex()}')"
