"""Exact similarity self-join for strings within an edit distance of two.

Split one string of a matching pair into segments. Two edits affect at most two segments, so the text before, between
and after those two also appears in the other string: as its prefix, in the middle shifted by at most one position, and
as its suffix. Each string is therefore indexed under one signature per pair of segments. A query string probes the
signatures it could match, and is compared only with candidates that have nearly the same bigrams.

Many strings may share a signature, such as people with the same first name. A hot signature is never expanded into
pairs. Instead it becomes a new block containing only the two wildcard segments of each string, with their common
prefix and suffix removed, which is searched in the same way. Each pass at least halves the string length, and the
remainders of a matching pair are still within two edits, so no match is lost however long the strings are.

Small blocks need no signatures. Their strings are shuffled once and filtered by bigram fingerprint.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    reverse,
    right,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from assaymart.operators.joins import broadcast_if_small, null_safe_join
from assaymart.sources.scratch import materialize

MAX_EDITS = 2
# Pairs are filtered inside the join, so another pass only pays off for signatures shared by this many strings.
MAX_BLOCK_SIZE = 1024
_SAMPLES_PER_BLOCK = 32
_SEGMENTS = 4
# Each edit removes at most two bigrams and adds at most two.
_MAX_BIGRAM_DISTANCE = 4 * MAX_EDITS
# Possible (length difference, middle offset) pairs of a query string relative to the indexed string.
_SHIFTS = tuple((shift + rest, shift) for shift in (-1, 0, 1) for rest in (-1, 0, 1))


def find_similar_pairs(
    df: DataFrame,
    key: str,
    block: str,
    text: str,
    max_block_size: int = MAX_BLOCK_SIZE,
    wanted: str = "true",
) -> DataFrame:
    """Return the pairs ``key_a < key_b`` in each block whose edit distance (``edits``) is at most two code points.

    At least one row of each pair must satisfy the predicate ``wanted``. ``max_block_size`` affects the query plan but
    never the result. ``df`` is read more than once, so materialize it first.
    """
    pairs = find_candidate_pairs(df, key, block, text, max_block_size, wanted)
    for side in "ab":
        texts = df.select(key, block, text).toDF(
            f"key_{side}", f"block_{side}", f"text_{side}"
        )
        pairs = null_safe_join(pairs, texts, [f"key_{side}"])
    edits = levenshtein("text_a", "text_b", MAX_EDITS)
    return (
        pairs.filter("block_a = block_b")
        .select("key_a", "key_b", edits.alias("edits"))
        .filter("edits >= 0")
    )


def find_similar_pairs_in_small_blocks(
    df: DataFrame, key: str, block: str, text: str, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Like :func:`find_similar_pairs`, for mostly small blocks. Only blocks over ``max_block_size`` use signatures."""
    large_blocks = materialize(
        df.groupBy(block).count().filter(col("count") > max_block_size).select(block)
    )
    large_blocks = broadcast_if_small(large_blocks, large_blocks.count())
    small_block_rows = null_safe_join(df, large_blocks, [block], "left_anti").select(
        key, block, text, _bigram_fingerprint(col(text))
    )
    a, b = (
        small_block_rows.toDF(f"key_{side}", block, f"text_{side}", f"bigrams_{side}")
        for side in "ab"
    )
    is_candidate = (
        f"bit_count(bigrams_a ^ bigrams_b) <= {_MAX_BIGRAM_DISTANCE} AND key_a < key_b"
    )
    edits = when(expr(is_candidate), levenshtein("text_a", "text_b", MAX_EDITS))
    pairs = (
        a.join(b.hint("merge"), block)
        .select("key_a", "key_b", edits.alias("edits"))
        .filter("edits >= 0")
    )
    large_block_rows = materialize(
        null_safe_join(df.select(key, block, text), large_blocks, [block], "left_semi")
    )
    return pairs.union(
        find_similar_pairs(large_block_rows, key, block, text, max_block_size)
    )


def find_candidate_pairs(
    df: DataFrame,
    key: str,
    block: str,
    text: str,
    max_block_size: int = MAX_BLOCK_SIZE,
    wanted: str = "true",
) -> DataFrame:
    """Return the candidate pairs for :func:`find_similar_pairs` to verify."""
    # If every string is a query, only the longer string of each pair needs to probe for the other.
    shifts = [
        (length_diff, shift)
        for length_diff, shift in _SHIFTS
        if length_diff >= 0 or wanted != "true"
    ]
    pending = df.select(
        key,
        xxhash64(block),
        text,
        _bigram_fingerprint(col(text)),
        expr(wanted),
        lit(True),
    )
    candidates = []
    while True:
        pending = pending.toDF("key", "block", "text", "bigrams", "asks", "is_filed")
        signatures = _index_and_probe_signatures(pending, shifts)
        hot_signatures = materialize(
            _find_hot_signatures(pending, shifts, max_block_size)
        )
        if not (count := hot_signatures.count()):
            return reduce(
                DataFrame.union, candidates, _match_signatures(signatures)
            ).distinct()
        hot_signatures = broadcast_if_small(hot_signatures, count)
        candidates.append(
            _match_signatures(
                null_safe_join(signatures, hot_signatures, ["signature"], "left_anti")
            )
        )
        pending = _strip_common_affixes(
            null_safe_join(signatures, hot_signatures, ["signature"], "left_semi")
        )


def _bigram_fingerprint(text: Column) -> Column:
    """Flip one of 64 bits per bigram. Similar strings differ in at most ``_MAX_BIGRAM_DISTANCE`` bits."""
    chars = split(text, "")
    bit_positions = zip_with(
        chars, F.slice(chars, 2, length(text)), lambda a, b: pmod(F.hash(a, b), lit(64))
    )
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    fingerprint = aggregate(
        bit_positions,
        zero,
        lambda acc, pos: acc.bitwiseXOR(call_function("shiftleft", one, pos)),
    )
    return coalesce(fingerprint, zero)


def _find_hot_signatures(
    texts: DataFrame, shifts: Sequence[tuple[int, int]], max_block_size: int
) -> DataFrame:
    """Return the signatures with more than about ``max_block_size`` strings on both the index and probe sides.

    Counts are estimated from a sample. The final matches are the same whether or not a signature is treated as hot.
    """
    stride = max(max_block_size // _SAMPLES_PER_BLOCK, 1)
    sampled = _index_and_probe_signatures(
        texts.filter(f"pmod(xxhash64(key), {stride}) = 0"), shifts
    )
    size = expr(f"least(count_if(is_filed), count_if(NOT is_filed)) * {stride} AS size")
    # With at most two wildcard characters, all strings indexed under a signature are true matches.
    sizes = (
        sampled.filter(col("free_length") > MAX_EDITS).groupBy("signature").agg(size)
    )
    return sizes.filter(col("size") > max_block_size).select("signature")


def _strip_common_affixes(df: DataFrame) -> DataFrame:
    """Return the wildcard (``free``) part of each string, without the prefix and suffix common to its hot signature."""
    df = materialize(
        df.select("key", "signature", "free", "bigrams", "is_filed").distinct()
    )
    min_length = F.min(length("free"))
    prefix_length = least(_common_prefix_length(col("free")), min_length)
    suffix_length = least(
        _common_prefix_length(reverse("free")), min_length - prefix_length
    )
    affix_lengths = df.groupBy("signature").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    remainder = expr("substr(free, head + 1, length(free) - head - tail) AS text")
    joined = null_safe_join(df, affix_lengths, ["signature"])
    return materialize(
        joined.select(
            "key",
            "signature",
            remainder,
            "bigrams",
            expr("NOT is_filed asks"),
            "is_filed",
        )
    )


def _common_prefix_length(text: Column) -> Column:
    """Return the length of a group's longest common prefix, which equals that of its minimum and maximum strings."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
    )
    return array_position(array_append(char_matches, False), False).cast("int") - 1


def _index_and_probe_signatures(
    texts: DataFrame, shifts: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return each string's index signatures (``is_filed`` is true) and probe signatures (``is_filed`` is false)."""
    indexed = _generate_signatures(texts.filter("is_filed"), [(0, 0)]).withColumn(
        "is_filed", lit(True)
    )
    return indexed.union(
        _generate_signatures(texts.filter("asks"), shifts).withColumn(
            "is_filed", lit(False)
        )
    )


def _generate_signatures(
    texts: DataFrame, shifts: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return one row per string and possible alignment with an indexed string under the given ``shifts``.

    ``first`` and ``second`` are the wildcard segments. If they are adjacent, there is no middle part to shift.
    """
    alignments = tuple(
        (first, second, length_diff, shift)
        for first, second in combinations(range(_SEGMENTS), 2)
        for length_diff, shift in shifts
        if second > first + 1 or shift == length_diff // 2
    )
    exploded = texts.withColumn("length", length("text")).selectExpr(
        "*", f"inline(array{alignments}) AS (first, second, extra, shift)"
    )
    indexed_length = col("length") - col("extra")
    first_start, first_end, second_start, second_end = (
        floor(indexed_length * (col(segment) + end) / _SEGMENTS).cast("int")
        for segment in ("first", "second")
        for end in (0, 1)
    )
    prefix = left("text", first_start)
    middle = substr("text", first_end + col("shift") + 1, second_start - first_end)
    suffix = right("text", indexed_length - second_end)
    first_wildcard = substr(
        "text", first_start + 1, first_end + col("shift") - first_start
    )
    middle_end = second_start + col("shift")
    second_wildcard = substr(
        "text", middle_end + 1, second_end + col("extra") - middle_end
    )
    return exploded.filter(indexed_length >= 0).select(
        "key",
        "bigrams",
        xxhash64(
            "block", indexed_length, "first", "second", prefix, middle, suffix
        ).alias("signature"),
        concat(first_wildcard, second_wildcard).alias("free"),
        (first_end - first_start + second_end - second_start).alias("free_length"),
    )


def _match_signatures(signatures: DataFrame) -> DataFrame:
    indexed = signatures.filter("is_filed").selectExpr(
        "signature", "key AS other", "bigrams AS other_bigrams"
    )
    # Prevent an auto-broadcast: Spark's size estimate ignores that each string has many signatures.
    matches = null_safe_join(
        signatures.filter("NOT is_filed"), indexed.hint("merge"), ["signature"]
    )
    matches = matches.filter(
        f"bit_count(bigrams ^ other_bigrams) <= {_MAX_BIGRAM_DISTANCE} AND key != other"
    )
    return matches.select(
        least("key", "other").alias("key_a"), greatest("key", "other").alias("key_b")
    )
