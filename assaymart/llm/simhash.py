"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from assaymart.llm import arrays
from assaymart.llm.anchors import link_fingerprints
from assaymart.llm.documents import (
    DOCUMENT_KEY,
    document_sort_key,
    select_keyed_texts,
    pack_documents,
    deduplicate_by_key,
)
from assaymart.llm.words import Words
from assaymart.operators.components import connected_components
from assaymart.operators.joins import null_safe_join
from assaymart.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash by bitwise majority vote over the XXH64 hashes of its shingles.

    A shingle is a word n-gram, ASCII-lowercased and joined by single spaces; every occurrence is counted. A text with
    fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0. Tied bits are 0.
    """

    @arrow_udf("long")
    def compute_simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.rebatch_texts(batches):
            yield pa.array(
                _compute_fingerprints(Words.of(texts, lower_case=True), shingle_words)
            )

    return compute_simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``version``, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``, and each connected component is
    a group. A group's first document is the one with the smallest ID, which becomes the ``component_id``. Rows with a
    null ID are linked normally but sort last, so ``component_id`` is null only if every ID in the group is null. Rows
    that share an ID are linked by text only. Fingerprints are deduplicated before the search.
    """
    fingerprints = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(document_sort_key()).alias("first")
        )
    )
    edges = materialize(
        link_fingerprints(
            distinct_fingerprints.select("fingerprint"), max_distance
        ).distinct()
    )
    components = connected_components(edges, "fingerprint", "other").toDF(
        "fingerprint", "component"
    )

    members = distinct_fingerprints.join(components, "fingerprint", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    groups = null_safe_join(members.drop("first"), representatives, ["component"]).drop(
        "component"
    )
    return null_safe_join(fingerprints, groups, ["fingerprint"]).select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (document_sort_key() == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`: its first document, with all columns."""
    representatives = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select(DOCUMENT_KEY)
    )
    representatives = materialize(representatives)
    retained_docs = null_safe_join(
        pack_documents(docs), representatives.distinct(), DOCUMENT_KEY, "left_semi"
    )
    return deduplicate_by_key(retained_docs, DOCUMENT_KEY, representatives).select(
        "doc.*"
    )


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    non_empty_idx = np.flatnonzero(words.counts)
    lengths = np.minimum(words.counts[non_empty_idx], shingle_words)
    counts = words.counts[non_empty_idx] - lengths + 1
    shingles = words.joined(
        arrays.concat_ranges(words.offsets[non_empty_idx], counts),
        np.repeat(lengths, counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(shingles),
    )

    fingerprints = np.zeros(len(words.counts), np.int64)
    starts = arrays.lengths_to_offsets(counts)[:-1]
    # Count votes for two bit positions at once, one in each 32-bit half of a 64-bit sum.
    for bit in range(32):
        votes = np.add.reduceat(
            (hashes >> np.uint64(bit)).view(np.int64) & (1 << 32 | 1), starts
        )
        majority_bits = (2 * (votes >> 32) > counts) * (1 << 32) + (
            2 * (votes & 0xFFFFFFFF) > counts
        )
        fingerprints[non_empty_idx] |= majority_bits << bit
    return fingerprints
