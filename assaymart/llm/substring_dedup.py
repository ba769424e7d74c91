"""Exact substring deduplication: remove long word sequences that already occur in an earlier document.

An FM-index is built for each shard of the corpus and queried with the documents. Wherever the matching statistics
reach the threshold, the text duplicates an earlier document. Querying every shard with every document would take
quadratic time, so the corpus is sharded by content:

1. The *anchor* of a window of words is its minimizer, the smallest hash of the shorter n-grams inside it, so equal
   windows have equal anchors. Consecutive windows with the same anchor form a *passage*, which is sharded by anchor.
2. An anchor that occurs in only one document cannot produce a match, so its passages are filtered out.
3. Identical passages are indexed once and queried twice: once for their first document and once for all later ones.
4. Passages of a skewed anchor that would overfill a shard are split again, using whole windows as anchors.

None of these steps loses a match, and only hashes are shuffled until the shards are built.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    pmod,
    sort_array,
    struct,
    when,
)

from assaymart.llm import arrays
from assaymart.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    pack_documents,
    unpack_documents,
)
from assaymart.llm.fm_index import FmIndex
from assaymart.llm.words import RollingHashes, Words, filter_word_spans
from assaymart.operators.joins import BatchKeyFilter, null_safe_join
from assaymart.session import shuffle_partitions
from assaymart.sources.scratch import materialize

SHARD_WORDS = 600_000
_TASKS_PER_PARTITION = 4
_PASSAGE_KEY = ["anchor", "digest"]


def find_repeated_spans(
    docs: DataFrame, window: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Find spans of at least ``window`` words that also occur in a document with a smaller id.

    Returns the ``doc_id``, ``version`` and ``spans`` of each affected document. Spans are half-open ranges of word
    indices from ``start`` to ``end``. They are sorted and may overlap. Words are compared exactly, ignoring the
    whitespace between them. Duplicates within the same id and rows with a null id are ignored. ``shard_words`` sets
    the size of each index and does not affect the result.
    """
    search = _SubstringSearch(
        window, anchor_words=max(window // 4, 1), shard_words=shard_words
    )
    spans = search.spans(select_keyed_texts(docs).dropna(subset="doc_id"))
    return spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return every row of ``docs`` with its spans removed, adding the original ``n_words`` and ``n_removed``.

    Remaining words keep their trailing whitespace. A null text stays null.
    """
    joined = null_safe_join(pack_documents(docs), spans, DOCUMENT_KEY, "left")
    joined = joined.withColumn(
        "rest", filter_word_spans(col("doc.text"), col("spans"), keep=False)
    )
    text = when(isnotnull("doc.text"), col("rest.text"))
    return unpack_documents(
        joined, text=text, n_words=col("rest.n_words"), n_removed=col("rest.n_covered")
    )


@dataclass(frozen=True)
class _SubstringSearch:
    window: int
    anchor_words: int
    shard_words: int

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``version``, ``start`` and ``end`` for each passage that contains a duplicate span."""
        occurrences = materialize(self._shared_passages(texts))
        passages = materialize(
            occurrences.groupBy(*_PASSAGE_KEY, "length", "is_crowded")
            .agg(
                F.min(struct(*DOCUMENT_KEY, "start")).alias("origin"),
                F.max("doc_id").alias("last_id"),
            )
            .selectExpr("* EXCEPT (origin)", "origin.*")
        )
        # From here on, each passage is treated as a separate document with its digest as the version.
        matches = self._search_shards(passages.filter("NOT is_crowded"), texts)
        skewed = passages.filter("is_crowded")
        if not skewed.isEmpty():
            query_docs = "explode(array_distinct(array(doc_id, last_id))) AS doc_id"
            skewed_texts = _fetch_passage_texts(skewed, texts).selectExpr(
                query_docs, "digest AS version", "text"
            )
            matches = matches.union(
                replace(self, anchor_words=self.window).spans(materialize(skewed_texts))
            )

        id_ranges = passages.select(
            *_PASSAGE_KEY, col("doc_id").alias("first_id"), "last_id"
        )
        query_docs = null_safe_join(occurrences, id_ranges, _PASSAGE_KEY).selectExpr(
            "*", "IF(doc_id = first_id, doc_id, last_id) AS reader"
        )
        # A passage is shorter than two windows, so all its matches overlap and can be merged into one span.
        merged = (
            matches.groupBy(*DOCUMENT_KEY)
            .agg(F.min("start"), F.max("end"))
            .toDF("reader", "digest", "low", "high")
        )
        duplicates = null_safe_join(query_docs, merged, ["reader", "digest"])
        return duplicates.selectExpr(
            *DOCUMENT_KEY, "start + low AS start", "start + high AS end"
        )

    def _shared_passages(self, texts: DataFrame) -> DataFrame:
        """Return passages whose anchor occurs under multiple ids, flagging skewed anchors with ``is_crowded``."""

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in arrays.iter_text_slices(batch["text"]):
                    yield _split_into_passages(batch[row_slice], window, anchor_words)

        window = self.window
        anchor_words = self.anchor_words
        schema = (
            "doc_id long, version long, start int, length int, anchor long, digest long"
        )
        passages = materialize(texts.mapInArrow(split_batches, schema))
        exceeds_shard_size = count("*") * 2 * window > self.shard_words
        anchors = passages.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
            (exceeds_shard_size & (anchor_words < window)).alias("is_crowded"),
        )
        return null_safe_join(
            passages, anchors.filter("is_shared").drop("is_shared"), ["anchor"]
        )

    def _search_shards(self, passages: DataFrame, texts: DataFrame) -> DataFrame:
        def search_shard(shard: pa.Table) -> pa.Table:
            return _search_shard(shard, window)

        window = self.window
        n_shards = math.ceil(
            (passages.agg(F.sum("length")).first()[0] or 1) / self.shard_words
        )
        sharded = (
            _fetch_passage_texts(passages, texts)
            .withColumn("shard", pmod(F.hash("anchor"), n_shards))
            .drop("anchor")
        )
        # Shards are evenly sized and slow to search. Hash partitioning would give some tasks several and others none.
        n_tasks = min(
            n_shards, _TASKS_PER_PARTITION * shuffle_partitions(texts.sparkSession)
        )
        by_shard = sharded.repartitionById(n_tasks, "shard").groupBy("shard")
        return materialize(
            by_shard.applyInArrow(
                search_shard, "doc_id long, version long, start int, end int"
            )
        )


def _split_into_passages(
    batch: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    hashes = RollingHashes(words)
    window_starts, text_indices = words.windows(window)
    ngram_hashes = hashes.of(
        np.arange(words.offsets[-1] - anchor_words + 1), anchor_words
    )
    anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[window_starts]

    # Repetitive text can have the same anchor throughout, so cap each passage at ``window`` windows.
    run_offsets = arrays.find_run_offsets(anchors, text_indices)
    bounds = np.append(
        np.flatnonzero(arrays.concat_ranges(0, np.diff(run_offsets)) % window == 0),
        len(window_starts),
    )
    first_windows = bounds[:-1]
    lengths = np.diff(bounds) + window - 1
    return pa.record_batch(
        {
            **{
                key: batch[key].take(text_indices[first_windows])
                for key in DOCUMENT_KEY
            },
            "start": (
                window_starts[first_windows]
                - words.offsets[text_indices[first_windows]]
            ).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors[first_windows],
            "digest": hashes.of(window_starts[first_windows], lengths),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _fetch_passage_texts(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each passage's ``text`` from the first document that contains it. Only those documents are shuffled."""
    request = struct(*_PASSAGE_KEY, "doc_id", "last_id", "start", "length")
    requests = materialize(
        passages.groupBy(*DOCUMENT_KEY).agg(collect_list(request).alias("requests"))
    )
    source_docs = (
        BatchKeyFilter(requests, "doc_id")
        .rows_near(texts, "doc_id")
        .dropDuplicates(DOCUMENT_KEY)
    )
    schema = "anchor long, digest long, doc_id long, last_id long, text binary"
    return (
        source_docs.join(requests, DOCUMENT_KEY)
        .select("text", "requests")
        .mapInArrow(_extract_passage_texts, schema)
    )


def _extract_passage_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.iter_text_slices(batch["text"]):
            words = Words.of(batch["text"][row_slice])
            requests, offsets = arrays.flatten_lists(batch["requests"][row_slice])
            starts = (
                words.offsets[arrays.offsets_to_parent_indices(offsets)]
                + requests.field("start").to_numpy()
            )
            texts = pa.array(
                words.joined(starts, requests.field("length").to_numpy()), pa.binary()
            )
            passages = pa.RecordBatch.from_struct_array(requests).drop_columns(
                ["start", "length"]
            )
            yield passages.append_column("text", texts)


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard's passages, query the index with them and return maximal matches of at least ``window`` words."""
    words = Words.of(shard["text"].combine_chunks())
    symbols = (
        arrays.to_binary_array(words.data, words.starts)
        .dictionary_encode()
        .indices.to_numpy()
    )
    first_ids = shard["doc_id"].to_numpy()
    last_ids = shard["last_id"].to_numpy()
    index = FmIndex(symbols, words.offsets, first_ids)

    duplicated = np.flatnonzero(first_ids < last_ids)
    query_rows = np.append(np.arange(shard.num_rows), duplicated)
    doc_ids = np.append(first_ids, last_ids[duplicated])
    offsets = arrays.lengths_to_offsets(words.counts[query_rows])
    query_symbols = symbols[
        arrays.concat_ranges(words.offsets[query_rows], words.counts[query_rows])
    ]
    lengths = index.matching_statistics(query_symbols, offsets, doc_ids)

    hits = np.flatnonzero((lengths >= window) & (np.diff(lengths, prepend=0) >= 0))
    query_indices = np.searchsorted(offsets, hits, side="right") - 1
    starts = (hits - offsets[query_indices]).astype(np.int32)
    digests = shard["digest"].take(query_rows[query_indices])
    return pa.table(
        {
            "doc_id": doc_ids[query_indices],
            "version": digests,
            "start": starts,
            "end": starts + lengths[hits],
        }
    )
