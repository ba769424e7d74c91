"""Mix the sources of a corpus according to target weights.

The words of each source are concatenated in ``doc_id`` order and split into fixed-length blocks. Each output shard
samples how many of its slots go to each source. A source's n-th slot is mapped to a block by a pseudorandom
permutation, which is computed on the fly, and blocks are joined to slots by index. Planning needs only the document
sizes; text is shuffled once, in the final step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from assaymart.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_sort_key,
    null_to_empty,
    pack_documents,
    unpack_documents,
    deduplicate_by_key,
)
from assaymart.llm.slots import SlotPlan
from assaymart.llm.words import filter_word_spans
from assaymart.operators.joins import null_safe_join
from assaymart.operators.series import WindowFrame, Series, total
from assaymart.sources.scratch import materialize

MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document word spans to output shards and slots.

    ``layout`` lists each ``row`` of the corpus with its ``size`` in words and its source's ``source_size`` and
    ``target``. ``spans`` lists the half-open word range from ``start`` to ``end`` that a row contributes to the block
    in a ``slot`` of a ``shard``, during one ``epoch`` of its source.
    """

    corpus: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each corpus row as ``taken``, including repeats."""
        sampled_counts = self.spans.groupBy("row").agg(
            expr("sum(end - start) AS taken")
        )
        joined = self.layout.join(sampled_counts, "row", "left").fillna(0, ["taken"])
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled document and epoch, with the sampled words as ``text``.

        A fully sampled document is returned unchanged. Rows with the same id, text and source are counted separately,
        but all get their other columns from one of the duplicates.
        """
        doc_spans = self.spans.groupBy(*DOCUMENT_KEY, "row", "epoch").agg(
            expr("collect_list((start, end)) AS spans")
        )
        joined = self._attach_rows(doc_spans)
        return unpack_documents(
            joined,
            text=filter_word_spans(col("doc.text"), col("spans"), keep=True)["text"],
        )

    def blocks(self) -> DataFrame:
        """Return one block per ``shard`` and ``slot``, with its ``source``, ``doc_ids`` and ``words``."""
        span = struct("shard", "slot", "source", "offset", "start", "end")
        doc_spans = self.spans.groupBy(*DOCUMENT_KEY, "row").agg(
            collect_list(span).alias("spans")
        )
        words = regexp_extract_all("doc.text", lit(WORD_PATTERN), 0)
        # Bind the words to a lambda variable via a one-element array, so each text is split once, not once per span.
        slice_lambda = "words -> transform(spans, span -> (span, slice(words, span.start + 1, span.end - span.start) AS words))"
        block_segments = (
            self._attach_rows(doc_spans)
            .withColumn("all_words", words)
            .selectExpr(
                "doc_id",
                f"inline(flatten(transform(array(all_words), {slice_lambda})))",
            )
            .groupBy("span.shard", "span.slot", "span.source")
            .agg(
                sort_array(
                    collect_list(struct("span.offset", "doc_id", "words"))
                ).alias("pieces")
            )
        )
        return block_segments.selectExpr(
            "* EXCEPT (pieces)",
            "pieces.doc_id AS doc_ids",
            "flatten(pieces.words) AS words",
        )

    def _attach_rows(self, doc_spans: DataFrame) -> DataFrame:
        """Join on the document key to add the matching corpus row as ``doc``."""
        return null_safe_join(
            doc_spans,
            deduplicate_by_key(self.corpus, DOCUMENT_KEY, self.layout),
            DOCUMENT_KEY,
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, using each ``source`` at most ``max_epochs`` times.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the list of sources sorted by
    code point, nulls last. Sources without a weight are excluded. Every other source contributes its target, rounded
    to a whole word; to meet it, the source's final block and the last block sampled from it may be partial. No word is
    sampled again until all words of its source have been sampled.

    Null is a valid source. Null and blank texts have size 0 and are never sampled. Rows with a null id sort last
    within their source, and duplicate rows are counted separately. The mix is deterministic for the same rows and
    seed, regardless of partitioning. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    corpus = pack_documents(docs).withColumn(
        "version", xxhash64("version", "doc.source")
    )
    word_count = regexp_count(null_to_empty("doc.text"), lit(WORD_PATTERN)).cast("long")
    doc_sizes = corpus.select(
        *DOCUMENT_KEY,
        col("doc.source").cast("string").alias("source"),
        word_count.alias("size"),
    )
    doc_sizes = materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))

    sizes = _collect_source_sizes(doc_sizes)
    targets = compute_source_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, share, max_epochs
    )
    sources = pa.table(
        {
            "source": pa.array(sizes, pa.string()),
            "source_number": pa.array(range(len(sizes)), pa.int64()),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(targets.values(), pa.float64()),
        }
    )
    doc_offsets = Series.of(
        doc_sizes.withColumn("order", document_sort_key()), ["source"], ["order", "row"]
    )
    doc_offsets = (
        doc_offsets.running(offset=total(col("size"), WindowFrame.BEFORE))
        .rows.drop("order")
        .fillna(0, ["offset"])
    )
    layout = materialize(
        null_safe_join(
            doc_offsets,
            broadcast(docs.sparkSession.createDataFrame(sources)),
            ["source"],
        )
    )

    quotas = np.rint(sources["target"].to_numpy()).astype(np.int64)
    slot_plan = SlotPlan(
        sources["source_size"].to_numpy(), quotas, block_words, shard_blocks, seed
    )
    return MixPlan(
        corpus,
        layout,
        _join_blocks(layout, slot_plan.table(docs.sparkSession), block_words),
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``share`` of the total size across sources by weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the others.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a weight is negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    rows = doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before giving them weights"
        )
    return dict(sorted(rows, key=lambda row: (row.source is None, row.source)))


def _join_blocks(layout: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    block_expr = f"explode(sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})) AS block"
    doc_blocks = layout.filter("size > 0").selectExpr(
        "* EXCEPT (source_size, target)", block_expr
    )
    # Force a sort-merge join. Spark estimates the size of slots from the few section rows it is generated from, and
    # would otherwise broadcast it.
    return (
        doc_blocks.join(slots.hint("merge"), ["source_number", "block"])
        .withColumn("start", expr(f"int(greatest(block * {block_words} - offset, 0))"))
        .withColumn(
            "end", expr(f"int(least(block * {block_words} + length - offset, size))")
        )
        .filter("start < end")
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            *DOCUMENT_KEY,
            "row",
            "offset",
            "start",
            "end",
        )
    )
