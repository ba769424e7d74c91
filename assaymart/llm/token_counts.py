"""Per-document token counts for flat token files that have no index.

These files are raw arrays of token ids in which a separator id terminates each document. They are split into blocks,
and each block is scanned for separators independently. A prefix scan then gives each block the number of documents
that ended before it and the end offset of the last one, which handles documents that span blocks or files.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, raise_error, size, when

from assaymart.llm import arrays
from assaymart.llm.storage import open_file
from assaymart.operators.series import (
    WindowFrame,
    RunningAggregate,
    Series,
    highest,
    total,
)
from assaymart.session import shuffle_partitions
from assaymart.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of the files in a directory or matching a glob, without opening them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document with its token count, reading the files as a single stream in path order.

    ``document`` is a zero-based index, ``start`` is the stream offset of its first token, and ``n_tokens`` excludes
    the separator, so two consecutive separators produce a document with 0 tokens. Tokens after the last separator form
    a document with ``is_terminated`` set to false.

    Paths are deduplicated. Empty files and rows with a null path or length are skipped, extra columns are ignored,
    and empty input gives an empty result. A file whose size is not a multiple of the token size raises an error.
    """
    blocks = _plan_blocks(files, np.dtype(dtype).itemsize, block_tokens)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _find_document_ends(block, separator, np.dtype(dtype))

    repartitioned = blocks.repartition(
        shuffle_partitions(files.sparkSession), "block_start"
    )
    doc_ends = materialize(
        repartitioned.mapInArrow(
            scan_blocks, "block_start long, ends array<int>, open_end int"
        )
    )
    doc_ends = doc_ends.filter(size("ends") > 0)
    summaries = doc_ends.selectExpr(
        "block_start",
        "size(ends) AS documents",
        "block_start + array_max(ends) AS last_end",
    )
    prefix_stats = _scan(
        summaries,
        "block_start",
        documents_before=total(col("documents"), WindowFrame.BEFORE),
        end_before=highest(col("last_end"), WindowFrame.BEFORE),
    )
    start_expr = "coalesce(block_start + get(ends, i - 1), end_before, -1) + 1"
    doc_expr = f"""named_struct(
        'document', coalesce(documents_before, 0) + i,
        'start', {start_expr},
        'n_tokens', block_start + end - ({start_expr}),
        'is_terminated', NOT end <=> open_end)"""
    return doc_ends.join(prefix_stats, "block_start").selectExpr(
        f"inline(transform(ends, (end, i) -> {doc_expr}))"
    )


def _plan_blocks(files: DataFrame, id_bytes: int, block_tokens: int) -> DataFrame:
    """Split files into blocks with a ``path``, file offset ``first``, ``size`` and stream offset ``block_start``."""
    size_error = raise_error(
        concat("path", lit(f" does not hold a whole number of {id_bytes}-byte ids"))
    )
    n_tokens = when(
        col("length") % id_bytes == 0, expr(f"length DIV {id_bytes}")
    ).otherwise(size_error)
    file_sizes = (
        files.filter("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max(n_tokens).alias("tokens"))
    )
    file_offsets = _scan(
        materialize(file_sizes),
        "path",
        file_end=total(col("tokens"), WindowFrame.THROUGH),
        stream_end=total(col("tokens"), WindowFrame.ALL),
    )
    return (
        file_offsets.selectExpr(
            "*", f"explode(sequence(0L, tokens - 1, {block_tokens}L)) AS first"
        )
        .selectExpr(
            "*",
            f"least({block_tokens}, tokens - first) AS size",
            "file_end - tokens + first AS block_start",
        )
        .selectExpr(
            "path",
            "first",
            "size",
            "block_start",
            "block_start + size = stream_end AS is_last",
        )
    )


def _find_document_ends(block: dict, separator: int, dtype: np.dtype) -> pa.RecordBatch:
    """Find the document end offsets within a block. An unterminated document ends at the end of the stream."""
    with open_file(block["path"]) as file:
        data = file.read_at(
            block["size"] * dtype.itemsize, block["first"] * dtype.itemsize
        )
    ids = np.frombuffer(data, dtype, block["size"])
    is_unterminated = block["is_last"] and ids[-1] != separator
    ends = np.flatnonzero(np.append(ids == separator, is_unterminated)).astype(np.int32)
    return pa.record_batch(
        {
            "block_start": [block["block_start"]],
            "ends": arrays.to_list_array(ends, np.array([0, len(ends)])),
            "open_end": pa.array([len(ids) if is_unterminated else None], pa.int32()),
        }
    )


def _scan(df: DataFrame, order_by: str, **aggregates: RunningAggregate) -> DataFrame:
    return Series.whole(df, [order_by]).running(**aggregates).rows
