"""Removing lines that many documents share, with built-in functions only.

Lines are reduced to hashes, which are range-partitioned and sorted by document and position, so that the occurrences
that stay stream past first. The verdicts come back as a compressed bitmap for each document. No text is shuffled until
the bitmaps are applied.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    btrim,
    collect_list,
    dense_rank,
    desc,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    translate,
    xxhash64,
)

from assaymart.llm.documents import (
    WHITESPACE,
    DOCUMENT_KEY,
    select_keyed_texts,
    null_to_empty,
    pack_documents,
    unpack_documents,
)
from assaymart.operators.joins import null_safe_join
from assaymart.session import shuffle_partitions
from assaymart.sources.scratch import materialize

_HASH_COLUMNS = ["high", "low"]
_WORD_BITS = 64


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep_largest_id: bool = False,
    keep_repeats: bool = True,
) -> DataFrame:
    """The ``doc_id``, ``version`` and ``keep`` bitmap of each document that loses a line.

    Texts are split at line feeds. A line's key is the line without outer blanks and with A to Z in lower case. A key
    of at least ``min_length`` characters that occurs under at least ``min_documents`` ids stays only under the smallest
    of them, or the largest. There all its lines stay, or without ``keep_repeats`` only the first.

    The bitmap has a bit for each line, set if the line stays, in 64-bit words. Only words with a cleared bit are
    stored: ``bits``, after ``skip`` words of ones. Rows that share an id count as one document. Rows without an id
    neither count nor lose lines.
    """
    occurrences = materialize(_hash_lines(docs, min_length))
    precedence = desc("doc_id") if keep_largest_id else asc("doc_id")

    # A key may fill a third of the corpus, so it is first streamed in lanes. Once a lane has shown enough documents,
    # all its later lines are sure to go, and only the heads of the lanes have to meet.
    lane = pmod(xxhash64("doc_id"), shuffle_partitions(docs.sparkSession))
    lanes = _range_partition_and_sort(
        occurrences.withColumn("lane", lane), [*_HASH_COLUMNS, "lane"], precedence
    )
    rank_in_lane = dense_rank().over(
        Window.partitionBy(*_HASH_COLUMNS, "lane").orderBy(precedence)
    )
    ranked = materialize(
        lanes.withColumn("is_head", rank_in_lane <= min_documents).drop("lane")
    )

    by_document = Window.partitionBy(*_HASH_COLUMNS).orderBy(precedence)
    by_line = Window.partitionBy(*_HASH_COLUMNS).orderBy(precedence, "position")
    heads = _range_partition_and_sort(
        ranked.filter("is_head"), _HASH_COLUMNS, precedence
    ).withColumns(
        {
            "document_rank": dense_rank().over(by_document),
            "is_first": dense_rank().over(by_document if keep_repeats else by_line)
            == 1,
        }
    )
    heads = heads.withColumn(
        "is_shared",
        F.max("document_rank").over(Window.partitionBy(*_HASH_COLUMNS))
        >= min_documents,
    )
    line = [*DOCUMENT_KEY, "position"]
    dropped = (
        heads.filter("is_shared AND NOT is_first")
        .select(line)
        .union(ranked.filter("NOT is_head").select(line))
    )
    return _encode_bitmaps(dropped)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the lines that stay as its ``text``, its former ``n_lines`` and ``n_dropped``.

    A null or empty text has one empty line and comes back as it was. A text that loses all lines becomes empty.
    """
    words = expr(
        "flatten(transform(keep, run -> array_repeat(-1L, run.skip) || array(run.bits))) AS words"
    )
    rows = null_safe_join(
        pack_documents(docs), bitmaps.select(*DOCUMENT_KEY, words), DOCUMENT_KEY, "left"
    )
    rows = rows.withColumn("lines", split(null_to_empty("doc.text"), "\n"))
    stays = f"coalesce(getbit(get(words, int(i DIV {_WORD_BITS})), i % {_WORD_BITS}), 1) = 1"
    return unpack_documents(
        rows,
        text=expr(
            f"IF(words IS NULL, doc.text, array_join(filter(lines, (line, i) -> {stays}), '\\n'))"
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=expr(
            "coalesce(aggregate(words, 0L, (sum, word) -> sum + bit_count(~word)), 0L)"
        ),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """A 128-bit hash for each line whose key is long enough; 64 bits would collide among billions of lines."""
    lines = select_keyed_texts(docs).dropna(subset="doc_id")
    lines = lines.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(WHITESPACE)))
    lines = lines.filter(length(substring("line", 1, min_length)) == min_length)
    keys = lines.withColumn(
        "key", translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    hashes = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return keys.select(*hashes, *DOCUMENT_KEY, "position")


def _range_partition_and_sort(
    lines: DataFrame, keys: list[str], precedence: Column
) -> DataFrame:
    return lines.repartitionByRange(*keys).sortWithinPartitions(
        *keys, precedence, "position"
    )


def _encode_bitmaps(dropped: DataFrame) -> DataFrame:
    words = dropped.groupBy(
        *DOCUMENT_KEY, expr(f"int(position DIV {_WORD_BITS}) AS index")
    ).agg(expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits"))
    listed = words.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("index", "bits"))).alias("words")
    )
    skip = "word.index - coalesce(get(words, i - 1).index + 1, 0)"
    keep = f"transform(words, (word, i) -> named_struct('skip', {skip}, 'bits', word.bits)) AS keep"
    return listed.selectExpr(*DOCUMENT_KEY, keep)
