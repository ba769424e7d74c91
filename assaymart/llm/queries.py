"""Predefined jobs over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables.

The jobs report per-row counts and digests, so two runs can be compared without storing their text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    lit,
    regexp_extract_all,
    sha2,
)

from assaymart.llm import recipe
from assaymart.llm.documents import WORD_PATTERN, null_to_empty, read_table
from assaymart.llm.neighbours import find_nearest_neighbours
from assaymart.llm.sharding import assign_shards
from assaymart.llm.simhash import find_near_duplicate_groups
from assaymart.llm.substring_dedup import remove_spans, find_repeated_spans
from assaymart.llm.token_files import checksum_token_files, write_token_files
from assaymart.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from assaymart.sources.scratch import scratch_path


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return per-document line counts and a digest of the remaining text."""
    deduplicated = recipe.deduplicate_lines(_documents(spark, source_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality signals, whether it is kept, and the calibrated rules it fails."""
    quality_results = recipe.evaluate_quality(
        _documents(spark, source_dir, "lang"), read_table(spark, source_dir, "labels")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_results.select(
        "doc_id", *signal_columns, "base_failed", "kept", "failed_rules"
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    return recipe.encode_documents(_documents(spark, source_dir), tokenizer_dir).drop(
        "token_ids"
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents and return word counts and a digest of the remaining words."""
    docs = _documents(spark, source_dir)
    deduplicated = remove_spans(docs, find_repeated_spans(docs, window=50))
    remaining_words = array_join(
        regexp_extract_all(null_to_empty("text"), lit(WORD_PATTERN), 0), " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by byte size, so adding one requires a new plan."""
    manifest = assign_shards(_documents(spark, source_dir), recipe.NUM_SHARDS)
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words a weighted source mix uses from each document, with its source's size and target."""
    return recipe.plan_source_mix(_documents(spark, source_dir, "source")).usage()


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, excluding self-matches."""
    vectors = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        vectors,
        vectors.filter(col("vec_id") % recipe.QUERY_SPACING == 0),
        recipe.NUM_NEIGHBOURS,
    )


def token_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's location, length and checksum.

    If ``output_dir`` is omitted, the files go to a scratch directory that exists for the lifetime of the application.
    """
    output_path = output_dir or scratch_path(spark, "tokens")
    encoder = TextEncoder.load(
        resolve_vocabulary_path(recipe.TOKENIZER_FILE, tokenizer_dir),
        recipe.STORED_END_ID,
    )
    write_token_files(_documents(spark, source_dir), encoder, output_path)
    return checksum_token_files(spark, output_path)


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(_documents(spark, source_dir))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def _documents(spark: SparkSession, source_dir: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )
