"""Operator settings shared by the predefined queries and the corpus pipeline."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, sha2, size

from assaymart.llm import bpe
from assaymart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from assaymart.llm.mixing import MixPlan, Source, mix_sources
from assaymart.llm.quality_rules import calibrate_cutoffs, apply_quality_rules
from assaymart.llm.tokenizing import resolve_vocabulary_path

# The same vocabulary in two formats, its reserved end-of-text token ID, and the ID that terminates a stored document.
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256
STORED_END_ID = 2

NUM_SHARDS = 40
NUM_NEIGHBOURS = 5
QUERY_SPACING = 50

# Source weights (assigned round-robin), mix size relative to the corpus, and maximum epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Calibrate the quality rules per language and annotate each document with the results."""
    return apply_quality_rules(
        docs, calibrate_cutoffs(docs, labels, stratum="lang"), stratum="lang"
    )


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines of at least 20 characters that appear in at least three documents.

    Each such line is kept only in the newest document (the one with the largest ID).
    """
    return apply_bitmaps(
        docs,
        build_keep_bitmaps(docs, min_length=20, min_documents=3, keep_largest_id=True),
    )


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Build a mix plan that assigns ``SOURCE_WEIGHTS`` to the sources round-robin."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(docs, assign_weights, MIX_SHARE, MAX_EPOCHS)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``token_ids``, with digests of the token IDs and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    return docs.select(
        "doc_id", bpe.round_trip(col("text"), vocabulary).alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        col("coded.ids").alias("token_ids"),
    )
