"""Corpus preprocessing: quality filtering, line deduplication, near-duplicate removal, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output documents and the source table directory. All stages
except the last preserve their input columns. See each stage's underlying operator for how it handles nulls,
duplicate rows, empty tables and extra columns.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///prepared
"""

import argparse
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from assaymart.llm import recipe
from assaymart.llm.documents import read_table
from assaymart.llm.simhash import drop_near_duplicates
from assaymart.session import build_session
from assaymart.sources.files import Folder, persist_table
from assaymart.sources.scratch import scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Null and empty texts are dropped; null language is its own stratum."""
    evaluated_df = recipe.evaluate_quality(
        _alias_unused_columns(docs, "doc_id", "text", "lang"),
        read_table(spark, sf_dir, "labels"),
    )
    return _restore_document_columns(evaluated_df.filter("kept"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in newer documents. All rows are kept, even if their text becomes empty."""
    deduplicated_df = recipe.deduplicate_lines(
        _alias_unused_columns(docs, "doc_id", "text")
    )
    return _recompute_n_chars(_restore_document_columns(deduplicated_df, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a row with the sampled words each time the source mix samples a document. Drop texts with no words."""
    return _recompute_n_chars(recipe.plan_source_mix(docs).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return recipe.encode_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to a new subdirectory of ``output_dir``, which the next stage reads. Without
    ``output_dir``, outputs are kept in the shared checkpoint directory for the lifetime of the application.

    To ``resume`` an interrupted run, pass the same ``output_dir`` and documents. Completed stages are read instead of
    recomputed. An incomplete stage reruns in a numbered sibling directory, leaving its partial output untouched.
    """
    folder = Folder(spark, output_dir or scratch_path(spark, "corpus"))
    if not resume and any(folder.has(name) for name, _ in STAGES):
        raise FileExistsError(
            f"{folder.path} holds results already; resume that run, or choose another folder"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = _resolve_stage_path(folder, name)
        if folder.has(stage_dir):
            docs = spark.read.parquet(f"{folder.path}/{stage_dir}")
        else:
            with scratch_scope(spark):
                docs = persist_table(
                    stage(spark, docs, sf_dir), f"{folder.path}/{stage_dir}"
                )
    return docs


def _resolve_stage_path(folder: Folder, stage_name: str) -> str:
    """Return the subdirectory with the stage's committed output, or the first unused attempt directory."""
    attempt_dirs = chain(
        [stage_name], (f"{stage_name}-{attempt}" for attempt in count(2))
    )
    return next(
        name
        for name in attempt_dirs
        if folder.has(f"{name}/_SUCCESS") or not folder.has(name)
    )


def _alias_unused_columns(docs: DataFrame, *used_columns: str) -> DataFrame:
    """Alias all columns except ``used_columns`` by position, so an operator's output cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in used_columns else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_document_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original column names of ``docs`` and drop any columns added by the operator."""
    return result_df.select(result_df.columns[: len(docs.columns)]).toDF(*docs.columns)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for training a language model."
    )
    parser.add_argument(
        "source", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run has finished",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output, arguments.resume)
