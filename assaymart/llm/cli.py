"""Run one corpus operator on a Parquet table and write the result to a new directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from assaymart.llm import bpe, recipe, simhash
from assaymart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from assaymart.llm.mixing import mix_sources
from assaymart.llm.neighbours import find_nearest_neighbours
from assaymart.llm.quality_rules import calibrate_cutoffs, apply_quality_rules
from assaymart.llm.sharding import write_shards
from assaymart.llm.substring_dedup import remove_spans, find_repeated_spans
from assaymart.llm.token_counts import count_tokens, list_token_files
from assaymart.llm.token_files import write_token_files
from assaymart.llm.tokenizing import TextEncoder
from assaymart.session import build_session
from assaymart.sources.scratch import scratch_scope

_OPTIONS = {
    "input": {"help": "the Parquet table to read"},
    "output": {"help": "a folder that does not exist yet"},
    "--labels": {
        "required": True,
        "help": "a Parquet table of doc_id and quality, 1 for good and 0 for bad",
    },
    "--stratum": {
        "default": "lang",
        "help": "the column whose values get cutoffs of their own",
    },
    "--risk": {
        "type": float,
        "default": 0.05,
        "help": "the share of a stratum's good documents that may be lost",
    },
    "--min-length": {
        "type": int,
        "default": 20,
        "help": "lines of fewer characters always stay",
    },
    "--min-documents": {
        "type": int,
        "default": 3,
        "help": "lines that fewer documents hold always stay",
    },
    "--window": {
        "type": int,
        "default": 50,
        "help": "the fewest words in a row that count as a repeat",
    },
    "--shingle-words": {
        "type": int,
        "default": simhash.SHINGLE_WORDS,
        "help": "the words that are hashed together",
    },
    "--max-distance": {
        "type": int,
        "default": simhash.MAX_DISTANCE,
        "help": "the bits in which near copies differ",
    },
    "--weight": {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("SOURCE", "WEIGHT"),
    },
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "the words of the mix against those of the corpus",
    },
    "--max-epochs": {
        "type": float,
        "default": 1.0,
        "help": "how often a source may be used",
    },
    "--seed": {"type": int, "default": 0, "help": "the same seed gives the same mix"},
    "--shards": {"type": int, "required": True},
    "--ranks": {"required": True, "help": "a rank file in the format of tiktoken"},
    "--tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "--end-id": {
        "type": int,
        "default": recipe.END_OF_TEXT_ID,
        "help": "the id that ends each document",
    },
    "--dtype": {"default": "<u2", "help": "the NumPy type of the ids"},
    "--queries": {"required": True, "help": "a Parquet table of vec_id and embedding"},
    "--count": {
        "type": int,
        "default": recipe.NUM_NEIGHBOURS,
        "help": "the neighbours to find for each query",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        options.run(spark, options)


def _filter(spark: SparkSession, options: argparse.Namespace) -> None:
    """Partition documents into kept=true and kept=false, with their quality signals and failed rules."""
    docs = spark.read.parquet(options.input)
    cutoffs = calibrate_cutoffs(
        docs, spark.read.parquet(options.labels), options.stratum, options.risk
    )
    apply_quality_rules(docs, cutoffs, options.stratum).write.partitionBy(
        "kept"
    ).parquet(options.output)
    cutoffs.orderBy(desc("n_good")).show(truncate=False)


def _line_dedup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deduplicate lines shared by many documents, keeping them only in the document with the smallest id."""
    docs = spark.read.parquet(options.input)
    apply_bitmaps(
        docs, build_keep_bitmaps(docs, options.min_length, options.min_documents)
    ).write.parquet(options.output)


def _substring_dedup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove long word sequences that also occur in a document with a smaller id."""
    docs = spark.read.parquet(options.input)
    remove_spans(docs, find_repeated_spans(docs, options.window)).write.parquet(
        options.output
    )


def _near_dedup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    docs = spark.read.parquet(options.input)
    simhash.drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    ).write.parquet(options.output)


def _mix(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mix sources by weight, excluding sources without a weight."""
    weights = {source: float(weight) for source, weight in options.weight}
    mix = mix_sources(
        spark.read.parquet(options.input),
        weights,
        options.share,
        options.max_epochs,
        seed=options.seed,
    )
    mix.documents().write.parquet(options.output)


def _shard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split documents into shard directories of roughly equal byte size, keeping duplicates together."""
    write_shards(spark.read.parquet(options.input), options.output, options.shards)


def _encode(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tokenize with byte-level BPE, replacing the text column with token_ids."""
    token_ids = bpe.encode(col("text"), bpe.Vocabulary.load(options.ranks))
    spark.read.parquet(options.input).withColumn("token_ids", token_ids).drop(
        "text"
    ).write.parquet(options.output)


def _token_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the token ids of all texts as compressed binary files. The output path must be absolute."""
    encoder = TextEncoder.load(options.tokenizer, options.end_id)
    write_token_files(spark.read.parquet(options.input), encoder, options.output)


def _count_tokens(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the tokens in each document. The input for this command is a directory of flat token files."""
    count_tokens(
        list_token_files(spark, options.input), options.end_id, options.dtype
    ).write.parquet(options.output)


def _neighbours(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the nearest neighbours of each query among the input embeddings."""
    vectors = spark.read.parquet(options.input)
    queries = spark.read.parquet(options.queries)
    find_nearest_neighbours(vectors, queries, options.count).write.parquet(
        options.output
    )


def _parser() -> argparse.ArgumentParser:
    commands = {
        _filter: ("--labels", "--stratum", "--risk"),
        _line_dedup: ("--min-length", "--min-documents"),
        _substring_dedup: ("--window",),
        _near_dedup: ("--shingle-words", "--max-distance"),
        _mix: ("--weight", "--share", "--max-epochs", "--seed"),
        _shard: ("--shards",),
        _encode: ("--ranks",),
        _token_files: ("--tokenizer", "--end-id"),
        _count_tokens: ("--end-id", "--dtype"),
        _neighbours: ("--queries", "--count"),
    }
    parser = argparse.ArgumentParser(
        prog="python -m assaymart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True)
    for handler, option_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.strip("_").replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name in ("input", "output", *option_names):
            subparser.add_argument(name, **_OPTIONS[name])
    return parser
