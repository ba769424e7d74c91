"""End-to-end tests for every CLI command. Documents are synthetic."""

import numpy as np
import pytest

from assaymart.llm.cli import main
from assaymart.llm.recipe import RANK_FILE, TOKENIZER_FILE
from assaymart.llm.token_files import read_token_files
from assaymart.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpora import corpus, make_random_text
from tests.support.tables import rows_of, table

COPIED = make_random_text(1, 30)
OTHER = make_random_text(2, 30)
SHORT = "too short"
TEXTS = [COPIED, COPIED, OTHER, SHORT]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    corpus(spark, zip(range(4), TEXTS, "aabc"), "source string").coalesce(
        1
    ).write.parquet(path)
    return path


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_path: str, *options: str):
        main([command, input_path, f"{tmp_path}/result", *options])
        return spark.read.parquet(f"{tmp_path}/result")

    return run_command


@pytest.mark.parametrize(
    ("command", "options", "expected"),
    [
        (
            "line-dedup",
            "--min-documents 2",
            [(0, COPIED), (1, ""), (2, OTHER), (3, SHORT)],
        ),
        (
            "substring-dedup",
            "--window 30",
            [(0, COPIED), (1, ""), (2, OTHER), (3, SHORT)],
        ),
        ("near-dedup", "--max-distance 2", [(0, COPIED), (2, OTHER), (3, SHORT)]),
        (
            "mix",
            "--weight b 1 --weight c 1 --max-epochs 2",
            [(2, OTHER), (2, OTHER), (3, SHORT), (3, SHORT)],
        ),
    ],
)
def test_dedup_and_mix_commands_write_expected_documents(
    run, docs, command, options, expected
):
    assert rows_of(run(command, docs, *options.split()), "doc_id", "text") == expected


def test_filter_writes_rejected_documents_to_separate_partition(
    spark, run, docs, tmp_path
):
    table(spark, "doc_id long, quality int", [(0, 1), (3, 0)]).write.parquet(
        f"{tmp_path}/labels"
    )
    run("filter", docs, "--labels", f"{tmp_path}/labels", "--stratum", "source")
    assert rows_of(spark.read.parquet(f"{tmp_path}/result/kept=true"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/result/kept=false"), "doc_id", "n_words"
    ) == [(3, 2)]


def test_duplicates_are_assigned_to_same_shard(run, docs):
    assert rows_of(run("shard", docs, "--shards", "2"), "doc_id", "shard") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]


def test_both_encoders_write_same_token_ids(spark, run, docs, expected_ids, tmp_path):
    expected = list(enumerate(map(expected_ids, TEXTS)))
    assert (
        rows_of(
            run("encode", docs, "--ranks", resolve_vocabulary_path(RANK_FILE)),
            "doc_id",
            "token_ids",
        )
        == expected
    )
    main(
        [
            "token-files",
            docs,
            f"{tmp_path}/tokens",
            "--tokenizer",
            resolve_vocabulary_path(TOKENIZER_FILE),
            "--end-id",
            "7",
        ]
    )
    tokens_df = read_token_files(spark, f"{tmp_path}/tokens")
    assert rows_of(tokens_df, "doc_id", "token_ids") == [
        (doc_id, [*ids, 7]) for doc_id, ids in expected
    ]


def test_counts_tokens_per_document_in_flat_file(run, tmp_path):
    np.array([1, 2, 7, 3, 7], "<u4").tofile(tmp_path / "flat.bin")
    counts = run(
        "count-tokens", f"{tmp_path}/flat.bin", "--end-id", "7", "--dtype", "<u4"
    )
    assert rows_of(counts, "document", "n_tokens") == [(0, 2), (1, 1)]


def test_neighbours_accepts_external_query_vectors(spark, run, tmp_path):
    for name, rows in {
        "vectors": [(1, [1.0, 0.0]), (2, [0.0, 1.0])],
        "queries": [(9, [1.0, 3.0])],
    }.items():
        table(spark, "vec_id long, embedding array<float>", rows).write.parquet(
            f"{tmp_path}/{name}"
        )
    neighbours = run(
        "neighbours",
        f"{tmp_path}/vectors",
        "--queries",
        f"{tmp_path}/queries",
        "--count",
        "1",
    )
    assert rows_of(neighbours, "query_id", "vec_id") == [(9, 2)]
