import numpy as np
import pytest
from pyspark.errors import PySparkException

from assaymart.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpora import with_conflicting_columns
from tests.support.tables import rows_of, table

EOS_TOKEN_ID = 7


def write_token_files(folder, ids_per_file, dtype="<u2") -> str:
    folder.mkdir(exist_ok=True)
    for file_index, token_ids in enumerate(ids_per_file):
        np.array(token_ids, dtype).tofile(folder / f"{file_index:03d}.bin")
    return str(folder)


def test_counts_documents_spanning_blocks_and_files(spark, tmp_path):
    folder = write_token_files(
        tmp_path / "with space",
        [
            [EOS_TOKEN_ID, 1, 2, EOS_TOKEN_ID, EOS_TOKEN_ID, 3],
            [],
            [4, 5, 6, 8],
            [9, EOS_TOKEN_ID, 1],
        ],
    )
    assert rows_of(
        count_tokens(list_token_files(spark, folder), EOS_TOKEN_ID, block_tokens=2)
    ) == [
        (0, 0, 0, True),
        (1, 1, 2, True),
        (2, 4, 0, True),
        (3, 5, 6, True),
        (4, 12, 1, False),
    ]


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 97), (">u4", 1_000_000)])
def test_token_counts_match_document_lengths(
    large_spark, tmp_path, dtype, block_tokens
):
    rng = np.random.default_rng(1)
    lengths = [*rng.integers(0, 60, 300), 20_000, 5]
    # Some token IDs contain a byte equal to the EOS token ID and must not be treated as separators.
    stream = np.concatenate(
        [
            [
                *rng.choice([1, EOS_TOKEN_ID << 8, 256 + EOS_TOKEN_ID, 0], length),
                EOS_TOKEN_ID,
            ]
            for length in lengths
        ]
    )
    folder = write_token_files(tmp_path, np.array_split(stream, 9), dtype)
    counts = rows_of(
        count_tokens(
            list_token_files(large_spark, folder), EOS_TOKEN_ID, dtype, block_tokens
        )
    )
    offsets = np.cumsum([0, *lengths[:-1]]) + np.arange(len(lengths))
    assert counts == [
        (doc_index, offset, length, True)
        for doc_index, (offset, length) in enumerate(zip(offsets, lengths))
    ]


def test_ignores_duplicate_and_null_entries_in_file_listing(spark, tmp_path):
    path = f"{write_token_files(tmp_path, [[1, 2, 3]])}/000.bin"
    files_df = table(
        spark,
        "path string, length long",
        [(path, 6), (path, 6), (None, 4), ("/missing", None)],
    )
    assert rows_of(count_tokens(with_conflicting_columns(files_df), EOS_TOKEN_ID)) == [
        (0, 0, 3, False)
    ]


def test_handles_empty_directory(spark, tmp_path):
    assert (
        rows_of(count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID))
        == []
    )


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    with pytest.raises(PySparkException, match="whole number"):
        count_tokens(
            list_token_files(spark, write_token_files(tmp_path, [[1, 2, 3]])),
            EOS_TOKEN_ID,
            "<u4",
        )
