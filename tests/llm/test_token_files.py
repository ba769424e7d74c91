import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from assaymart.llm import pfor, queries
from assaymart.llm.recipe import TOKENIZER_FILE
from assaymart.llm.storage import open_file
from assaymart.llm.token_files import TokenFile, read_token_files, write_token_files
from assaymart.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_mixed_character_texts,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import rows_of


def numbers_in(texts: pa.Array) -> list[pa.ListArray]:
    """Parse each text as whitespace-separated token IDs, for use as a stub encoder."""
    return [
        pa.array(
            [list(map(int, text.split())) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )
    ]


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    block = np.arange(128, dtype=np.uint32) % 8 + 1_000
    block[[5, 77]] = 50_000
    data, offsets = pfor.pack(block[None], percentile=90)
    assert data[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE).tolist() == [
        (1_000, 3, 2, 2)
    ]
    assert offsets.tolist() == [0, 7 + 3 * 16 + 2 * 3]
    assert data[-6:].tobytes() == b"".join(
        bytes([index]) + (49_000 >> 3).to_bytes(2, "little") for index in (5, 77)
    )


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_pfor_round_trips_all_bit_widths(percentile):
    rng = np.random.default_rng(percentile)
    blocks = np.array(
        [rng.integers(2**bit_width, size=128) for bit_width in [*range(33)] * 3],
        np.uint32,
    )
    blocks[33:66, :3] = [0, 2**32 - 1, 2**20]
    blocks[66:] = ~blocks[66:]
    assert np.array_equal(pfor.unpack(*pfor.pack(blocks, percentile)), blocks)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_full_texts(name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    encoder = TextEncoder.load(resolve_vocabulary_path(name), end_id=2)
    for texts in (
        EDGE_CASE_TEXTS,
        make_mixed_character_texts(1_000),
        make_mixed_character_texts(5_000),
        EDGE_CASE_TEXTS,
        [None],
        [],
    ):
        actual = [
            ids
            for batch in encoder(pa.array(texts, pa.string()))
            for ids in batch.to_pylist()
        ]
        for text, ids in zip(texts, actual, strict=True):
            assert ids == [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                2,
            ], text


def test_multiple_files_round_trip_in_order_and_support_random_access(
    large_spark, tmp_path
):
    rng = np.random.default_rng(0)
    doc_tokens = [
        rng.integers(2**31, size=rng.choice([0, 1, 128, 300])).tolist()
        for _ in range(200)
    ]
    docs_df = corpus(
        large_spark,
        [(doc_id, " ".join(map(str, ids))) for doc_id, ids in enumerate(doc_tokens)][
            ::-1
        ],
    )
    manifest = (
        write_token_files(docs_df, numbers_in, tmp_path.as_uri(), file_tokens=1_000)
        .orderBy("number")
        .collect()
    )
    # Simulate a partial file left by a task attempt whose executor was lost.
    (tmp_path / "tokens-00000000-000000-lost.pfor").write_bytes(b"cut short")

    offsets = np.cumsum([0, *map(len, doc_tokens)]).tolist()
    assert rows_of(read_token_files(large_spark, tmp_path.as_uri())) == list(
        zip(range(200), offsets, doc_tokens)
    )
    assert len(manifest) > 8 and [entry.number for entry in manifest] == list(
        range(len(manifest))
    )
    entry = max(manifest, key=lambda entry: entry.n_tokens)
    with open_file(f"{tmp_path}/{entry.name}") as file:
        assert (
            TokenFile(file).read_tokens(127, 700).tolist()
            == sum(doc_tokens, [])[entry.start + 127 : entry.start + 700]
        )
    with open_file(
        f"{tmp_path}/tokens-00000000-000000-lost.pfor"
    ) as file, pytest.raises(ValueError):
        TokenFile(file)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, numbers_in, tmp_path.as_uri())


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path, expected_ids):
    encoder = TextEncoder.load(resolve_vocabulary_path(TOKENIZER_FILE), end_id=2)
    write_token_files(
        with_conflicting_columns(corpus(spark, make_edge_case_rows())),
        encoder,
        str(tmp_path),
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = Counter(
        (doc_id, *expected_ids(text), 2) for doc_id, text in make_edge_case_rows()
    )
    assert Counter((row.doc_id, *row.token_ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == sorted(
        i for i, _ in make_edge_case_rows() if i is not None
    ) + [None] * 3
    assert [row.start for row in stored] == np.cumsum(
        [0, *(len(row.token_ids) for row in stored[:-1])]
    ).tolist()


@pytest.mark.parametrize(("rows", "stored"), [([], []), ([(1, None)], [(1, 0, [])])])
def test_handles_empty_corpus_and_document_without_tokens(
    spark, tmp_path, rows, stored
):
    write_token_files(corpus(spark, rows), numbers_in, str(tmp_path))
    assert rows_of(read_token_files(spark, str(tmp_path))) == stored


def test_query_round_trips_token_ids(spark, sample_dir, sample_texts, expected_ids):
    expected, offset = [], 0
    for doc_id, text in sample_texts.items():
        ids = np.array([*expected_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert rows_of(queries.token_files(spark, sample_dir)) == expected
