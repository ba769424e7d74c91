import pyarrow.parquet as pq
import pytest

from assaymart.llm.recipe import RANK_FILE
from assaymart.llm.tokenizing import resolve_vocabulary_path
from tests.llm.brute_force import read_ranks, make_tiktoken_encoder


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    documents = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture(scope="session")
def expected_ids():
    return make_tiktoken_encoder(read_ranks(resolve_vocabulary_path(RANK_FILE)))
