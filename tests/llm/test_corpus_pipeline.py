from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from assaymart.llm.documents import read_table
from assaymart.sources.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import rows_of

METADATA_SCHEMA = "lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(
    spark, sample_dir, sample_texts, expected_ids, tmp_path
):
    encoded = run(spark, sample_dir, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in STAGES[:-1]
    ]
    for docs in stage_outputs:
        assert docs.schema == read_table(spark, sample_dir, "documents").schema
        assert docs.filter("n_chars <> length(text)").isEmpty()
    filtered, line_deduped, near_deduped, mixed = (
        rows_of(docs, "doc_id", "text") for docs in stage_outputs
    )

    assert set(filtered) < set(sample_texts.items()) and len(filtered) > 0.8 * len(
        sample_texts
    )
    assert all(len(brute_force.words(text)) >= 20 for _, text in filtered)
    assert (
        line_deduped
        == sorted(row[:2] for row in brute_force.line_dedup(filtered))
        != filtered
    )

    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in line_deduped}
    groups = brute_force.hamming_groups(list(fingerprints.values()), 4)
    canonical_ids = {
        min(doc_id for doc_id in fingerprints if fingerprints[doc_id] in group)
        for group in groups
    }
    assert (
        near_deduped
        == [row for row in line_deduped if row[0] in canonical_ids]
        != line_deduped
    )

    words_in, words_out = (
        sum(len(brute_force.words(text)) for _, text in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_out == pytest.approx(1.5 * words_in, abs=10)
    assert {doc_id for doc_id, _ in mixed} <= canonical_ids and max(
        Counter(doc_id for doc_id, _ in mixed).values()
    ) == 2

    expected = sorted(
        (doc_id, expected_ids(text), sha256(text.encode()).hexdigest())
        for doc_id, text in mixed
    )
    assert rows_of(encoded, "doc_id", "token_ids", "decoded_sha256") == expected


def test_failed_run_resumes_from_incomplete_stage(
    spark, sample_dir, sample_texts, tmp_path, monkeypatch
):
    def run_stages(first_sql: str, second_sql: str, resume: bool):
        stages = [
            (
                "first",
                lambda _spark, docs, _folder: docs.selectExpr(f"{first_sql} AS doc_id"),
            ),
            (
                "second",
                lambda _spark, docs, _folder: docs.selectExpr(
                    f"{second_sql} AS doc_id"
                ),
            ),
        ]
        monkeypatch.setattr("corpus_pipeline.STAGES", stages)
        return run(spark, sample_dir, str(tmp_path), resume)

    with pytest.raises(Exception, match="made-up failure"):
        run_stages("doc_id + 1", "bigint(raise_error('made-up failure'))", resume=False)
    with pytest.raises(FileExistsError):
        run_stages("doc_id + 1", "2 * doc_id", resume=False)
    expected = [(2 * (doc_id + 1),) for doc_id in sample_texts]
    assert rows_of(run_stages("0", "2 * doc_id", resume=True)) == expected
    assert rows_of(run_stages("0", "0", resume=True)) == expected
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "first",
        "second",
        "second-2",
    ]


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, sample_dir):
    docs = with_conflicting_columns(
        corpus(
            spark,
            [(*row, None, None, None) for row in make_edge_case_rows()],
            METADATA_SCHEMA,
        )
    )
    docs = docs.withColumns(dict.fromkeys(["kept", "n_lines", "n_dropped"], lit("own")))
    for _, stage in STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_dtypes
        assert_conflicting_columns_preserved(docs)
    assert (
        STAGES[-1][1](spark, docs, sample_dir).filter("n_tokens > 0").count()
        == docs.count()
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["empty", "all null"])
@pytest.mark.parametrize(("number", "rows_of_nulls"), list(enumerate([0, 2, 1, 0, 2])))
def test_each_stage_handles_empty_and_all_null_input(
    spark, sample_dir, rows, number, rows_of_nulls
):
    result = STAGES[number][1](spark, corpus(spark, rows, METADATA_SCHEMA), sample_dir)
    assert len(result.collect()) == (rows_of_nulls if rows else 0)
