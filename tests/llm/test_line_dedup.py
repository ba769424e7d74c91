from collections import Counter

from assaymart.llm import queries
from assaymart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.tables import (
    assert_meets_definition,
    collect_as_dict,
    get_executed_plan,
)

FOOTER = "Twenty characters ok"


def deduplicate_lines(docs, **options):
    return apply_bitmaps(docs, build_keep_bitmaps(docs, **options))


def outcome(df) -> Counter:
    return Counter(
        map(tuple, df.select("doc_id", "text", "n_lines", "n_dropped").collect())
    )


def test_dedup_normalizes_ascii_case_and_padding_and_applies_default_thresholds(spark):
    short = "é" * 19
    infrequent = "only two documents hold this"
    accented = "école de la république"
    rows = [
        (1, f"\t{FOOTER.upper()} \r\n{short}\n{infrequent}\n{infrequent}\n{accented}"),
        (2, f"{FOOTER}\n {short} \n{infrequent}\n{accented}\n{FOOTER} "),
        (3, f"{FOOTER}\n{short}\n{FOOTER}\n{accented.upper()}"),
    ]
    assert collect_as_dict(
        deduplicate_lines(corpus(spark, rows), keep_largest_id=True), "doc_id", "text"
    ) == {
        1: f"{short}\n{infrequent}\n{infrequent}\n{accented}",
        2: f" {short} \n{infrequent}\n{accented}\n{FOOTER} ",
        3: rows[2][1],
    }


def test_keeps_only_first_occurrence_when_keep_repeats_is_false(spark):
    docs = corpus(spark, [(2, "b\nc\nc"), (1, "a\nb\na"), (1, "a\nb\na")])
    result = deduplicate_lines(docs, min_length=1, min_documents=1, keep_repeats=False)
    assert outcome(result) == {(1, "a\nb", 3, 1): 2, (2, "c", 3, 2): 1}


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [f"own {i}" for i in range(1_000)]
    lines[0] = lines[63] = lines[640] = FOOTER
    docs = corpus(spark, [(1, FOOTER), (2, "own"), (3, "\n".join(lines))])
    bitmaps = collect_as_dict(
        build_keep_bitmaps(docs, min_documents=2), "doc_id", "keep"
    )
    assert bitmaps == {3: [(0, 2**63 - 2), (9, -2)]}


def test_high_frequency_line_is_kept_in_one_document(spark):
    rows = [
        (
            i,
            f"{make_random_text(i % 400, 8)}\n{FOOTER if i % 4 else make_random_text(i % 7, 9)}",
        )
        for i in range(1_000)
    ]
    result = deduplicate_lines(corpus(spark, rows).repartition(5))
    assert outcome(result) == brute_force.line_dedup(rows, keeper=min)
    plan = get_executed_plan(result)
    assert "rangepartitioning(high" in plan and "hashpartitioning(high" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result = deduplicate_lines(
        with_conflicting_columns(corpus(spark, make_edge_case_rows())),
        keep_largest_id=True,
    )
    assert outcome(result) == brute_force.line_dedup(make_edge_case_rows())
    assert_conflicting_columns_preserved(result)


def test_handles_empty_corpus(spark):
    assert not outcome(deduplicate_lines(corpus(spark, [])))


def test_query_matches_reference_definition(spark, sample_dir):
    assert_meets_definition(queries.line_dedup, spark, sample_dir)
