import random
from collections import Counter

import pytest

from assaymart.llm import queries
from assaymart.llm.substring_dedup import remove_spans, find_repeated_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_meets_definition, collect_as_dict


def deduplicate_substrings(docs_df, **options):
    return remove_spans(docs_df, find_repeated_spans(docs_df, **options))


def outcome(result_df) -> Counter:
    rows = result_df.select("doc_id", "text", "n_words", "n_removed").collect()
    return Counter(
        (doc_id, tuple(brute_force.words(text)), *counts)
        for doc_id, text, *counts in rows
    )


def test_detects_repeats_in_original_text_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c x a b c"),
        (2, "  a\tb\n\nc d\ne"),
        (3, "f\n c d e  g "),
        (4, "a b C d"),
        (5, None),
        (6, " "),
    ]
    texts = collect_as_dict(
        deduplicate_substrings(corpus(spark, rows), window=3), "doc_id", "text"
    )
    assert texts == {
        1: "a b c x a b c",
        2: "d\ne",
        3: "f\n g ",
        4: "a b C d",
        5: None,
        6: " ",
    }


def test_default_minimum_match_length_is_fifty_words(spark):
    original = make_random_text(1, 200).split()
    rows = [
        (1, " ".join(original)),
        *((n, f"before {' '.join(original[n : 2 * n])} after") for n in (49, 50, 51)),
    ]
    assert collect_as_dict(
        deduplicate_substrings(corpus(spark, rows)), "doc_id", "n_removed"
    ) == {1: 0, 49: 0, 50: 50, 51: 51}


@pytest.mark.parametrize(
    ("window", "vocabulary", "shard_words"),
    [(8, 3, 400), (12, 2_000, 1_500), (1, 500, 300)],
)
def test_finds_all_matches_with_many_shards_and_skewed_anchors(
    spark, window, vocabulary, shard_words
):
    rng = random.Random(window)
    shared_words = make_random_text(0, 40, vocabulary).split()
    texts = [
        " ".join(
            [
                make_random_text(i, 15, vocabulary),
                *shared_words[rng.randrange(30) :],
                make_random_text(i, 9, 9),
            ]
        )
        for i in range(200)
    ]
    texts += [texts[7]] * 100
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = deduplicate_substrings(
        corpus(spark, rows), window=window, shard_words=shard_words
    )
    assert outcome(result_df) == brute_force.substring_dedup(rows, window)


def test_merges_overlapping_windows_into_spans_for_duplicate_documents(spark):
    docs_df = corpus(spark, [(i, make_random_text(1, 300)) for i in range(40)])
    spans_by_doc = collect_as_dict(
        find_repeated_spans(docs_df, shard_words=3_000), "doc_id", "spans"
    )
    assert set(spans_by_doc) == set(range(1, 40))
    for spans in spans_by_doc.values():
        assert {
            position for start, end in spans for position in range(start, end)
        } == set(range(300)) and len(spans) < 40


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), (200, "ha " * 70), (201, "ha " * 49)]
    result_df = deduplicate_substrings(with_conflicting_columns(corpus(spark, rows)))
    assert outcome(result_df) == brute_force.substring_dedup(rows, 50)
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_corpus(spark):
    assert not outcome(deduplicate_substrings(corpus(spark, [])))


def test_query_matches_sql_definition(spark, data_dir):
    assert_meets_definition(queries.substring_dedup, spark, str(data_dir / "sf0.001"))
