"""Tests for fingerprint-based comparison of wide rows."""

from assaymart.functions.documents import fingerprint
from assaymart.operators.merge import diff_tables
from tests.support.tables import measured, rows_of, table


def test_diff_tables_does_not_shuffle_documents(spark):
    def make_documents(modified_id: int):
        texts_expr = f"transform(sequence(1, 50), i -> md5(concat(id, '-', i, id = {modified_id} AND i = 50)))"
        return spark.range(1_000).selectExpr("id", f"map('a', {texts_expr}) AS panel")

    with measured(spark) as metrics:
        assert rows_of(
            diff_tables(make_documents(-1), make_documents(7), ["id"], ["panel"])
        ) == [(7, "different")]
    assert metrics.shuffled_bytes < 100 * 2_000


def test_fingerprint_distinguishes_null_positions_and_collection_boundaries(spark):
    panels = [
        None,
        [],
        [("a", None)],
        [("b", None)],
        [("a", [])],
        [("a", [None])],
        [("a", [[]])],
        [("a", [[None]])],
    ]
    panels += [
        [("a", [[1], [2]])],
        [("a", [[1, 2]])],
        [("a", [[2, 1]])],
        [("a", [[1, 2], []])],
    ]
    panels += [[("a", [[1]]), ("b", [[2]])], [("a", [[2]]), ("b", [[1]])]]
    string_pairs = [(None, "x"), ("x", None), ("x", ""), ("", "x"), (None, None)]
    schema = "a string, b string, panel map<string, array<array<int>>>"
    df = table(
        spark, schema, [(*pair, panel) for pair in string_pairs for panel in panels]
    )
    assert len(set(rows_of(df.select(fingerprint(df.schema))))) == len(
        string_pairs
    ) * len(panels)
