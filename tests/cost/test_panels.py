"""Shuffle cost of building panels from stored measurements."""

from assaymart.mart.cases import build_panels
from tests.support.tables import collect_as_dict, measured


def test_measurements_are_shuffled_once_after_deduplicating_control_line_repeats(
    shuffling,
):
    blanks = (
        f"'' AS {name}"
        for name in (
            "unit",
            "method_name",
            "analyser_name",
            "ref_min",
            "ref_max",
            "flag",
        )
    )
    line_id_sql = "least(id div 5, 1000) AS orderline_id"
    name_sql = "string(id % 5) AS parametr_name"
    df = shuffling.range(10_000).selectExpr(
        "id AS measurecontext_id", line_id_sql, name_sql, "id AS value", *blanks
    )
    with measured(shuffling) as cost:
        panels = collect_as_dict(
            build_panels(df), "orderline_id", "map_values(indices_json).value"
        )
    expected = {
        line_id: list(range(5 * line_id, 5 * line_id + 5)) for line_id in range(1_000)
    }
    assert (
        panels == expected | {1_000: list(range(9_995, 10_000))}
        and cost.shuffled < 5_500
    )
