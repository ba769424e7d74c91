"""Shuffle cost of validating stored histories against stored cases."""

from assaymart.quality.mart_checks import find_stale_histories
from tests.cost.test_history import CASE_COUNT, PANEL_BYTES, correct_one_case
from tests.support.tables import collect_as_dict, measured


def test_stale_history_check_does_not_shuffle_histories(spark, mart):
    correct_one_case(mart, 1)
    with measured(spark) as cost:
        stale = collect_as_dict(find_stale_histories(mart), "case_id", "deltas_differ")
    assert stale == {2: True, 3: False, 4: False, 5: False, 6: False}
    assert cost.shuffled_bytes < 4 * CASE_COUNT * PANEL_BYTES
