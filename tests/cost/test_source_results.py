"""Shuffle cost of reading panel entries for reports directly from the source."""

from assaymart.mart.results import SourceResults
from assaymart.sources.lab import LabSource
from tests.support.labs import PLT, WBC, day
from tests.support.tables import measured, rows_of


def test_entries_are_joined_to_order_lines_in_one_shuffle(shuffling, lab, tmp_path):
    entries = [
        (line_id, parameter)
        for line_id in range(300)
        for parameter in range(WBC, PLT + 1)
    ]
    for line_id in range(300):
        lab.order(line_id, day(1))
        lab.line(line_id, line_id, day(1))
    for measurement_id, (line_id, parameter) in enumerate(entries):
        lab.measurement(measurement_id, line_id, parameter, parameter)
    source = LabSource.from_folder(shuffling, lab.write(tmp_path))
    with measured(shuffling) as cost:
        assert rows_of(SourceResults(source).entries("case_id", "value")) == entries
    assert cost.shuffled < 1.5 * len(entries)
