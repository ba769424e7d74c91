"""Cost tests for scoring measurement correction risk."""

from assaymart.models.corrections import predict_correction_risk
from tests.support.labs import HGB, day
from tests.support.tables import measured


def test_measurements_are_shuffled_once(shuffling, lab):
    for measurement_id in range(2_000):
        lab.measurement(measurement_id, 1, HGB, 100)
    with measured(shuffling) as metrics:
        assert (
            len(predict_correction_risk(lab.source(shuffling), day(1)).collect())
            == 2_000
        )
    assert metrics.shuffled < 2_500
