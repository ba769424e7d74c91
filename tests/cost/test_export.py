"""Tests for the storage size of exported documents."""

from assaymart.mart.history import with_history
from assaymart.mart.results import SourceResults
from assaymart.plans.publishing import export_documents, read_documents
from assaymart.sources.scratch import materialize
from tests.support.labs import day


def test_gzip_export_reduces_size_and_round_trips(spark, lab, tmp_path):
    for i in range(100):
        lab.case(i, day(i / 10), 100 + i)
    results = SourceResults(lab.source(spark))
    cases = with_history(
        materialize(
            results.cases(
                "case_id", "patient_pseudo_id", "collected_at", panel=["value"]
            )
        )
    )
    documents, sizes = {}, {}
    for compression in ("none", "gzip"):
        folder = tmp_path / compression
        export_documents(cases, str(folder), compression)
        documents[compression] = (
            read_documents(spark, str(folder)).orderBy("case_id").collect()
        )
        sizes[compression] = sum(file.stat().st_size for file in folder.glob("part-*"))
    assert len(documents["gzip"]) == 100 and documents["gzip"] == documents["none"]
    assert sizes["gzip"] < sizes["none"] / 5
