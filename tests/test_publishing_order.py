"""Tests that outputs computed concurrently are still published sequentially."""

import pytest

from quarterbook.plans.reports import crawl_to_reports

PUBLISH_ORDER = [
    "manifest",
    "registry_warnings",
    "skipped_archives",
    "consolidado_despesas",
    "despesas_agregadas",
]


@pytest.mark.parametrize("stopped", PUBLISH_ORDER[1:-1])
def test_publishing_stops_at_first_failed_output(
    spark, data_root, store, stop_before_publishing, stopped
):
    with stop_before_publishing(stopped):
        crawl_to_reports(spark, str(data_root / "sf0.001"), store.path)
    assert [
        name for name in PUBLISH_ORDER if store.output(name).exists()
    ] == PUBLISH_ORDER[: PUBLISH_ORDER.index(stopped)]
