"""Tests for the built-in sampling and training queries, called through the public API with small models."""

from inspect import signature

import pytest

from kerbwatch.queries import hotspots, reports
from tests.support import data_folder, collect_by_key

MODELS = {"logistic", "forest", "boosted", "boosted_tuned"}


def test_collision_map_includes_all_rows_of_small_selection(spark):
    filtered_rows = collect_by_key(
        reports.facet_filter(spark, data_folder("sf0.001")), "collision_index"
    )
    map_points = collect_by_key(
        hotspots.dashboard_collision_map(spark, data_folder("sf0.001")),
        "collision_index",
    )
    assert {
        key: (row["severity_label"], row["kept_total"])
        for key, row in map_points.items()
    } == {
        key: (row["collision_severity_label"], len(filtered_rows))
        for key, row in filtered_rows.items()
    }


def test_hotspot_refresh_on_empty_tables_returns_no_rows(spark, empty_folder):
    assert hotspots.hotspot_refresh_run(spark, empty_folder).isEmpty()
