"""Tests for physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from kerbwatch.operators.facets import Selection
from kerbwatch.queries import learning, monitoring, reports
from tests.support import data_folder


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query, *args) -> str:
        query(spark, data_folder("sf0.001"), *args).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_report_prunes_unused_columns(plan_of):
    [schema] = re.findall(r"ReadSchema: (.*)", plan_of(reports.monthly_trend))
    assert schema == "struct<collision_severity:int,date:string,time:string>"


def test_dashboard_filters_are_pushed_down(plan_of):
    plan = plan_of(reports.dashboard_overview, Selection(areas=["Rural"], hours=(7, 9)))
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", plan)
    assert (
        "EqualTo(urban_or_rural_area_label,Rural)" in pushed_filters
        and "LessThanOrEqual(hour,9)" in pushed_filters
    )


@pytest.mark.parametrize(
    "query", [learning.stratified_split, learning.stratified_folds]
)
def test_row_wise_results_need_no_shuffle(plan_of, query):
    assert set(extract_operators(plan_of(query))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert "WindowGroupLimit Exchange" in " ".join(
        extract_operators(plan_of(monitoring.prediction_alerts))
    )
