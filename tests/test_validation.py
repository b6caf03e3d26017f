"""Test data quality checks and validation results on hand-written tables."""

import pytest
from kerbwatch.queries import quality
from kerbwatch.sources.schemas import COLLISIONS, DOUBLE, TEXT
from tests.support import data_folder, collect_by_key, table, write_tables


def make_valid_collision(number: int) -> dict:
    """Build a complete collision record in which every column varies with ``number`` (1 to 3)."""
    values_by_type = {TEXT: str(number), DOUBLE: float(number)}
    values = {
        field.name: values_by_type.get(field.dataType, number) for field in COLLISIONS
    }
    coordinates = {"latitude": 50.0 + number, "longitude": number / 2}
    return (
        values | coordinates | {"speed_limit": 20 * number, "date": f"{number}/1/2024"}
    )


def make_valid_tables() -> dict[str, list[dict]]:
    numbers = (1, 2, 3)
    return {
        "collisions": [make_valid_collision(n) for n in numbers],
        "vehicles": [
            {"collision_index": str(n), "engine_capacity_cc": 9000 * n} for n in numbers
        ],
        "casualties": [
            {"collision_index": str(n), "age_of_casualty": n, "casualty_severity": n}
            for n in numbers
        ],
    }


def collect_validation_issues(spark, folder: str) -> tuple[dict, bool]:
    """Return failure and warning counts for each (stage, subject) with issues, and whether the run may proceed."""
    rows = collect_by_key(
        quality.validation_verdicts(spark, folder), "stage", "subject"
    )
    assert len(rows) == 8
    assert all(row["is_valid"] == (row["failures"] == 0) for row in rows.values())
    [may_proceed] = {row["may_proceed"] for row in rows.values()}
    counts = {key: (row["failures"], row["warnings"]) for key, row in rows.items()}
    return {key: pair for key, pair in counts.items() if any(pair)}, may_proceed


def test_valid_tables_have_no_issues(spark, tmp_path):
    assert collect_validation_issues(
        spark, write_tables(tmp_path, **make_valid_tables())
    ) == ({}, True)


def test_cleaning_resolves_some_issues_and_exposes_others(spark, tmp_path):
    tables = make_valid_tables()
    first, second, third = tables["collisions"]
    first |= {"collision_severity": -1, "road_type": -1, "date": "31/2/2024"}
    second |= {"road_type": -1, "date": "soon", "latitude": None}
    for row in tables["collisions"]:
        row |= {"speed_limit": 25, "trunk_road_flag": None}
    tables["casualties"][0] |= {"age_of_casualty": 999, "collision_index": "orphan"}
    assert collect_validation_issues(spark, write_tables(tmp_path, **tables)) == (
        {
            # One failure for severity; warnings for coordinates, speed limit and one sparse column.
            ("raw", "collision"): (1, 3),
            ("raw", "casualty"): (0, 1),
            ("raw", "join_integrity"): (0, 1),
            # Cleaning drops the constant columns and leaves road type and date sparse.
            ("cleaned", "collision"): (0, 3),
            ("cleaned", "join_integrity"): (0, 1),
        },
        False,
    )


def test_empty_tables_fail_validation(spark, empty_folder):
    issues, may_proceed = collect_validation_issues(spark, empty_folder)
    assert not may_proceed
    assert [
        issues["raw", name][0] for name in ("collision", "vehicle", "casualty")
    ] == [1, 1, 1]


def test_warnings_do_not_stop_a_run(spark):
    issues, may_proceed = collect_validation_issues(spark, data_folder("sf0.001"))
    assert may_proceed
    assert issues["raw", "join_integrity"] == (0, 2)
