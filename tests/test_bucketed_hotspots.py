"""Tests for the bucketed matrix, which lets hotspot jobs avoid shuffling wide rows. All test data is synthetic."""

import re

import pytest
from kerbwatch.plans.outputs import MATRIX
from kerbwatch.sources.buckets import Buckets
from kerbwatch.sources.schemas import KEY
from kerbwatch.sources.workspace import Workspace
from tests.support import assert_same_rows

MEASURE_COLUMNS = (
    "number_of_casualties",
    "speed_limit",
    "is_dark",
    "is_wet_surface",
    "is_rural",
    "danger_score",
    "hour",
)


def collisions(spark, key_expr: str = "string(id % 130)"):
    """Build three hotspots with shared coordinates, noise, null latitudes, duplicate keys and duplicate rows."""
    return (
        spark.range(150)
        .union(spark.range(5))
        .selectExpr(
            f"{key_expr} AS {KEY}",
            "if(id % 29 = 0, NULL, 51D + id % 3 + id % 120 / 20000) AS latitude",
            "if(id % 17 = 0, id / 50, 0D) AS longitude",
            "int(1 + id % 7 % 3) AS collision_severity",
            "int(id % 4) AS police_force",
            "id AS payload",
            *(f"int(id % 2) AS {name}" for name in MEASURE_COLUMNS),
        )
    )


def shuffles_payload(df, capsys) -> bool:
    capsys.readouterr()
    df.explain("formatted")
    return bool(re.search(r"\) Exchange\nInput .*payload", capsys.readouterr().out))


@pytest.mark.parametrize("name", ["it's 100% here", "runs[1]"])
def test_bucketing_supports_special_characters_in_paths_and_leaves_catalog_unchanged(
    spark, tmp_path, name
):
    output = Workspace(spark, str(tmp_path / name))[MATRIX]
    tables_before = spark.catalog.listTables()
    output.publish(collisions(spark), buckets=Buckets(KEY, 3))
    assert_same_rows(output.read_bucketed(), collisions(spark))
    assert spark.catalog.listTables() == tables_before
