"""Test codegen limits and column pruning for the wide feature matrix, using synthetic data."""

import pytest

from kerbwatch.models import training
from kerbwatch.session import HUGE_METHOD_LIMIT_KEY
from kerbwatch.staging import stage
from tests.support import load_feature_matrix


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8000"), ("20000", "20000")])
def test_sets_huge_method_limit_on_external_session_unless_configured(
    spark, awkward_folder, chosen, expected
):
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    if chosen:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, chosen)
    load_feature_matrix(session, awkward_folder)
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == expected


def test_unused_columns_are_pruned_before_staging(spark, monkeypatch):
    staged_columns = []
    monkeypatch.setattr(
        training, "stage", lambda df: staged_columns.append(df.columns) or stage(df)
    )
    features_df = spark.range(30).selectExpr(
        "string(id) AS collision_index",
        "int(id % 3 + 1) AS collision_severity",
        "id AS speed_limit",
        "'12:00' AS time",
        "'Dry' AS road_type_label",
    )
    assert training.prepare_examples(features_df).inputs.features == ["speed_limit"]
    assert staged_columns == [["collision_index", "speed_limit", "label", "split_name"]]
