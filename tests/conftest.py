"""Shared fixtures for the Spark session and test table directories."""

import pytest

from kerbwatch.models.training import fit_model, prepare_examples
from kerbwatch.operators import joins
from kerbwatch.session import build_session
from kerbwatch.sources.workspace import Workspace
from tests import awkward
from tests.support import (
    SMALL_MODEL_SETTINGS,
    data_folder,
    load_feature_matrix,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_model(spark):
    examples = prepare_examples(load_feature_matrix(spark, data_folder("sf0.001")))
    return fit_model("boosted", examples.training, SMALL_MODEL_SETTINGS)


@pytest.fixture
def scoring_workspace(workspace, small_model):
    small_model.save(workspace)
    return workspace


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths: no partition coalescing, no broadcasts, and salted hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "SALTS", 3)
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name in conf:
        spark.conf.unset(name)
