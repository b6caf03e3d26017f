"""End-to-end tests for batch jobs: published outputs, failure handling, recovery and reruns."""

import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.csv
import pytest

from kerbwatch.__main__ import main
from kerbwatch.operators.cleaning import clean
from kerbwatch.operators.facets import Selection
from kerbwatch.operators.features import build_feature_matrix
from kerbwatch.plans import deliveries, outputs
from kerbwatch.plans.monitoring import export_log
from kerbwatch.queries.hotspots_sql import HOTSPOT_COVERAGE, TOP_HOTSPOTS
from kerbwatch.queries.loading_sql import COLLISION_UPDATE_MERGE
from kerbwatch.settings import MatrixSettings
from kerbwatch.sources.readers import read_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    column,
    data_folder,
    collect_by_key,
    collect_rows,
)
from tests.test_validation import make_valid_tables

RAW_TABLES = ("collisions", "vehicles", "casualties", "code_labels")


def write_csv_files(folder: Path, tables: dict[str, list[dict]]) -> MatrixSettings:
    paths = {name: str(folder / f"{name}.csv") for name in RAW_TABLES}
    for name, path in paths.items():
        pyarrow.csv.write_csv(make_arrow_table(name, tables.get(name, [])), path)
    return MatrixSettings(**paths)


def stop(*_):
    raise InterruptedError("stopped")


def test_cli_applies_settings_and_exits_nonzero_on_failure(spark, workspace, tmp_path):
    tables = make_valid_tables()
    tables["collisions"][0] |= {
        "date": "2024-05-06",
        "time": "7:08",
        "road_type": -9,
        "junction_detail": -1,
    }
    paths = write_csv_files(tmp_path, tables)
    config = tmp_path / "settings.toml"
    lines = [f'{name} = "{getattr(paths, name)}"' for name in RAW_TABLES]
    lines += [
        "missing_code = -9",
        'date_format = "yyyy-MM-dd"',
        'output_format = "csv"',
    ]
    config.write_text("\n".join(["[matrix]", *lines]))
    args = ["--config", str(config), "--workspace", workspace.root]

    assert main([*args, "find-hotspots"]) == 1
    assert main([*args, "build-matrix"]) == 0
    assert list(Path(workspace[outputs.MATRIX].path).glob("*/*.csv"))
    first_row = collect_by_key(workspace[outputs.MATRIX].read(), "collision_index")["1"]
    assert (
        first_row["month"],
        first_row["road_type"],
        first_row["junction_detail"],
    ) == (5, None, -1)
    assert (
        main([*args, "check-drift", f"{data_folder('sf0.001')}/prediction_log.parquet"])
        == 0
    )
    assert set(column(workspace["drift/verdicts"].read(), "tested_count")) == {0}
    assert workspace["drift/baseline"].read().count() == 15


def test_loads_only_valid_deliveries_without_duplicates(
    spark, workspace, awkward_folder
):
    lines_df = read_table(spark, awkward_folder, "delivery_lines")
    deliveries.load_valid_deliveries(workspace, lines_df.where("delivery_id < 9"))
    results = collect_rows(deliveries.load_valid_deliveries(workspace, lines_df))
    accepted = [result for result in results if result["accepted"]]
    assert 0 < len(accepted) < len(results)
    for kind, name in deliveries.RECORD_KINDS.items():
        counts_df = (
            workspace[f"admitted/{name}"].read_all().groupBy("delivery_id").count()
        )
        assert dict(counts_df.collect()) == {
            result["delivery_id"]: result[f"{kind}_rows"] for result in accepted
        }
    rejected = collect_by_key(
        workspace["reports/refused_deliveries"].read(), "delivery_id"
    )
    assert len(rejected) == len(results) - len(accepted)
    assert (
        rejected[0]["reasons"] == "no collision rows; no vehicle rows; no casualty rows"
    )


def test_malformed_lines_are_quarantined_and_counted(
    spark, workspace, awkward_folder, caplog
):
    caplog.set_level(logging.INFO, "kerbwatch")
    lines_df = read_table(spark, awkward_folder, "delivery_lines")
    parsed_df = deliveries.ingest_lines(workspace, lines_df, "vehicle")
    loaded_df = workspace["ingested/vehicles"].read()
    rejected_df = workspace["rejected/vehicles"].read()
    assert_same_rows(loaded_df, parsed_df.where("status = 'ok'").drop("status"))
    assert rejected_df.columns == ["delivery_id", "line_no", "line_text", "status"]
    assert f"{loaded_df.count()} loaded, {rejected_df.count()} rejected" in caplog.text
