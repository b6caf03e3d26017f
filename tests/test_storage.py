"""Tests for raw file readers, workspace publishing and the shared checkpoint directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from kerbwatch.session import new_scratch_path, get_checkpoint_dir
from kerbwatch.settings import Settings, load_settings
from kerbwatch.sources import workspace as storage
from kerbwatch.sources.keyed import KeyedTable
from kerbwatch.sources.readers import read_csv, read_table
from kerbwatch.sources.workspace import MissingOutputError, Workspace
from kerbwatch.staging import Staging, stage
from tests.support import assert_same_rows, column


@pytest.mark.parametrize("form", ["parquet", "csv"])
def test_publish_round_trip_preserves_schema_and_rows(
    spark, tmp_path, awkward_folder, form
):
    workspace = Workspace(spark, str(tmp_path / "odd [name] {1}"))
    updates_df = read_table(spark, awkward_folder, "collision_updates")
    workspace["updates"].publish(updates_df, form)
    assert workspace["updates"].read().dtypes == updates_df.dtypes
    assert_same_rows(workspace["updates"].read(), updates_df)


def test_csv_round_trip_preserves_special_characters(spark, workspace):
    rng, alphabet = random.Random(0), '",\n\r\\ \t#\0\ufeff\u2028a'
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3000)]
    rows = [*zip(texts, texts[::-1]), (None, "a"), ("a", None), (None, None)]
    df = spark.createDataFrame(rows, "first string, second string")
    assert_same_rows(workspace["texts"].publish(df, "csv"), df)


def test_failed_write_preserves_previous_version(spark, workspace):
    output = workspace["numbers"]
    output.publish(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        output.publish(
            spark.range(9).select(
                when(col("id") > 7, raise_error("stopped")).otherwise(1)
            )
        )
    assert output.read().count() == 3
    output.publish(output.read().where("id > 0"))
    assert sorted(column(output.read(), "id")) == [1, 2]


def test_versioned_publish_and_append_are_idempotent(spark, workspace):
    workspace["batches"].publish(spark.range(2), version=7)
    assert workspace["batches"].publish(spark.range(5), version=7).count() == 2
    workspace["log"].append_new(spark.range(3), ["id"])
    assert sorted(
        column(workspace["log"].append_new(spark.range(1, 5), ["id"]), "id")
    ) == [*range(5)]


def test_append_prunes_parts_by_key_range_and_compaction_preserves_rows(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_SMALL_PARTS", 3)
    monkeypatch.setattr(storage, "SMALL_PART_ROWS", 50)
    log, files_per_join = workspace["log"], []
    monkeypatch.setattr(
        storage, "shuffled", lambda df: files_per_join.append(df.inputFiles()) or df
    )
    for start, end in ((0, 100), (100, 110), (110, 120), (115, 130), (130, 140)):
        log_df = log.append_new(spark.range(start, end, 1, 1), ["id"])
    assert list(map(len, files_per_join)) == [1] and sorted(column(log_df, "id")) == [
        *range(140)
    ]
    assert len({Path(file).parent for file in log_df.inputFiles()}) == 2


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, workspace):
    table = KeyedTable(workspace["table"], "id")
    update_df = spark.range(7, 8).withColumn("value", lit("new"))
    table.create(spark.range(200).withColumn("value", lit("old")), expected_rows=200)
    old_files = set(table.read().inputFiles())
    bucket_files = set(table.read_near(update_df).inputFiles())
    table.replace(update_df)
    assert (
        len(bucket_files) == 1 < len(old_files)
        and old_files - set(table.read().inputFiles()) == bucket_files
    )
    assert sorted(table.read().collect()) == [
        (key, "new" if key == 7 else "old") for key in range(200)
    ]


def test_staging_prunes_columns_and_removes_temporary_tables(spark, capsys):
    stage(spark.range(3).selectExpr("id", "-id AS other")).select("other").explain(
        "formatted"
    )
    assert "ReadSchema: struct<other:bigint>" in capsys.readouterr().out
    with Staging(spark) as staging:
        temp_df = staging.temporary(spark.range(3))
        result_df = staging.result(temp_df)
    assert (
        result_df.count() == 3
        and not Path(temp_df.inputFiles()[0].removeprefix("file:")).exists()
    )


def test_empty_report_is_written_only_if_previous_version_exists(spark, workspace):
    report = workspace["report"]
    report.publish_report(spark.range(0))
    assert not Path(report.path).exists()
    report.publish_report(spark.range(2))
    report.publish_report(spark.range(0))
    assert report.read().isEmpty()


def test_first_of_returns_first_available_output(spark, workspace):
    with pytest.raises(MissingOutputError, match="rich or plain"):
        workspace.first_of("rich", "plain")
    for name in ("plain", "rich"):
        workspace[name].publish(spark.range(1))
        assert workspace.first_of("rich", "plain") == workspace[name]


def test_csv_column_types_are_resolved_by_name(spark, tmp_path):
    file = tmp_path / "vehicles.csv"
    file.write_text(
        '﻿age_of_driver,remark,collision_index\r\n40,"a ""b""",0012E3\r\nNULL,,007\r\n'
    )
    vehicles_df = read_csv(spark, str(file), "vehicles")
    assert vehicles_df.columns == ["age_of_driver", "remark", "collision_index"]
    assert vehicles_df.collect() == [(40, 'a "b"', "0012E3"), (None, None, "007")]
    file.write_text("collision_index,age_of_driver\n1,forty\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(file), "vehicles").collect()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(get_checkpoint_dir(spark))
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_example_settings_match_defaults():
    assert (
        load_settings(str(Path(__file__).parents[1] / "settings.example.toml"))
        == Settings()
    )


def test_settings_file_overrides_defaults_and_rejects_unknown_keys(tmp_path):
    file = tmp_path / "settings.toml"
    file.write_text('workspace = "out"\n[training.search]\nrounds = [5, 9]\n')
    settings = load_settings(str(file))
    assert (settings.workspace, settings.training.search.rounds) == ("out", (5, 9))
    assert settings.training.search.n_trials == 30
    file.write_text("[hotspots]\nradius = 1\n")
    with pytest.raises(ValueError, match="radius"):
        load_settings(str(file))
