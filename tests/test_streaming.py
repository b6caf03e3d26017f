"""Tests that streaming results match batch results regardless of batching, input order, duplicates or restarts."""

import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from kerbwatch.queries import streams_sql
from kerbwatch.queries.loading_sql import COLLISION_UPDATE_MERGE
from kerbwatch.sources import files
from kerbwatch.sources.readers import read_stream, read_table
from kerbwatch.sources.schemas import build_schema
from kerbwatch.streaming import predictions, totals
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    column,
    collect_by_key,
    read_rows,
    run_sql,
)


@pytest.fixture
def feed(spark, awkward_folder, tmp_path, monkeypatch):
    """Randomly split a table into three files and stream them, injecting a failure in the second micro-batch.

    The failure occurs just before write number `crash_at` is committed. The stream is then restarted.
    """

    def run(table_name: str, start_stream, crash_at: int) -> None:
        rows = read_rows(awkward_folder, table_name)
        input_dir = tmp_path / "inbox"
        random.Random(crash_at).shuffle(rows)
        input_dir.mkdir()
        commit_counter, touch = count(1), files.touch

        def touch_or_crash(*args):
            if next(commit_counter) == crash_at:
                raise InterruptedError("stopped")
            touch(*args)

        def write_and_start(*parts: int):
            for part in parts:
                pq.write_table(
                    make_arrow_table(table_name, rows[part::3] + rows[:20]),
                    input_dir / f"{part}.parquet",
                )
            return start_stream(
                read_stream(spark, str(input_dir), table_name, files_per_batch=1)
            )

        monkeypatch.setattr(files, "touch", touch_or_crash)
        with pytest.raises(StreamingQueryException, match="stopped"):
            write_and_start(0, 1).awaitTermination()
        write_and_start(2).awaitTermination()

    return run


def test_alerts(spark, workspace, awkward_folder, feed):
    feed(
        "prediction_log",
        lambda stream: predictions.start_alerts_stream(workspace, stream),
        crash_at=6,
    )
    expected = run_sql(streams_sql.STREAM_PREDICTION_ALERTS, awkward_folder)
    assert_same_rows(predictions.read_alert_state(workspace), expected)
    stored_log = predictions.get_prediction_log(workspace)
    expected_log_df = read_table(spark, awkward_folder, "prediction_log").distinct()
    assert (
        stored_log.read().count() == expected_log_df.count()
        and stored_log.read().exceptAll(expected_log_df).isEmpty()
    )
    assert (Path(workspace[stored_log.name].path) / "day=2025-01-07").is_dir()


def test_class_share(workspace, awkward_folder, feed):
    feed(
        "prediction_log",
        lambda stream: predictions.start_class_share_stream(workspace, stream),
        crash_at=2,
    )
    expected = run_sql(streams_sql.STREAM_CLASS_SHARE, awkward_folder)
    assert_same_rows(predictions.read_class_share(workspace), expected)


@pytest.mark.parametrize("crash_at", [7, 8])
def test_collision_totals(spark, workspace, awkward_folder, feed, crash_at):
    collisions_df = read_table(spark, awkward_folder, "collisions")
    feed(
        "collision_updates",
        lambda stream: totals.start_totals_stream(workspace, collisions_df, stream),
        crash_at,
    )
    expected = run_sql(streams_sql.STREAM_COLLISION_TOTALS, awkward_folder)
    assert_same_rows(totals.read_current_totals(workspace), expected)
    records_df = totals.read_current_records(workspace).drop("amended_at")
    assert_same_rows(records_df, run_sql(COLLISION_UPDATE_MERGE, awkward_folder))
    ignored = collect_by_key(
        workspace[f"{totals.TOTALS_PATH}/ignored"].read_all(), "update_id"
    )
    updates = read_rows(awkward_folder, "collision_updates")
    assert ignored.keys() == {
        u["update_id"] for u in updates if u["collision_severity"] in (-1, 0, 4)
    }


def test_empty_input_dir_produces_empty_results(
    spark, workspace, awkward_folder, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for start_stream, read, sql in (
        (
            predictions.start_alerts_stream,
            predictions.read_alert_state,
            streams_sql.STREAM_PREDICTION_ALERTS,
        ),
        (
            predictions.start_class_share_stream,
            predictions.read_class_share,
            streams_sql.STREAM_CLASS_SHARE,
        ),
    ):
        start_stream(
            workspace, read_stream(spark, str(tmp_path / "inbox"), "prediction_log")
        ).awaitTermination()
        assert read(workspace).isEmpty() and set(read(workspace).columns) == set(
            run_sql(sql, awkward_folder)[0]
        )
