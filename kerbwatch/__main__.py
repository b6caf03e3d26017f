"""Command line: ``python -m kerbwatch [--config FILE] [--workspace FOLDER] JOB [INPUT]``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.plans import (
    all_phases,
    amendments,
    deliveries,
    exploration,
    hotspots,
    matrix,
    monitoring,
    outputs,
    release,
    scoring,
    training,
)
from kerbwatch.session import build_session
from kerbwatch.settings import Settings, load_settings
from kerbwatch.sources.readers import read_csv, read_parquet, read_stream
from kerbwatch.sources.workspace import MissingOutputError, Workspace
from kerbwatch.streaming import predictions, requests, totals

log = logging.getLogger("kerbwatch")


@dataclass(frozen=True)
class Jobs:
    """CLI jobs, one per public method. A ``path`` argument is the location of the job's Parquet input."""

    spark: SparkSession
    settings: Settings
    interval: str | None

    @property
    def _workspace(self) -> Workspace:
        return Workspace(self.spark, self.settings.workspace)

    def _raw(self, table_name: str) -> DataFrame:
        matrix_settings = self.settings.matrix
        return read_csv(
            self.spark,
            getattr(matrix_settings, table_name),
            table_name,
            matrix_settings.multiline,
        )

    def _amendments(self, path: str) -> tuple:
        updates = read_parquet(self.spark, path, "collision_updates")
        codes = matrix.read_code_list(self.spark, self.settings.matrix)
        return updates, self._raw("vehicles"), self._raw("casualties"), codes

    def run_all(self) -> None:
        """Run all three phases, resuming an interrupted run if there is one."""
        all_phases.run_all_phases(self.spark, self.settings).show(truncate=False)

    def build_matrix(self) -> None:
        """Validate and clean the raw CSV files and publish the feature matrix."""
        matrix.build_matrix(self._workspace, self.settings.matrix)

    def find_hotspots(self) -> None:
        """Cluster the stored matrix and publish the hotspot reports."""
        hotspots.analyse_hotspots(self._workspace, self.settings.hotspots)
        self._workspace[outputs.TOP_HOTSPOTS].read().show(truncate=False)

    def train(self) -> None:
        """Train, tune, compare and save the severity models."""
        training.train_models(self._workspace, self.settings.training).show(
            truncate=False
        )

    def explore(self) -> None:
        """Publish the exploratory report tables."""
        exploration.explore(self._workspace)

    def admit_deliveries(self, path: str) -> None:
        """Read delivery lines and load the deliveries that pass validation."""
        deliveries.load_valid_deliveries(
            self._workspace, read_parquet(self.spark, path, "delivery_lines")
        )

    def merge_updates(self, path: str) -> None:
        """Upsert amendments into the raw collisions."""
        updates = read_parquet(self.spark, path, "collision_updates")
        amendments.merge_updates(self._workspace, self._raw("collisions"), updates)

    def refresh_matrix(self, path: str) -> None:
        """Apply amendments to the stored matrix."""
        amendments.refresh_matrix(
            self._workspace, *self._amendments(path), self.settings.matrix
        )

    def refresh_hotspots(self, path: str) -> None:
        """Apply amendments to the stored matrix and refresh its hotspots."""
        amendments.refresh_hotspots(
            self._workspace, *self._amendments(path), self.settings
        ).show()

    def score_collisions(self, model: str) -> None:
        """Score every collision in the stored matrix with the named saved model."""
        scoring.score_collisions(
            self._workspace, outputs.load_latest_matrix(self._workspace), model
        )

    def check_release(self) -> None:
        """Backtest a model on the stored matrix: train on earlier years and evaluate on the latest."""
        matrix_df = self._workspace.first_of(outputs.MATRIX).read()
        settings = self.settings
        release.check_release(
            self._workspace, matrix_df, settings.release, settings.training
        ).show(truncate=False)

    def score_requests(self, path: str) -> None:
        """Score single and batch requests with the saved model."""
        requests_df = read_parquet(self.spark, path, "scoring_requests")
        scoring.score_requests(self._workspace, requests_df)
        scoring.score_batches(self._workspace, requests_df)

    def score_scenarios(self, path: str) -> None:
        """Compare planners' scenarios with their baselines."""
        scoring.score_scenarios(
            self._workspace, read_parquet(self.spark, path, "scenarios")
        )

    def check_drift(self, path: str) -> None:
        """Check a prediction log for feature drift against the stored matrix."""
        prediction_log = read_parquet(self.spark, path, "prediction_log")
        baseline = outputs.load_latest_matrix(self._workspace)
        monitoring.check_drift(self._workspace, baseline, prediction_log).show(
            truncate=False
        )

    def export_log(self, path: str) -> None:
        """Save a prediction log as flat CSV."""
        monitoring.export_log(
            self._workspace, read_parquet(self.spark, path, "prediction_log")
        )

    def stream_requests(self, path: str) -> None:
        """Score requests as their files arrive."""
        stream_df = read_stream(self.spark, path, "scoring_requests")
        requests.score_stream(
            self._workspace, stream_df, self.interval
        ).awaitTermination()

    def stream_alerts(self, path: str) -> None:
        """Update the prediction log and its alerts as log files arrive."""
        stream_df = read_stream(self.spark, path, "prediction_log")
        predictions.start_alerts_stream(
            self._workspace, stream_df, self.interval
        ).awaitTermination()

    def stream_class_share(self, path: str) -> None:
        """Update each model's daily class distribution as log files arrive."""
        stream_df = read_stream(self.spark, path, "prediction_log")
        predictions.start_class_share_stream(
            self._workspace, stream_df, self.interval
        ).awaitTermination()

    def stream_totals(self, path: str) -> None:
        """Update monthly totals per police force as amendments arrive."""
        stream_df = read_stream(self.spark, path, "collision_updates")
        query = totals.start_totals_stream(
            self._workspace, self._raw("collisions"), stream_df, self.interval
        )
        query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbwatch", description="Road-collision risk analytics."
    )
    parser.add_argument("--config", help="TOML file of settings")
    parser.add_argument(
        "--workspace", help="output folder; overrides the one in the settings"
    )
    parser.add_argument(
        "--interval", help='keep a stream running, with a batch every "1 minute"'
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in vars(Jobs).items():
        if callable(job) and not name.startswith("_"):
            job_parser = subparsers.add_parser(name.replace("_", "-"), help=job.__doc__)
            job_parser.set_defaults(job=job, inputs=[])
            for parameter in job.__annotations__.keys() - {"return"}:
                job_parser.add_argument("inputs", nargs=1, metavar=parameter.upper())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if its input is invalid or not published yet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    settings = load_settings(args.config) if args.config else Settings()
    settings = replace(settings, workspace=args.workspace or settings.workspace)
    try:
        args.job(Jobs(build_session(), settings, args.interval), *args.inputs)
    except (matrix.ValidationFailed, MissingOutputError) as exc:
        log.error("%s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
