"""Data preparation, training, tuning and scoring for severity models. Each query trains any models it needs."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.models import training
from kerbwatch.models.inputs import fit_inputs
from kerbwatch.operators import sampling
from kerbwatch.operators.cleaning import clean
from kerbwatch.operators.features import build_feature_matrix
from kerbwatch.plans import dashboard, exploration, scoring
from kerbwatch.plans.amendments import refresh_matrix
from kerbwatch.plans.hotspots import analyse_hotspots
from kerbwatch.plans.outputs import FEATURE_IMPORTANCE, MATRIX
from kerbwatch.plans.release import check_release
from kerbwatch.plans.training import (
    train_model,
    train_models,
    try_to_record,
    tune_boosting,
)
from kerbwatch.queries.common import (
    load_cleaned_collisions,
    create_workspace_with_matrix,
)
from kerbwatch.settings import TrainingSettings
from kerbwatch.sources.readers import read_records, read_table
from kerbwatch.sources.schemas import KEY
from kerbwatch.sources.workspace import Workspace
from kerbwatch.staging import stage

DEFAULT_SETTINGS = TrainingSettings()


def _load_labels(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.get_labelled_collisions(
        load_cleaned_collisions(spark, folder)
    ).select(KEY, "label")


def _build_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return build_feature_matrix(read_records(spark, folder).map(clean))


def _prepare_examples(
    spark: SparkSession, folder: str, settings: TrainingSettings
) -> training.Examples:
    return training.prepare_examples(_build_matrix(spark, folder), settings)


def create_workspace_with_model(
    spark: SparkSession, folder: str, settings: TrainingSettings
) -> Workspace:
    """Create a workspace containing a boosted model fitted on the training split of ``folder``."""
    workspace = Workspace.scratch(spark)
    examples = _prepare_examples(spark, folder, settings)
    training.fit_model("boosted", examples.training, settings).save(workspace)
    return workspace


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled collisions to an 80/20 train/test split, stratified by class."""
    return sampling.add_split(_load_labels(spark, folder))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled collisions to five shuffled folds, stratified by class."""
    return sampling.add_folds(_load_labels(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute balanced class weights so that the rare fatal class contributes equally to training."""
    return sampling.class_weights(_load_labels(spark, folder))


def model_input_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded and imputed model features for each labelled collision."""
    labelled_df = stage(sampling.get_labelled_collisions(_build_matrix(spark, folder)))
    return fit_inputs(labelled_df).encode(labelled_df, KEY, "label")


def _train_and_predict(
    spark: SparkSession, folder: str, family: str, settings: TrainingSettings
) -> DataFrame:
    examples = _prepare_examples(spark, folder, settings)
    run = train_model(Workspace.scratch(spark), family, examples, settings)
    return run.model.predict(examples.rows)


def severity_logistic(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train, save and evaluate the logistic regression baseline, then score all labelled collisions."""
    return _train_and_predict(spark, folder, "logistic", settings)


def severity_forest(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train, save and evaluate the random forest, then score all labelled collisions."""
    return _train_and_predict(spark, folder, "forest", settings)


def severity_boosted_trees(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train, save and evaluate the boosted trees, then score all labelled collisions."""
    return _train_and_predict(spark, folder, "boosted", settings)


def severity_cross_validation(
    spark: SparkSession,
    folder: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    family: str = "forest",
) -> DataFrame:
    """Measure the stability of a model's weighted F1 with stratified five-fold cross-validation."""
    return training.cross_validate(
        family, _prepare_examples(spark, folder, settings), settings
    )


def feature_importance(
    spark: SparkSession,
    folder: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    family: str = "forest",
) -> DataFrame:
    """Train a model and rank its features by importance."""
    model = training.fit_model(
        family, _prepare_examples(spark, folder, settings).training, settings
    )
    importance_df = training.feature_importance(spark, model)
    return Workspace.scratch(spark)[FEATURE_IMPORTANCE].publish(importance_df, "csv")


def boosting_parameter_search(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tune boosted-tree hyperparameters, then refit, save and log the best model. Return one row per trial."""
    workspace = Workspace.scratch(spark)
    run, trials_df = tune_boosting(
        workspace, _prepare_examples(spark, folder, settings), settings
    )
    try_to_record(workspace, [run], settings.experiment)
    return trials_df


def severity_training_run(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the training phase on a stored feature matrix and return one row of test metrics per model."""
    return train_models(create_workspace_with_matrix(spark, folder), settings)


def request_scoring(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each valid single request, returning severity, probabilities and risk factors."""
    requests_df = read_table(spark, folder, "scoring_requests")
    return scoring.score_requests(
        create_workspace_with_model(spark, folder, settings), requests_df
    )


def request_batch_scoring(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every item in each batch request, or reject the entire batch."""
    requests_df = read_table(spark, folder, "scoring_requests")
    return scoring.score_batches(
        create_workspace_with_model(spark, folder, settings), requests_df
    )


def scenario_what_if(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each scenario's change in fatal probability relative to its baseline."""
    scenarios_df = read_table(spark, folder, "scenarios")
    return scoring.score_scenarios(
        create_workspace_with_model(spark, folder, settings), scenarios_df
    )


def collision_scoring_run(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save a boosted model, apply the amendments, and score every collision with the reloaded model."""
    workspace = Workspace.scratch(spark)
    records = read_records(spark, folder)
    examples = training.prepare_examples(
        workspace[MATRIX].publish(_build_matrix(spark, folder)), settings
    )
    training.fit_model("boosted", examples.training, settings).save(workspace)
    updates_df = read_table(spark, folder, "collision_updates")
    refreshed_df = refresh_matrix(
        workspace, updates_df, records.vehicles, records.casualties, codes=None
    )
    return scoring.score_collisions(workspace, refreshed_df, "boosted")


def release_model_check(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate a model trained on earlier years against the latest year for quality and feature drift."""
    return check_release(
        Workspace.scratch(spark), stage(_build_matrix(spark, folder)), training=settings
    )


def dashboard_model_page(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the training phase and build the model comparison and top-feature panels from its saved results."""
    workspace = create_workspace_with_matrix(spark, folder)
    train_models(workspace, settings)
    return dashboard.model_panels(workspace)


def exploration_report_run(
    spark: SparkSession, folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the feature, hotspot and training phases, publish the exploratory report and return its figures."""
    workspace = create_workspace_with_matrix(spark, folder)
    analyse_hotspots(workspace)
    train_models(workspace, settings)
    return exploration.all_figures(exploration.explore(workspace))
