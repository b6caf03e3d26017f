"""Training data preparation, model fitting, cross-validation and feature importance."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, row_number, stddev_pop

from kerbwatch.functions.numbers import percent, round_half_even
from kerbwatch.models.binning import BinnedRows
from kerbwatch.models.boosting import (
    BoostingFit,
    boost,
    fit_boosted,
    get_held_out_outcomes,
)
from kerbwatch.models.forest import fit_forest
from kerbwatch.models.inputs import (
    INPUTS_COLUMN,
    InputSpec,
    select_candidate_inputs,
    fit_inputs,
)
from kerbwatch.models.logistic import fit_logistic
from kerbwatch.models.severity import FAMILIES, SeverityModel
from kerbwatch.operators.evaluation import (
    MODEL,
    count_outcomes,
    compute_overall_metrics,
)
from kerbwatch.operators.ordering import union_all
from kerbwatch.operators.sampling import add_folds, add_split, get_labelled_collisions
from kerbwatch.session import run_in_parallel, materialize, create_small_dataframe
from kerbwatch.settings import TrainingSettings
from kerbwatch.sources.schemas import KEY
from kerbwatch.staging import stage

# Limit concurrent folds because each random forest fit shuffles its training data.
MAX_PARALLEL_FOLDS = 2


@dataclass(frozen=True)
class Examples:
    """Materialized ``rows`` with a key, ``label``, ``split_name`` and encoded ``inputs`` array."""

    rows: DataFrame
    inputs: InputSpec

    def where(self, condition: str) -> "Examples":
        """Filter the examples by a SQL condition."""
        return Examples(self.rows.where(condition), self.inputs)

    @property
    def training(self) -> "Examples":
        """The training split, used for fitting and tuning."""
        return self.where("split_name = 'train'")

    @property
    def test(self) -> "Examples":
        """The test split, used only for evaluation."""
        return self.where("split_name = 'test'")

    def with_folds(self, folds: int, seed: int) -> "Examples":
        """Return the examples with stratified fold assignments."""
        return Examples(materialize(add_folds(self.rows, folds, seed)), self.inputs)

    def binned(self, settings: TrainingSettings) -> BinnedRows:
        """Return the examples with features binned for the tree learners."""
        return BinnedRows(
            self.rows, len(self.inputs.features), settings.seed, settings.max_bins
        )


def prepare_examples(
    features_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Examples:
    """Split the labelled rows into training and test sets and encode their features."""
    labelled_df = select_candidate_inputs(
        get_labelled_collisions(features_df), KEY, "label"
    )
    split_df = stage(add_split(labelled_df, settings.test_share, settings.seed))
    fit_df = (
        split_df.where("split_name = 'train'")
        if settings.inputs_from_training_rows
        else split_df
    )
    input_spec = fit_inputs(fit_df)
    return Examples(
        materialize(
            input_spec.assemble(split_df).select(
                KEY, "label", "split_name", INPUTS_COLUMN
            )
        ),
        input_spec,
    )


def fit_model(
    family: str, examples: Examples, settings: TrainingSettings = TrainingSettings()
) -> SeverityModel:
    """Fit a class-balanced 'logistic', 'forest' or 'boosted' model on all given examples."""
    if family not in FAMILIES:
        raise ValueError(f"The model must be one of {list(FAMILIES)}, not {family!r}.")
    if examples.rows.isEmpty():
        raise ValueError("There are no training rows.")
    if family == "logistic":
        classifier = fit_logistic(examples.rows, settings.logistic)
    elif family == "forest":
        classifier = fit_forest(examples.binned(settings), settings.forest)
    else:
        classifier = fit_boosted(examples.binned(settings), settings.boosted)
    return SeverityModel(family, examples.inputs, classifier)


def cross_validate(
    family: str, examples: Examples, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the weighted F1 of each held-out fold, with the mean and standard deviation."""
    spark = examples.rows.sparkSession
    folds = range(settings.folds)
    cv_examples = examples.with_folds(settings.folds, settings.seed)

    def evaluate_fold(fold: int) -> DataFrame:
        model = fit_model(family, cv_examples.where(f"fold <> {fold}"), settings)
        predictions_df = model.predict(cv_examples.where(f"fold = {fold}").rows)
        renamed_df = predictions_df.withColumnsRenamed(
            {"fold": MODEL, "label": "actual"}
        )
        return materialize(count_outcomes(renamed_df))

    if family == "boosted":
        # Boosting makes many short passes over the data, so train all folds in the same passes.
        fits = [BoostingFit(settings.boosted, fold) for fold in folds]
        boost(cv_examples.binned(settings), fits)
        outcomes_df = get_held_out_outcomes(spark, fits)
    else:
        outcomes_df = union_all(
            run_in_parallel(
                spark,
                [partial(evaluate_fold, fold) for fold in folds],
                MAX_PARALLEL_FOLDS,
            )
        )
    global_window = Window.partitionBy()
    return (
        compute_overall_metrics(outcomes_df)
        .select(
            col(MODEL).alias("fold"),
            F.sum("n_labelled").over(global_window).alias("n_labelled"),
            col("n_labelled").alias("n_test"),
            "f1_weighted",
            avg("f1_weighted").over(global_window).alias("cv_mean"),
            stddev_pop("f1_weighted").over(global_window).alias("cv_std"),
        )
        .orderBy("fold")
    )


def feature_importance(spark: SparkSession, model: SeverityModel) -> DataFrame:
    """Rank the model's features by importance, with individual and cumulative percentages."""
    rows = list(zip(model.inputs.features, model.classifier.importances(), strict=True))
    importance = col("importance")
    window = Window.orderBy(desc("importance"), "feature")
    importance_pct = percent(
        importance, F.sum(importance).over(Window.partitionBy()), 2
    )
    return (
        create_small_dataframe(spark, rows, "feature string, importance double")
        .withColumn("importance_rank", row_number().over(window))
        .withColumn("importance_pct", coalesce(importance_pct, lit(0.0)))
        .withColumn(
            "cumulative_pct", round_half_even(F.sum("importance_pct").over(window), 2)
        )
        .orderBy("importance_rank")
    )
