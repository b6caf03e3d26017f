"""A trained severity model that bundles its name, ordered input features and classifier."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col

from kerbwatch.functions.severity import PROBABILITY_COLUMNS
from kerbwatch.models.boosting import BoostedTrees
from kerbwatch.models.forest import Forest
from kerbwatch.models.inputs import INPUTS_COLUMN, InputSpec
from kerbwatch.models.logistic import Logistic
from kerbwatch.sources import files
from kerbwatch.sources.workspace import Workspace

FAMILIES = {"logistic": Logistic, "forest": Forest, "boosted": BoostedTrees}

# Prefer boosted trees because their recall on fatal collisions is much higher than the forest's.
SCORING_ORDER = ("boosted", "forest", "logistic")


@dataclass(frozen=True)
class SeverityModel:
    """Predicts collision severity as 0 (fatal), 1 (serious) or 2 (slight)."""

    name: str
    inputs: InputSpec
    classifier: Logistic | Forest | BoostedTrees

    @property
    def family(self) -> str:
        """The classifier's model family, as a key of ``FAMILIES``."""
        return next(
            name
            for name, model_cls in FAMILIES.items()
            if isinstance(self.classifier, model_cls)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``p_fatal``, ``p_serious`` and ``p_slight``.

        If ``df`` has no ``inputs`` array, its feature columns are encoded as in training.
        """
        assembled_df = df if INPUTS_COLUMN in df.columns else self.inputs.assemble(df)
        probabilities = col("probabilities")
        predicted_label = array_position(probabilities, array_max(probabilities)) - 1
        probability_cols = {
            name: probabilities[label] for label, name in enumerate(PROBABILITY_COLUMNS)
        }
        return (
            self.classifier.add_probabilities(assembled_df)
            .withColumns(
                {"prediction": predicted_label.cast("int"), **probability_cols}
            )
            .drop(INPUTS_COLUMN, "probabilities")
        )

    def save(self, workspace: Workspace) -> None:
        """Publish the model and its feature list together as a new version of ``models/NAME``."""
        with workspace[f"models/{self.name}"].new_version() as folder:
            self.classifier.save(folder)
            self.inputs.save(workspace.spark, folder)
            metadata = {"name": self.name, "family": self.family}
            files.write_json(workspace.spark, f"{folder}/model.json", metadata)


def load_model(workspace: Workspace, *names: str) -> SeverityModel:
    """Load the latest version of the first saved model in ``names`` (default ``SCORING_ORDER``)."""
    folder = workspace.first_of(
        *(f"models/{name}" for name in names or SCORING_ORDER)
    ).latest()
    metadata = files.read_json(workspace.spark, f"{folder}/model.json")
    classifier = FAMILIES[metadata["family"]].load(workspace.spark, folder)
    return SeverityModel(
        metadata["name"], InputSpec.load(workspace.spark, folder), classifier
    )
