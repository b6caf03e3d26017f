"""Settings and defaults for the three batch phases, with a TOML loader."""

import tomllib
from dataclasses import dataclass, is_dataclass, replace

MISSING_CODE = -1
DATE_FORMAT = "d/M/yyyy"
SEED = 42
MAX_BINS = 32


@dataclass(frozen=True)
class MatrixSettings:
    """Raw CSV input paths, parsing options and output format."""

    collisions: str = "data/raw/collisions.csv"
    vehicles: str = "data/raw/vehicles.csv"
    casualties: str = "data/raw/casualties.csv"
    # If no code list is set, labels fall back to the raw codes.
    code_labels: str = ""
    missing_code: int = MISSING_CODE
    date_format: str = DATE_FORMAT
    output_format: str = "parquet"
    # Files with line breaks in quoted fields cannot be split across tasks.
    multiline: bool = False


@dataclass(frozen=True)
class HotspotSettings:
    """Hotspot clustering parameters. A core point has at least ``min_collisions`` within ``radius_km``."""

    radius_km: float = 0.5
    min_collisions: int = 5
    report_size: int = 20


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    ``penalty`` scales the L2 term (half the sum of squared coefficients) relative to the summed loss.
    """

    max_iterations: int = 1000
    penalty: float = 1.0


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    n_trees: int = 200
    max_depth: int = 20
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Each round adds one tree shared by all classes."""

    n_rounds: int = 300
    max_depth: int = 8
    learning_rate: float = 0.1
    row_fraction: float = 0.8
    input_fraction: float = 0.8
    l1_penalty: float = 0.1
    l2_penalty: float = 1.0
    min_leaf_rows: int = 20
    max_leaves: int = 31
    # Maximum number of earlier rounds still in progress while a tree selects its splits, capped at
    # max_depth. At max_depth or above, a round costs one pass over the data; at 0, one per tree level.
    max_lag: int = 12


@dataclass(frozen=True)
class SearchSettings:
    """Random hyperparameter search settings. ``rounds`` is the sampling range for the number of boosting rounds."""

    n_trials: int = 30
    folds: int = 3
    rounds: tuple[int, int] = (100, 600)


@dataclass(frozen=True)
class TrainingSettings:
    """Train/test split, models to train and their hyperparameters.

    Set ``folds`` to 0 to skip cross-validation, or ``search.n_trials`` to 0 to skip the search.
    """

    models: tuple[str, ...] = ("logistic", "forest", "boosted")
    test_share: float = 0.2
    seed: int = SEED
    folds: int = 5
    selection_metric: str = "f1_weighted"
    # Derive the feature set, categories and medians from the training split instead of all labelled rows.
    inputs_from_training_rows: bool = False
    # Maximum number of bins per feature for the tree models, up to 256.
    max_bins: int = MAX_BINS
    experiment: str = "collision_severity"
    logistic: LogisticSettings = LogisticSettings()
    forest: ForestSettings = ForestSettings()
    boosted: BoostingSettings = BoostingSettings()
    search: SearchSettings = SearchSettings()


@dataclass(frozen=True)
class ReleaseSettings:
    """Minimum acceptable model accuracy and the p-value below which feature drift is flagged."""

    performance_threshold: float = 0.7
    drift_threshold: float = 0.05


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for all phases. ``workspace`` is the output directory."""

    workspace: str = "data/workspace"
    matrix: MatrixSettings = MatrixSettings()
    hotspots: HotspotSettings = HotspotSettings()
    training: TrainingSettings = TrainingSettings()
    release: ReleaseSettings = ReleaseSettings()


def load_settings(path: str) -> Settings:
    """Read a TOML file whose tables mirror :class:`Settings`; missing keys keep their defaults."""
    with open(path, "rb") as file:
        return _apply_overrides(Settings(), tomllib.load(file))


def _apply_overrides(defaults, overrides: dict):
    changes = {}
    for name, value in overrides.items():
        if not hasattr(defaults, name):
            raise ValueError(
                f"{type(defaults).__name__} has no setting named {name!r}."
            )
        default = getattr(defaults, name)
        if is_dataclass(default):
            value = _apply_overrides(default, value)
        changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)
