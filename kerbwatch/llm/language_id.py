"""Identify document languages with a subword classifier and flag unreliable predictions.

One fifth of the sample is held out from training. The holdout texts and short excerpts of them are
used to calibrate scores and set two rejection thresholds: one on the score, and one on familiarity
(the fraction of known subwords), which catches languages absent from the training data.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbwatch.llm.classifying import build_prediction_column, draw_balanced_sample
from kerbwatch.llm.corpus import select_texts
from kerbwatch.llm.subwords import (
    ModelOutput,
    SubwordModel,
    SubwordSettings,
    softmax,
    train,
)
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
LANGUAGE_SETTINGS = SubwordSettings(
    (1, 2, 3, 4), bucket_bits=18, epochs=2, learning_rate=3.0
)

# Full texts alone are too easy for training and calibration, so add prefixes of these word counts.
TRAINING_EXCERPT_SIZES = (2, 6)
CALIBRATION_EXCERPT_SIZES = (1, 3, 9, 27)
HOLDOUT_INTERVAL = 5

# Grid search values. Logits are scaled by sharpness * n / (n + patience) for a text of n subwords.
LOGIT_SCALE_GRID = 2.0 ** np.arange(-2, 4.1, 0.25)
LENGTH_SMOOTHING_GRID = (1, 10, 30, 100, 300, 1000)

# A text is out of distribution below this fraction of the median familiarity of the full holdout texts.
MIN_FAMILIARITY_RATIO = 0.75


@dataclass(frozen=True)
class Calibration:
    """Logit scaling parameters, and the minimum score and familiarity needed to accept a prediction."""

    sharpness: float = 1.0
    patience: float = 1.0
    least_score: float = 0.0
    least_familiarity: float = 0.0

    def probabilities(self, output: ModelOutput) -> np.ndarray:
        """Return calibrated probabilities with shape (texts, languages)."""
        scale = self.sharpness * output.n_subwords / (output.n_subwords + self.patience)
        return softmax(output.logits * scale[:, None])


def _classify(
    languages: list[str], model: SubwordModel, calibration: Calibration, texts: pa.Array
) -> pa.Array:
    output = model.read(texts)
    probs = calibration.probabilities(output)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    predictions = np.where(has_letter, probs.argmax(axis=1), len(languages))
    scores = probs.max(axis=1) * (predictions < len(languages))
    low_confidence = (scores == 0) | (scores < calibration.least_score)
    unknown_lang = output.familiarity < calibration.least_familiarity
    names = pa.array([*languages, UNDETERMINED]).take(predictions)
    return pa.StructArray.from_arrays(
        [names, scores, low_confidence | unknown_lang], ["lang", "score", "rejected"]
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained and calibrated language classifier. If ``languages`` is empty, every text is undetermined."""

    languages: list[str]
    model: SubwordModel
    calibration: Calibration

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

        Predictions depend only on the full ``text``, so duplicate rows get the same result. Texts that
        are null or have no letters are rejected as ``und`` with score 0. Ties go to the first language
        by name. Existing columns with these three names are overwritten; all others are unchanged.
        """
        classify = partial(_classify, self.languages, self.model, self.calibration)
        pred = build_prediction_column(
            docs.sparkSession, classify, "lang string, score double, rejected boolean"
        )
        columns = {
            "lang_pred": pred["lang"],
            "score": pred["score"],
            "rejected": pred["rejected"],
        }
        return docs.withColumns(columns)


def _augment_with_excerpts(
    texts: pa.Array, labels: np.ndarray, sizes: tuple[int, ...]
) -> tuple[pa.Array, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts, max_splits=max(sizes))
    excerpts = [pc.binary_join(pc.list_slice(tokens, 0, size), " ") for size in sizes]
    return pa.concat_arrays([texts, *excerpts]), np.tile(labels, len(sizes) + 1)


def _calibrate(
    model: SubwordModel, texts: pa.Array, labels: np.ndarray, precision: float
) -> Calibration:
    examples, y_true = _augment_with_excerpts(texts, labels, CALIBRATION_EXCERPT_SIZES)
    output = model.read(examples)
    # Smooth the targets as in Platt scaling; fewer examples give stronger smoothing.
    n_classes = output.logits.shape[1]
    targets = (np.eye(n_classes)[y_true] * len(y_true) + 1) / (len(y_true) + n_classes)

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            targets * np.log(Calibration(*params).probabilities(output) + 1e-300)
        ).sum()

    best_params = min(product(LOGIT_SCALE_GRID, LENGTH_SMOOTHING_GRID), key=log_loss)
    probs = Calibration(*best_params).probabilities(output)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    meets_precision = np.cumsum(
        (probs.argmax(axis=1) == y_true)[order]
    ) >= precision * np.arange(1, len(order) + 1)
    min_score = probs.max(axis=1)[order][meets_precision].min(initial=1.0)
    return Calibration(
        *best_params,
        min_score,
        MIN_FAMILIARITY_RATIO * np.median(output.familiarity[: len(texts)])
    )


def fit_language_identifier(
    docs: DataFrame,
    settings: SubwordSettings = LANGUAGE_SETTINGS,
    precision: float = 0.995,
) -> LanguageIdentifier:
    """Train on a sample of rows with ``text`` and non-null ``lang``, with its size bounded by ``settings``.

    ``doc_id`` is used only for sampling. The score threshold is chosen so that accepted holdout
    predictions have at least the given ``precision``.
    """
    labelled = docs.where("lang IS NOT NULL AND text <> ''")
    labels = labelled.select("doc_id", col("lang").cast("string").alias("label"))
    sample = draw_balanced_sample(select_texts(labelled), labels, settings)
    is_holdout = np.zeros(len(sample.labels), bool)
    for label in range(len(sample.classes)):
        is_holdout[
            np.flatnonzero(sample.labels == label)[
                HOLDOUT_INTERVAL - 1 :: HOLDOUT_INTERVAL
            ]
        ] = True
    train_data = _augment_with_excerpts(
        sample.texts.filter(~is_holdout),
        sample.labels[~is_holdout],
        TRAINING_EXCERPT_SIZES,
    )
    model = train(*train_data, max(1, len(sample.classes)), settings)
    if not is_holdout.any():
        return LanguageIdentifier(sample.classes, model, Calibration())
    calibration = _calibrate(
        model, sample.texts.filter(is_holdout), sample.labels[is_holdout], precision
    )
    return LanguageIdentifier(sample.classes, model, calibration)
