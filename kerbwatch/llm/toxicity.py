"""Score documents for toxicity with a subword classifier, which also catches misspelt insults."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.llm.classifying import build_prediction_column, draw_balanced_sample
from kerbwatch.llm.corpus import select_texts
from kerbwatch.llm.subwords import SubwordModel, SubwordSettings, softmax, train
from kerbwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOXICITY_SETTINGS = SubwordSettings(
    (3, 4, 5, 6, 7), sample_documents=3200, sample_bytes=8 * 2**20
)
TOXICITY_THRESHOLD = 0.3


def _predict_toxicity(model: SubwordModel, texts: pa.Array) -> pa.Array:
    return pa.array(softmax(model.read(texts).logits)[:, 1])


@dataclass(frozen=True)
class ToxicityScorer:
    """A trained toxicity model. Its only input is the full ``text`` column, with null treated as empty."""

    model: SubwordModel

    def _score(self, spark: SparkSession) -> Column:
        return build_prediction_column(
            spark, partial(_predict_toxicity, self.model), "double"
        )

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Existing columns with these names are overwritten. All rows and other columns are preserved.
        """
        scored = docs.withColumn("score", self._score(docs.sparkSession))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_clean(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.where(self._score(docs.sparkSession) < threshold)


def fit_toxicity_scorer(
    docs: DataFrame, labels: DataFrame, settings: SubwordSettings = TOXICITY_SETTINGS
) -> ToxicityScorer:
    """Train a scorer on a sample of the documents whose ``labels.toxic`` is 0 or 1.

    The sample is capped by ``settings`` and favours the minority class, so the bias is then corrected
    to the true class priors. If no labelled document is toxic, all scores are near 0; if all are, near 1.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).where("label IN (0, 1)")
    sample = draw_balanced_sample(select_texts(docs), valid_labels, settings)
    model = train(
        sample.texts, np.array(sample.classes, int)[sample.labels], 2, settings
    )
    prior_correction = np.log([1e-30, 1e-60])
    prior_correction[sample.classes] = np.log(
        sample.class_sizes / np.bincount(sample.labels)
    )
    return ToxicityScorer(replace(model, bias=model.bias + prior_correction))
