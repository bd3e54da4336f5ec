"""Train and apply an MLlib classifier on bag-of-words features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, array_max, col

from threadlens.functions.times import to_epoch_seconds

# Token appended to every text, so that a text without words still has a feature.
BIAS_TOKEN = "<text>"

# Number of feature hashing buckets. Every word is used and no vocabulary is stored, but collisions are possible.
HASHED_FEATURES = 1 << 17


def created_before(cutoff: datetime) -> Column:
    """Return whether a post predates `cutoff`. Splitting train and test data by time mirrors production use."""
    return col("created_utc") < to_epoch_seconds(cutoff)


def fit_classifier(
    examples: DataFrame, estimator: ProbabilisticClassifier, num_features: int
) -> PipelineModel | None:
    """Fit a pipeline that predicts `label` from the presence of `words`. Return None if there are no examples."""
    examples = _with_terms(examples.select("words", "label"))
    indexer = StringIndexer(
        inputCol="label", outputCol="_class", stringOrderType="alphabetAsc"
    ).fit(examples)
    (labels,) = indexer.labelsArray
    if not labels:
        return None
    stages = [
        HashingTF(
            inputCol="_terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        estimator.copy().setLabelCol("_class"),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=list(labels)
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(examples))


def classify(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Classify each row by its `words`, adding the `predicted` label and its probability as `confidence`."""
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(_with_terms(texts)).select(
        *texts.columns, "predicted", confidence
    )


def _with_terms(texts: DataFrame) -> DataFrame:
    return texts.withColumn("_terms", array_append("words", BIAS_TOKEN))
