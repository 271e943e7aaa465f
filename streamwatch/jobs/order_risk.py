"""Predict, at request time, the probability that a request goes unanswered."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, when

from streamwatch.jobs.order_pairs import (
    PAIRING_TIMEOUT_SECONDS,
    completions_within,
    requests_and_completions,
)
from streamwatch.workspace import materialize

_FIELDS = ("bank_no", "term_type", "money")
_FEATURE_COLUMNS = ("bank_no", "term_type", "magnitude", "size_class")
_NUM_HASH_FEATURES = 4096
_PRIOR_REQUESTS = 10.0


def labelled_requests(
    orders: DataFrame, within: int = PAIRING_TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per request (id and time) with its fields and the ``unanswered`` label.

    When duplicates of a request conflict, each field takes its minimum non-null value.
    """
    events = (
        requests_and_completions(orders, *_FIELDS)
        .groupBy("id", "state", "trade_time")
        .agg(*(F.min(field).alias(field) for field in _FIELDS))
    )
    return (
        completions_within(within)
        .first_answers(events)
        .select(
            "id",
            col("trade_time").alias("request_time"),
            *_FIELDS,
            col("answered_at").isNull().alias("unanswered"),
        )
    )


def _with_amount_features(requests: DataFrame) -> DataFrame:
    """Add the amount's log2 bucket as a numeric feature and, for non-linear effects, a categorical one."""
    log2_bucket = when(col("money") > 0, floor(log2(col("money") + 1)))
    return requests.withColumns(
        {
            "magnitude": log2_bucket / 4,
            "size_class": coalesce(log2_bucket.cast("string"), lit("")),
        }
    )


def _with_hashed_features(df: DataFrame) -> DataFrame:
    """Add hashed ``features``. Hashing needs no vocabulary, so null and unseen values have no effect."""
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(df)


def train_risk_model(requests: DataFrame, path: str) -> None:
    """Fit a logistic regression on bank, terminal type and amount, and save it to a new path.

    Requests with identical features are aggregated into one weighted example, so the training set
    size does not depend on traffic volume. One featureless example per label keeps the fit
    well-defined when the input is empty or contains only one class.
    """
    spark = requests.sparkSession
    pseudo_examples = spark.range(2, numPartitions=1).select(
        (col("id") == 1).alias("unanswered"), lit(1).alias("weight")
    )
    examples = (
        _with_amount_features(requests)
        .withColumn("weight", lit(1))
        .unionByName(pseudo_examples, allowMissingColumns=True)
        .groupBy(*_FEATURE_COLUMNS, col("unanswered").cast("double").alias("label"))
        .agg(F.sum("weight").alias("weight"))
    )
    examples = _with_hashed_features(materialize(examples, "risk-examples"))
    total_weight = examples.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_REQUESTS / total_weight,
        standardization=False,
        tol=1e-5,
    )
    estimator.fit(examples).save(path)


def score_requests(requests: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the probability of going unanswered, to batch or streaming requests."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_hashed_features(_with_amount_features(requests))
    )
    return scored.select(
        *requests.columns, vector_to_array(col("probability"))[1].alias("risk")
    )
