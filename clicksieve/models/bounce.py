"""Predict from a session's landing view whether it will bounce."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, least, lit, log10

from clicksieve.analytics.sessions import get_landing_views
from clicksieve.errors import EmptyInputError
from clicksieve.functions.dates import period_index, utc_midnight
from clicksieve.functions.parsing import finite_or_null
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import read_input

# Feature hashing fixes the model size regardless of the cardinality of traffic sources.
_NUM_FEATURES = 2**12
# The L2 penalty is expressed as a prior on each weight, so it weakens as the training set grows.
_PRIOR_PRECISION = 10.0
_MIN_PROBABILITY = 1e-6


def bounce_probabilities(views: DataFrame, train_before: dt.date) -> DataFrame:
    """Fit a logistic regression on sessions starting before `train_before` and score later ones.

    The features are the landing view's device, source, department, price band and time of day.
    """
    raw_features = ["device_type", "redirection_source", "department_name"]
    derived_features = {
        "price_band": floor(log10(finite_or_null(col("item_price")))),
        "part_of_day": period_index("event_timestamp", dt.timedelta(hours=6)) % 4,
    }
    features = [*raw_features, *derived_features]
    landing_views = get_landing_views(views, [*raw_features, "item_price"]).filter(
        col("event_timestamp").isNotNull()
    )
    session_features = landing_views.withColumns(derived_features).select(
        "session_id",
        (col("views") == 1).alias("bounced"),
        (col("event_timestamp") < utc_midnight(train_before)).alias("trains"),
        *features,
    )
    sessions = materialize(session_features, "sessions")

    training = sessions.filter("trains")
    if not (train_size := training.count()):
        raise EmptyInputError(f"No session landed before {train_before}")
    # Aggregate identical examples into weighted rows, so the solver iterates over far fewer.
    examples = training.groupBy(
        *features, col("bounced").cast("double").alias("label")
    ).count()
    hasher = FeatureHasher(
        numFeatures=_NUM_FEATURES,
        inputCols=features,
        categoricalCols=features,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / train_size,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(materialize(examples, "examples")))

    scored = model.transform(hasher.transform(sessions.filter(~col("trains"))))
    probability = greatest(vector_to_array("probability")[1], lit(_MIN_PROBABILITY))
    probability = least(probability, lit(1 - _MIN_PROBABILITY))
    return scored.select("session_id", "bounced", probability.alias("probability"))


def predict_bounce(
    spark: SparkSession, sf_dir: str, train_before: dt.date = dt.date(2025, 11, 9)
) -> DataFrame:
    """Run `bounce_probabilities` on production clicks, returning predictions and actual outcomes."""
    return bounce_probabilities(read_input(spark, sf_dir, "prod_clicks"), train_before)
