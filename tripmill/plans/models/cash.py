"""Estimate the probability that a trip was paid in cash, using features known before payment."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, rint, when

from tripmill.session import checkpointed

log = logging.getLogger(__name__)

_CARD, _CASH = 1, 2

# Prior stddev of a zone's, vendor's or tariff's effect on the log-odds. It sets the L2 penalty,
# which shrinks rare categories towards the mean and weakens as the training data grows.
_PRIOR_STDDEV = 0.3


def train_cash_model(trips: DataFrame) -> PipelineModel | None:
    """Fit a cash vs. card logistic regression, or return None if no trip used either method."""
    features = _feature_columns()
    # Aggregate identical examples into weighted rows so solver cost does not grow with the data.
    train_df = checkpointed(
        trips.filter(col("payment_type").isin(_CARD, _CASH))
        .groupBy(
            (col("payment_type") == _CASH).cast("double").alias("label"),
            *[value.alias(name) for name, value in features.items()],
        )
        .count()
    )
    trip_count = train_df.agg(F.sum("count")).first()[0]
    if not trip_count:
        log.warning("There are no card or cash trips to learn from.")
        return None
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / (_PRIOR_STDDEV**2 * trip_count),
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def with_cash_probability(trips: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``cash_probability``, which is 0.5 if there is no model. Null features are ignored."""
    if model is None:
        return trips.withColumn("cash_probability", lit(0.5))
    scored = model.transform(trips.withColumns(_feature_columns()))
    cash_probability = vector_to_array("probability")[1]
    return scored.select(*trips.columns, cash_probability.alias("cash_probability"))


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by column name.

    String features are categorical. Numeric features are centered on a typical trip and clipped to
    limit the effect of data entry errors.
    """

    def clip(value: Column, lower: float, upper: float) -> Column:
        return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))

    return {
        "_pickup_zone": col("pulocationid").cast("string"),
        "_vendor": col("vendorid").cast("string"),
        "_tariff": col("ratecodeid").try_cast("bigint").cast("string"),
        "_further_riders": clip(col("passenger_count"), 0.0, 9.0) - 1,
        "_log_fare": rint(4 * F.log(clip(F.abs("fare_amount"), 1.0, 200.0) / 15)) / 4,
    }
