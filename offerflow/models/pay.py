"""Annual pay estimation for offers with no stated salary, using ridge regression on log pay.

All stated amounts are used for training as is. To limit the influence of outliers such as zeros and typos, the
model is refitted with Huber weights, which downweight examples with large residuals in the first fit.
"""

import sys
from datetime import date
from math import log1p

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.models import features
from offerflow.operators.offers import deduplicate_offers
from offerflow.operators.salary import with_parsed_salary
from offerflow.sources.workspace import materialize

_CATEGORICAL_COLUMNS = (
    "plataforma",
    "provincia",
    "modalidad",
    "tipo_contrato",
    "tipo_jornada",
)

# Amounts to train on if no offer states its pay.
_FALLBACK_EUR = (20_000.0, 40_000.0)
# Downweight beyond this multiple of the median absolute residual (1.35 standard deviations for normal errors).
_OUTLIER_RESIDUAL_THRESHOLD = 2
_ONE_CENT = 0.01


def extract_features(scraped: DataFrame) -> DataFrame:
    """Return each offer with its ``tokens``, none derived from the salary, and its ``annual_eur`` if stated."""
    offers = with_parsed_salary(
        deduplicate_offers(
            scraped, "oferta_empleo", "empresa", "salario", *_CATEGORICAL_COLUMNS
        )
    )
    return offers.select(
        "offer_id",
        "first_seen",
        features.tokens(*_CATEGORICAL_COLUMNS),
        F.col("annual_eur").cast("double"),
    )


def train(offers: DataFrame, model_path: str) -> None:
    """Train on the offers from ``extract_features`` that state their pay, and save the model."""
    examples = offers.filter(F.col("annual_eur").isNotNull()).withColumn(
        "label", F.log1p("annual_eur")
    )
    fallback_labels = (
        [log1p(amount) for amount in _FALLBACK_EUR] if examples.isEmpty() else []
    )
    estimator = LinearRegression(solver="l-bfgs")
    abs_residual = F.abs(F.col("label") - F.col("prediction"))
    initial_predictions = features.predict(
        examples, features.fit(examples, estimator, fallback_labels)
    )
    (median_residual,) = initial_predictions.agg(
        F.approx_percentile(abs_residual, 0.5)
    ).first()
    huber_weight = (
        F.least(
            F.try_divide(
                F.lit(_OUTLIER_RESIDUAL_THRESHOLD * median_residual), abs_residual
            ),
            F.lit(1.0),
        )
        if median_residual
        else None
    )
    features.fit(initial_predictions, estimator, fallback_labels, huber_weight).save(
        model_path
    )


def score(offers: DataFrame, model_path: str) -> DataFrame:
    """Predict ``estimated_eur`` for each offer from ``extract_features`` using the saved model."""
    predictions = features.predict(offers, LinearRegressionModel.load(model_path))
    clipped_estimate = F.least(
        F.greatest(F.expm1("prediction"), F.lit(_ONE_CENT)), F.lit(sys.float_info.max)
    )
    return predictions.select("offer_id", clipped_estimate.alias("estimated_eur"))


def estimate_pay(scraped: DataFrame, cutoff_date: date, model_path: str) -> DataFrame:
    """Train on offers first seen before ``cutoff_date``, and score all offers outside the training set."""
    offers = materialize(extract_features(scraped), "pay-offers")
    is_before_cutoff = F.col("first_seen") < cutoff_date
    train(offers.filter(is_before_cutoff), model_path)
    return score(
        offers.filter(~is_before_cutoff | F.col("annual_eur").isNull()), model_path
    )
