"""Classify jobs as on-site, hybrid or remote using logistic regression on the title and employer.

The province is excluded to avoid label leakage: boards blank it for remote jobs only when they also state the mode.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.functions.fields import REMOTE
from offerflow.models import features
from offerflow.operators.offers import deduplicate_offers
from offerflow.sources.workspace import materialize

# The work modes, as boards spell them.
WORK_MODES = ["Presencial", "Híbrido", REMOTE]


def extract_features(scraped: DataFrame) -> DataFrame:
    """Return one row per offer with its ``tokens`` and ``label``, the index of its work mode or null if unstated."""
    label = (
        F.nullif(F.array_position(F.lit(WORK_MODES), F.col("modalidad")), F.lit(0)) - 1
    )
    offers = deduplicate_offers(scraped, "oferta_empleo", "empresa", "modalidad")
    return offers.select(
        "offer_id", "first_seen", features.tokens(), label.alias("label")
    )


def train(offers: DataFrame, path: str) -> None:
    """Train on the featurized offers that have a label, and save the model."""
    labelled = offers.filter(F.col("label").isNotNull())
    features.fit(
        labelled, LogisticRegression(family="multinomial"), range(len(WORK_MODES))
    ).save(path)


def score(offers: DataFrame, path: str) -> DataFrame:
    """Predict ``estimated_mode`` for each featurized offer using the saved model."""
    mode = F.get(F.lit(WORK_MODES), F.col("prediction").cast("int"))
    predictions = features.predict(offers, LogisticRegressionModel.load(path))
    return predictions.select("offer_id", mode.alias("estimated_mode"))


def estimate_work_mode(scraped: DataFrame, train_cutoff: date, path: str) -> DataFrame:
    """Train on offers first seen before ``train_cutoff``, and score all offers not used in training."""
    offers = materialize(extract_features(scraped), "mode-offers")
    is_before_cutoff = F.col("first_seen") < train_cutoff
    train(offers.filter(is_before_cutoff), path)
    return score(offers.filter(~is_before_cutoff | F.col("label").isNull()), path)
