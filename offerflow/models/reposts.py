"""Short-term repost prediction for new offers, using logistic regression on their title and employer."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.functions.identity import fingerprint
from offerflow.models import features
from offerflow.operators.offers import deduplicate_offers
from offerflow.schema import OFFER_KEY
from offerflow.sources.workspace import materialize

HORIZON_DAYS = 14

_FEATURE_COLUMNS = ("oferta_empleo", "empresa", "plataforma")


def train(scraped: DataFrame, as_of_date: date, model_path: str) -> None:
    """Train on batches through ``as_of_date``, using only offers old enough for their label to be known by then."""
    offers = (
        scraped.filter(F.col("batch_date") <= as_of_date)
        .groupBy(*fingerprint(*OFFER_KEY), *_FEATURE_COLUMNS)
        .agg(F.sort_array(F.collect_set("batch_date")).alias("days"))
    )
    first_seen = F.get("days", 0)
    second_seen = F.get("days", 1)
    is_reposted = F.coalesce(
        F.datediff(second_seen, first_seen) <= HORIZON_DAYS, F.lit(False)
    )
    eligible_offers = offers.filter(
        first_seen <= as_of_date - timedelta(days=HORIZON_DAYS)
    )
    examples = materialize(
        eligible_offers.select(
            features.tokens("plataforma"), is_reposted.alias("label")
        ),
        "repost-offers",
    )
    features.fit(examples, LogisticRegression(), (0, 1)).save(model_path)


def score(scraped: DataFrame, cutoff_date: date, model_path: str) -> DataFrame:
    """Predict ``repost_chance`` for each offer first seen on or after ``cutoff_date``, from its own text fields only."""
    new_offers = deduplicate_offers(scraped, *_FEATURE_COLUMNS).filter(
        F.col("first_seen") >= cutoff_date
    )
    offer_features = new_offers.select(
        "offer_id", "first_seen", features.tokens("plataforma")
    )
    predictions = features.predict(
        offer_features, LogisticRegressionModel.load(model_path)
    )
    return predictions.select(
        "offer_id",
        "first_seen",
        vector_to_array("probability")[1].alias("repost_chance"),
    )


def predict_repost_probability(
    scraped: DataFrame, cutoff_date: date, model_path: str
) -> DataFrame:
    """Train on data available before ``cutoff_date``, and score the offers first seen on or after it."""
    train(scraped, cutoff_date - timedelta(days=1), model_path)
    return score(scraped, cutoff_date, model_path)
