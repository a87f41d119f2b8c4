"""Bag-of-tokens features for offers, and helpers for fitting linear models on them."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from offerflow.functions.text import (
    employer_form,
    fill_null_with_placeholder,
    strip,
    words,
)
from offerflow.schema import DOUBLE, STRING, struct_of
from offerflow.sources.tables import create_small_dataframe
from offerflow.sources.workspace import materialize

# Number of hashed features, regardless of data size. It bounds the coefficient vector that Spark broadcasts.
NUM_FEATURES = 1 << 16
# Training runs until the loss converges, and fails if it reaches this many iterations.
MAX_ITERATIONS = 10_000

_MIN_EXAMPLES_PER_TASK = 25_000

_EXAMPLE_SCHEMA = struct_of(tokens=ArrayType(STRING), label=DOUBLE, weight=DOUBLE)


def tokens(*categorical_cols: str) -> Column:
    """Build a token array from the title words, the employer and one token per categorical column."""
    values = {
        "empresa": employer_form("empresa"),
        **{name: fill_null_with_placeholder(strip(name)) for name in categorical_cols},
    }
    categorical_tokens = [
        F.concat(F.lit(f"{name}="), value) for name, value in values.items()
    ]
    return F.concat(words("oferta_empleo"), F.array(*categorical_tokens)).alias(
        "tokens"
    )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)


def fit(
    examples: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    prior_labels: Sequence[float],
    weight: Column | None = None,
    num_features: int = NUM_FEATURES,
) -> LinearRegressionModel | LogisticRegressionModel:
    """Fit ``estimator`` with a ridge penalty on ``tokens`` and ``label``, using ``weight`` as the sample weight.

    One synthetic example with no tokens is added for each of ``prior_labels``. This keeps every outcome possible
    and the model well defined, even with little or no training data.
    """
    priors = create_small_dataframe(
        examples.sparkSession,
        [([], float(label), 1.0) for label in prior_labels],
        _EXAMPLE_SCHEMA,
    )
    weight = F.lit(1.0) if weight is None else weight
    training_data = examples.select(
        "tokens", F.col("label").cast(DOUBLE), weight.alias("weight")
    ).unionByName(priors)
    hashed = materialize(
        _hash_features(training_data, num_features).drop("tokens"), "examples"
    )
    num_examples = hashed.count()
    # Without standardisation the penalty shrinks rare tokens the most, as they have the least supporting data.
    estimator = estimator.copy().setParams(
        regParam=1 / num_examples, standardization=False, maxIter=MAX_ITERATIONS
    )
    model = estimator.setWeightCol("weight").fit(
        hashed.coalesce(ceil(num_examples / _MIN_EXAMPLES_PER_TASK))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(f"the fit did not converge in {MAX_ITERATIONS} steps")
    return model


def predict(
    df: DataFrame, model: LinearRegressionModel | LogisticRegressionModel
) -> DataFrame:
    """Add the predictions of a model from ``fit`` to a DataFrame with a ``tokens`` column."""
    return model.transform(_hash_features(df, model.numFeatures))
