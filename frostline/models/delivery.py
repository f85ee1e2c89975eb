"""The autoencoder that computes anomaly scores for orders."""

from pyspark.sql import DataFrame

from frostline.models.autoencoder import Autoencoder
from frostline.models.components import PrincipalComponents
from frostline.models.training import aggregate_examples
from frostline.operators.orders import ORDER_FEATURES, complete
from frostline.sources.storage import materialize

DELIVERY_MODEL = "delivery"
MAX_HIDDEN_UNITS = 3


def load_delivery_model(weights: DataFrame) -> Autoencoder:
    """Load the delivery model from a ``model_weights`` table."""
    return Autoencoder.load(weights, DELIVERY_MODEL, ORDER_FEATURES, MAX_HIDDEN_UNITS)


def build_delivery_examples(order_features: DataFrame) -> DataFrame:
    """Count complete orders by feature values. The features have low cardinality, so the result is always small."""
    return aggregate_examples(complete(order_features), ORDER_FEATURES)


def train_delivery_model(
    order_features: DataFrame, hidden_units: int = 2
) -> Autoencoder | None:
    """Train a new model with PCA initialization, or return ``None`` if there are no complete orders."""
    examples = materialize(build_delivery_examples(order_features))
    if examples.isEmpty():
        return None
    pca = PrincipalComponents.fit(examples, ORDER_FEATURES, hidden_units)
    # Halve the component vectors to keep the scaled orders in the linear region of tanh.
    return Autoencoder.projecting(
        ORDER_FEATURES, pca.scale, pca.mean, pca.directions / 2
    ).trained_on(examples)
