"""Weakly supervised PII span classifier, trained on labeler votes without manual annotations.

Spark counts each feature combination across the corpus. Training needs only this aggregate, whose size is bounded.
Expectation-maximization (EM) estimates how often each labeler fires on PII and non-PII spans, which gives every
combination a probability. A logistic regression is then trained on these soft labels, using the votes plus auxiliary
features that no labeler uses.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.logistic import fit_logistic, sigmoid
from frostline.llm.pii_labelers import (
    FEATURES,
    RECOGNIZERS,
    AUXILIARY_FEATURES,
    NEGATIVE_LABELERS,
    POSITIVE_LABELERS,
)

LABELERS = (*POSITIVE_LABELERS, *NEGATIVE_LABELERS)

# The prior strength is a fixed pseudocount plus a fraction of the observed spans. If it became negligible on a large
# corpus, the two classes could drift toward arbitrary clusters, even when the corpus contains no PII.
PRIOR_SPANS = 30
PRIOR_SHARE = 0.1
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The fraction of spans that are PII, and the firing rate of each of the ``LABELERS`` on PII and non-PII spans."""

    share: float
    on_personal: np.ndarray
    on_other: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of PII given the votes, assuming conditionally independent labelers."""
        fired_log_ratio = np.log(self.on_personal / self.on_other)
        abstained_log_ratio = np.log((1 - self.on_personal) / (1 - self.on_other))
        return sigmoid(
            np.log(self.share / (1 - self.share))
            + votes @ fired_log_ratio
            + (1 - votes) @ abstained_log_ratio
        )


# Under the prior, a span needs two positive votes to be classified as PII, and one more to offset a negative vote.
PRIOR = LabelModel(
    share=0.15,
    on_personal=np.array(
        [0.55] * len(POSITIVE_LABELERS) + [0.02] * len(NEGATIVE_LABELERS)
    ),
    on_other=np.array(
        [0.08] * len(POSITIVE_LABELERS) + [0.25] * len(NEGATIVE_LABELERS)
    ),
)


@dataclass(frozen=True)
class SpanModel:
    """The label model and classifier weights (intercept first) for each of the ``RECOGNIZERS``."""

    reliabilities: tuple[LabelModel, ...]
    weights: tuple[np.ndarray, ...]

    def probability(self, candidate: Column) -> Column:
        """Return the predicted probability that a candidate is PII."""
        weights = F.array(
            *(F.lit(recognizer_weights.tolist()) for recognizer_weights in self.weights)
        )[candidate["finder"]]
        terms = F.transform(
            candidate["features"],
            lambda feature, i: feature.cast("double") * weights[i + 1],
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, weights[0], lambda total, term: total + term))
        )


def fit_span_model(candidates_df: DataFrame) -> SpanModel:
    """Fit a span model on all candidates, given as rows with ``finder``, ``certain`` and ``features`` columns."""
    feature_counts = sorted(
        candidates_df.groupBy("finder", "certain", "features")
        .agg(F.count("*").alias("spans"))
        .collect()
    )
    fitted_models = []
    for recognizer_index in range(len(RECOGNIZERS)):
        rows = [
            [row.spans, row.certain, *row.features]
            for row in feature_counts
            if row.finder == recognizer_index
        ]
        counts, certain, features = np.hsplit(
            np.array(rows, float).reshape(-1, 2 + len(FEATURES)), [1, 2]
        )
        label_model, labels = estimate_reliabilities(
            features[:, : len(LABELERS)], counts.ravel(), certain.ravel()
        )
        fitted_models.append(
            (
                label_model,
                _train_classifier(label_model, features, labels, counts.ravel()),
            )
        )
    return SpanModel(*zip(*fitted_models))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, certain: np.ndarray
) -> tuple[LabelModel, np.ndarray]:
    """Run EM on rows of votes weighted by ``counts``. Return the fitted label model and each row's soft label."""
    prior_strength = _prior_strength(counts)

    def smooth_rate(
        successes: np.ndarray, trials: float, prior: np.ndarray
    ) -> np.ndarray:
        return (successes + prior_strength * prior) / (trials + prior_strength)

    model = PRIOR
    labels = _compute_soft_labels(PRIOR, votes, certain)
    for _ in range(_MAX_ITERATIONS):
        pii_counts = counts * labels
        non_pii_counts = counts * (1 - labels)
        model = LabelModel(
            smooth_rate(pii_counts.sum(), counts.sum(), PRIOR.share),
            smooth_rate(pii_counts @ votes, pii_counts.sum(), PRIOR.on_personal),
            smooth_rate(non_pii_counts @ votes, non_pii_counts.sum(), PRIOR.on_other),
        )
        previous_labels = labels
        labels = _compute_soft_labels(model, votes, certain)
        if np.allclose(previous_labels, labels, rtol=0, atol=1e-8):
            break
    return model, labels


def _compute_soft_labels(
    model: LabelModel, votes: np.ndarray, certain: np.ndarray | bool = False
) -> np.ndarray:
    """Return posteriors, anchoring the classes with 1 for ``certain`` spans and 0 for others with no positive vote."""
    return np.where(
        certain,
        1.0,
        model.posterior(votes) * votes[:, : len(POSITIVE_LABELERS)].any(axis=1),
    )


def _train_classifier(
    model: LabelModel, features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the classifier on the count-weighted rows plus a synthetic, soft-labeled row for every vote combination.

    The synthetic rows cover combinations missing from the corpus. Auxiliary features are mean-centered, so a feature
    that is constant across all spans gets zero weight.
    """
    votes = np.array(list(product((0.0, 1.0), repeat=len(LABELERS))))
    auxiliary_means = (
        np.isin(FEATURES, AUXILIARY_FEATURES)
        * (counts @ features)
        / max(counts.sum(), 1)
    )
    design_matrix = np.vstack(
        [
            features - auxiliary_means,
            np.pad(votes, ((0, 0), (0, len(AUXILIARY_FEATURES)))),
        ]
    )
    targets = np.concatenate([labels, _compute_soft_labels(model, votes)])
    sample_weights = np.append(
        counts, np.full(len(votes), _prior_strength(counts) / len(votes))
    )
    intercept, *weights = fit_logistic(
        np.insert(design_matrix, 0, 1.0, axis=1),
        targets,
        sample_weights / sample_weights.sum(),
        penalty=1e-4,
    )
    return np.array([intercept - auxiliary_means @ weights, *weights])


def _prior_strength(counts: np.ndarray) -> float:
    return PRIOR_SPANS + PRIOR_SHARE * counts.sum()
