"""Weak supervision for text quality: heuristic labelling functions and a label model.

The label model follows Dawid and Skene (1979). Each document has a latent class, good or bad, and
non-abstaining votes are conditionally independent given that class. Expectation-maximisation
estimates the labelling functions' accuracies from their agreements and disagreements alone.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors and their strength as a pseudo-count of documents. They assume most documents are good, and
# that a labelling function accepts nearly all good documents but detects only some bad ones.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_DOCUMENTS = 10
_MAX_STEPS, _TOLERANCE = 200, 1e-9


@dataclass(frozen=True)
class LabellingFunction:
    """Vote GOOD if a metric is within bounds and BAD otherwise; abstain below `min_words`."""

    measure: str
    lowest: float = -math.inf
    highest: float = math.inf
    min_words: int = 1

    def votes(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        values = metrics[self.measure]
        labels = np.where((self.lowest <= values) & (values <= self.highest), GOOD, BAD)
        return np.where(metrics["words"] < self.min_words, ABSTAIN, labels).astype(
            np.int8
        )


# Most low-quality text fails several of these checks; the label model learns from that overlap.
LABELLING_FUNCTIONS = (
    LabellingFunction("words", lowest=4),
    LabellingFunction("word_length", lowest=3, highest=10, min_words=5),
    LabellingFunction("sentence_words", lowest=2, highest=60, min_words=10),
    LabellingFunction("letter_share", lowest=0.85, min_words=3),
    LabellingFunction("capital_share", highest=0.5, min_words=3),
    LabellingFunction("digit_share", highest=0.5),
    LabellingFunction("symbols_per_word", highest=0.1),
    LabellingFunction("exclamations_per_word", highest=0.3, min_words=3),
    LabellingFunction("stray_mark_share", highest=0.2, min_words=3),
    LabellingFunction("stutter_share", highest=0.3, min_words=5),
    LabellingFunction("repeated_phrase_share", highest=0.4, min_words=10),
    LabellingFunction("repeated_line_share", highest=0.4, min_words=10),
    LabellingFunction("vocabulary", lowest=0.75, min_words=10),
)


def build_label_matrix(
    labellers: Sequence[LabellingFunction], metrics: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return a matrix of votes with one row per document and one column per labelling function."""
    return np.stack([labeller.votes(metrics) for labeller in labellers], axis=1)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the class prior and each labelling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
        """Fit the model with EM, weighting each row of votes by its document count."""
        p_good = 0.25 ** np.sum(votes == BAD, axis=1)
        for _ in range(_MAX_STEPS):
            good_counts = doc_counts * p_good
            bad_counts = doc_counts * (1 - p_good)
            voted = votes != ABSTAIN
            model = cls(
                _smoothed_rate(good_counts.sum(), doc_counts.sum(), _PRIOR_GOOD_SHARE),
                _smoothed_rate(
                    good_counts @ (votes == GOOD), good_counts @ voted, _PRIOR_ON_GOOD
                ),
                _smoothed_rate(
                    bad_counts @ (votes == BAD), bad_counts @ voted, _PRIOR_ON_BAD
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=_TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return sigmoid(
            math.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
            + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _smoothed_rate(successes, trials, prior: float):
    return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)
