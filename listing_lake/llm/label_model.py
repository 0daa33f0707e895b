"""Estimating labeler accuracy from inter-labeler agreement using expectation-maximisation.

Each labeler either abstains or votes correctly with its own probability, independently of the
others. Votes alone cannot distinguish a rare class from an inaccurate labeler, so the model assumes
a uniform class prior and that no labeler is worse than chance.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates" (1979).
"""

import numpy as np

from listing_lake.llm.logistic import sigmoid

# The prior on each labeler's accuracy, and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.5, 0.98)
_EM_ITERATIONS = 200


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being positive.

    Each row of ``votes`` is a pattern with one vote (1, 0 or -1) per labeler. ``counts`` holds the
    number of examples with each pattern.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_ITERATIONS):
        posterior = np.where(
            known_positive, 1, sigmoid(votes @ np.log(accuracy / (1 - accuracy)))
        )
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        accuracy = (correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracy = accuracy.clip(*_ACCURACY_RANGE)
    return accuracy, posterior
