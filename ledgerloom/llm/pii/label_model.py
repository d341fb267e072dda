"""Label model that learns labeler reliability from agreement alone (Dawid and Skene, 1979; Ratner et al., 2016)."""

import numpy as np

from ledgerloom.llm.logistic import sigmoid

_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
# Assume labelers are better than chance, which makes the two classes identifiable, and that none is perfect.
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_EM_ITERATIONS = 500


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the probability that each labeler's vote is correct, using expectation-maximisation.

    ``votes`` has one row of 1, 0 (abstain) and -1 per distinct vote pattern, and ``counts`` holds the number of
    spans with each pattern. A labeler whose votes never overlap with another's keeps the prior reliability.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    # Ignore single-vote patterns: they carry no information about reliability and would only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_MAX_EM_ITERATIONS):
        posterior = compute_posterior(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities


def compute_posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability of PII for each row of votes, assuming the votes are independent."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
