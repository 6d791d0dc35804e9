"""Estimate the accuracy of labelling rules without ground truth (Dawid and Skene, 1979).

Votes are assumed conditionally independent given a document's true class, good or bad.
Expectation-maximisation (EM) needs only the count of each vote pattern, so Spark aggregates those
once over all rows and the iterations run on a table of at most 3^rules entries.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Pseudo-count of the priors, in documents. Prevents a tiny corpus from overriding them.
PRIOR_WEIGHT = 20
# Accuracy caps. Without them, a single vote would approach a veto as the corpus grows.
MAX_ON_GOOD, MAX_ON_BAD = 0.99, 0.9
TOLERANCE = 1e-6

Votes = tuple[int, ...]


@dataclass(frozen=True)
class RuleAccuracy:
    """A rule's accuracy on good and on bad documents, excluding abstentions.

    The defaults assume a rule rarely flags a good document and detects only some kinds of bad ones.
    """

    on_good: float = 0.95
    on_bad: float = 0.5

    def evidence(self, vote: int) -> float:
        """Return a vote's log-likelihood ratio for good. Rules worse than chance are ignored."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


@dataclass(frozen=True)
class LabelModel:
    accuracies: tuple[RuleAccuracy, ...]
    good_share: float = 0.8

    def chance_good(self, votes: Votes) -> float:
        evidence = sum(
            rule.evidence(vote) for rule, vote in zip(self.accuracies, votes)
        )
        return 1 / (1 + math.exp(-self._prior_odds() - evidence))

    def posterior(self, votes: Column) -> Column:
        """Compute ``chance_good`` for an array column with one vote per rule."""
        log_odds = lit(self._prior_odds())
        for index, rule in enumerate(self.accuracies):
            vote = votes[index]
            log_odds += (
                when(vote == GOOD, rule.evidence(GOOD))
                .when(vote == BAD, rule.evidence(BAD))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def fit(pattern_counts: Mapping[Votes, int], rules: int) -> LabelModel:
    """Fit a label model by EM, stopping when the mean posterior change is within ``TOLERANCE``."""
    pattern_counts = dict(sorted(pattern_counts.items()))
    prior = LabelModel((RuleAccuracy(),) * rules)
    model, good_counts = prior, dict.fromkeys(pattern_counts, math.inf)
    while True:
        previous, good_counts = good_counts, {
            votes: n * model.chance_good(votes) for votes, n in pattern_counts.items()
        }
        delta = sum(
            abs(good_counts[votes] - previous[votes]) for votes in pattern_counts
        )
        if delta <= TOLERANCE * sum(pattern_counts.values()):
            return model
        bad_counts = {
            votes: n - good_counts[votes] for votes, n in pattern_counts.items()
        }
        accuracies = (
            RuleAccuracy(
                min(
                    _estimate_rule_accuracy(good_counts, index, GOOD, rule.on_good),
                    MAX_ON_GOOD,
                ),
                min(
                    _estimate_rule_accuracy(bad_counts, index, BAD, rule.on_bad),
                    MAX_ON_BAD,
                ),
            )
            for index, rule in enumerate(prior.accuracies)
        )
        good_share = _smoothed_ratio(
            sum(good_counts.values()), sum(pattern_counts.values()), prior.good_share
        )
        model = LabelModel(tuple(accuracies), good_share)


def _estimate_rule_accuracy(
    counts: Mapping[Votes, float], rule_index: int, label: int, prior: float
) -> float:
    """Return a rule's smoothed accuracy on documents of class ``label``, excluding abstentions."""
    correct = sum(n for votes, n in counts.items() if votes[rule_index] == label)
    total = sum(n for votes, n in counts.items() if votes[rule_index] != ABSTAIN)
    return _smoothed_ratio(correct, total, prior)


def _smoothed_ratio(count: float, total: float, prior: float) -> float:
    return (count + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT)
