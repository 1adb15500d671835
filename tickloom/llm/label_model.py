"""Weak supervision: estimate labeling rule accuracies without ground truth (Dawid and Skene, 1979).

Each row has a latent class, good or bad, and the rules are conditionally independent given that class. Each rule
has one accuracy per class. Abstentions carry no information.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
# Caps the vote pattern counts, the only data collected to the driver, at 3 ** 12 rows.
MAX_RULES = 12
# Priors and their strength as a pseudo-count of rows. Each rule targets one kind of defect, so it passes nearly
# all good rows but catches only some of the bad ones.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_ROWS = 20
_MAX_STEPS, _TOLERANCE = 500, 1e-9

VotePattern = tuple[Sequence[int], int]


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters: the fraction of good rows and each rule's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @cached_property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @cached_property
    def _evidence(self) -> list[dict[int, float]]:
        """Log-likelihood ratio per rule and vote. Rules no better than chance are ignored rather than inverted."""
        return [
            {
                GOOD: max(0.0, math.log(tpr / (1 - tnr))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - tpr) / tnr)),
            }
            for tpr, tnr in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a row with these votes is good."""
        log_odds = self._prior_log_odds + sum(
            evidence[vote] for evidence, vote in zip(self._evidence, votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def probability_column(self, votes: Column) -> Column:
        """Return ``probability`` as a column expression over an array of votes."""
        log_odds = F.lit(self._prior_log_odds)
        for rule, evidence in enumerate(self._evidence):
            log_odds += (
                F.when(votes[rule] == GOOD, evidence[GOOD])
                .when(votes[rule] == BAD, evidence[BAD])
                .otherwise(0)
            )
        return 1 / (1 + F.exp(-log_odds))


def _smoothed_rate(successes: float, total: float, prior: float) -> float:
    return (successes + prior * _PRIOR_ROWS) / (total + _PRIOR_ROWS)


def _em_step(model: LabelModel, patterns: Sequence[VotePattern]) -> LabelModel:
    """Run one expectation-maximisation (EM) iteration."""
    good_counts = [count * model.probability(votes) for votes, count in patterns]
    bad_counts = [
        count - good_count for (_, count), good_count in zip(patterns, good_counts)
    ]

    def estimate_accuracy(
        rule: int, expected_counts: list[float], correct_vote: int, prior: float
    ) -> float:
        vote_counts = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        for (votes, _), count in zip(patterns, expected_counts):
            vote_counts[votes[rule]] += count
        return _smoothed_rate(
            vote_counts[correct_vote], vote_counts[GOOD] + vote_counts[BAD], prior
        )

    rules = range(len(model.accuracy_on_good))
    return LabelModel(
        _smoothed_rate(
            sum(good_counts), sum(count for _, count in patterns), _PRIOR_GOOD_SHARE
        ),
        tuple(
            estimate_accuracy(rule, good_counts, GOOD, _PRIOR_ACCURACY_ON_GOOD)
            for rule in rules
        ),
        tuple(
            estimate_accuracy(rule, bad_counts, BAD, _PRIOR_ACCURACY_ON_BAD)
            for rule in rules
        ),
    )


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad


def fit_label_model(votes_df: DataFrame, num_rules: int) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` array column. Empty input returns the priors.

    Vote pattern counts are sufficient statistics, so a single aggregation serves every EM iteration.
    """
    if num_rules > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        (_PRIOR_ACCURACY_ON_GOOD,) * num_rules,
        (_PRIOR_ACCURACY_ON_BAD,) * num_rules,
    )
    for _ in range(_MAX_STEPS):
        previous, model = model, _em_step(model, patterns)
        if (
            math.dist(_flatten_parameters(previous), _flatten_parameters(model))
            < _TOLERANCE
        ):
            break
    return model
