"""Estimate how reliable voting rules are, without any labels.

Each rule votes good or bad on a row, or abstains.  Whether a row is good is
unknown, and rows can be bad in unrelated ways, each of which only some rules
notice.  So the model has one class of good rows and, for every rule, one class
of rows that are bad in the way this rule looks for.  Expectation-maximisation
finds the shares of the classes, and the rates at which each rule votes good or
bad on each class, that explain best how the votes occur together.  From them
follow the accuracy of each rule and the probability that a row is good.  A rule
that abstains says nothing about a row.

Votes alone can't tell a rule that finds its own kind of bad rows from one that
accuses rows at random, except by the rows that are bad in another way: the first
leaves them alone, the second accuses them as often as any.  So a rule is taken to
accuse good rows as often as those that the rule it has least in common with finds
bad, and a rule that does so often is outvoted by the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, GOOD, ABSTAIN = 0, 1, 2
#: How often a rule that nothing speaks against may accuse good rows.
MOST_FALSE_ALARMS = 0.01
_ROUNDS = 200
#: Weight of the starting rates against what is seen, as a share of all rows.
_PRIOR_SHARE = 0.002
#: Weight, in rows, of how often a rule accuses rows alone in its false alarms.
_PRIOR_ROWS = 20


@dataclass(frozen=True)
class LabelModel:
    """``rates[cls, rule, vote]`` and ``shares[cls]``; class 0 is the good one."""

    rules: tuple[str, ...]
    rates: np.ndarray
    shares: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """How often each rule is right when it doesn't abstain."""
        joint = self.rates * self.shares[:, None, None]
        right = joint[0, :, GOOD] + joint[1:, :, BAD].sum(axis=0)
        return dict(zip(self.rules, (right / joint.sum(axis=(0, 2))).tolist(), strict=True))

    def probability(self) -> Column:
        """The probability that a row is good, over columns with its votes."""
        against = []
        for share, rates in zip(self.shares[1:], self.rates[1:], strict=True):
            odds = np.log(rates / self.rates[0])
            votes = [F.when(F.col(rule) == BAD, float(of[BAD])).when(F.col(rule) == GOOD, float(of[GOOD]))
                     .otherwise(0.0) for rule, of in zip(self.rules, odds, strict=True)]
            against.append(F.exp(reduce(add, votes, F.lit(float(np.log(share / self.shares[0]))))))
        return 1 / (1 + reduce(add, against))


def false_alarms(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each rule accuses rows that are not bad in the way it looks for."""
    bad = (patterns == BAD).astype(float)
    voted = (patterns != ABSTAIN).astype(float)
    alone = (bad.sum(axis=1, keepdims=True) - bad) == 0
    by_itself = counts @ (bad * alone) / np.maximum(counts @ (voted * alone), 1)
    # Row s, column r: the share of the rows accused by s that r accuses too.
    both, either = (bad * counts[:, None]).T @ bad, (bad * counts[:, None]).T @ voted
    shared = (both + _PRIOR_ROWS * by_itself) / (either + _PRIOR_ROWS)
    np.fill_diagonal(shared, np.inf)
    return np.minimum(shared.min(axis=0, initial=np.inf), by_itself)


def fit_label_model(votes: DataFrame, rules: list[str]) -> LabelModel:
    """Fit the model to all rows of ``votes``, whose columns ``rules`` hold
    ``BAD``, ``GOOD`` or ``ABSTAIN``.

    The rows are counted by their pattern of votes, of which there are at most
    ``3 ** len(rules)``, so the estimation works on a small table.  Without
    rows the rates stay at their starting values.
    """
    found = votes.groupBy(*rules).count().collect()
    patterns = np.array([[r[rule] for rule in rules] for r in found], int).reshape(-1, len(rules))
    counts = np.array([r["count"] for r in found], float)
    seen = np.eye(3)[patterns][:, :, :ABSTAIN]
    total = max(counts.sum(), 1.0)

    trust = np.full((1 + len(rules), len(rules), 2), [0.25, 0.75])
    least = np.maximum(false_alarms(patterns, counts), MOST_FALSE_ALARMS / 10)
    most = np.maximum(least, MOST_FALSE_ALARMS)
    trust[0] = np.stack([most / 2 + least / 2, 1 - most / 2 - least / 2], axis=1)
    trust[1 + np.arange(len(rules)), np.arange(len(rules))] = [0.95, 0.05]
    shares = np.array([0.8, *np.full(len(rules), 0.2 / len(rules))])
    rates = trust
    before = np.inf
    for _ in range(_ROUNDS if len(found) else 0):
        fit = np.einsum("prv,crv->pc", seen, np.log(rates)) + np.log(shares)
        top = fit.max(axis=1, keepdims=True)
        weight = np.exp(fit - top)
        likelihood = float(counts @ (np.log(weight.sum(axis=1)) + top[:, 0]))
        weight *= (counts / weight.sum(axis=1))[:, None]
        sums = np.einsum("pc,prv->crv", weight, seen) + _PRIOR_SHARE * total * trust
        rates = sums / sums.sum(axis=2)[:, :, None]
        rates[0, :, BAD] = np.clip(rates[0, :, BAD], least, most)
        rates[0, :, GOOD] = 1 - rates[0, :, BAD]
        shares = (weight.sum(axis=0) + _PRIOR_SHARE * total) / (total * (1 + _PRIOR_SHARE * len(shares)))
        if abs(likelihood - before) < 1e-7 * total:
            break
        before = likelihood
    return LabelModel(tuple(rules), rates, shares)
