"""Dirichlet shares given a least size of every site."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.operators.sampling import dirichlet_counts


def rejected(counts, k, alpha, min_rows, rng):
    """Plain draws of two sites, repeated until they fit."""
    while True:
        given, n = np.zeros((len(counts), k), int), sum(counts)
        for row, count in zip(given, counts):
            share = np.where(given.sum(0) < n / k, rng.dirichlet([alpha] * k), 0)
            row[0] = np.rint(share[0] / share.sum() * count)
            row[1] = count - row[0]
        if given.sum(0).min() >= min_rows:
            return given


@pytest.mark.parametrize("tries", [200, 0])
def test_shares_follow_the_conditional_distribution(tries):
    counts, k, alpha, least = [30, 20], 2, 0.8, 15
    rng = np.random.default_rng(1)
    got = np.array([dirichlet_counts(counts, k, alpha, least, rng, tries) for _ in range(700)])
    want = np.array([rejected(counts, k, alpha, least, rng) for _ in range(3000)])
    for label in range(2):
        edges = np.quantile(want[:, label, 0], [0.1, 0.25, 0.5, 0.75, 0.9])
        shares = [np.searchsorted(np.sort(x[:, label, 0]), edges, "right") / len(x) for x in (got, want)]
        assert np.abs(shares[0] - shares[1]).max() < 0.07


@pytest.mark.parametrize("counts, k, least", [([7, 3], 10, 1), ([100], 3, 33), ([5, 5, 5], 5, 3), ([1000, 1], 7, 140), ([4], 1, 4), ([0, 9], 3, 3), ([], 3, 0)])
def test_every_feasible_input_gives_a_result(counts, k, least):
    for seed in range(20):
        given = dirichlet_counts(counts, k, 0.3, least, np.random.default_rng(seed))
        assert given.sum(axis=1).tolist() == counts and (given.sum(axis=0) >= least).all() and (given >= 0).all()
        full = np.cumsum(given, axis=0)[:-1] >= sum(counts) / k
        assert (given[1:][full] == 0).all()


def test_too_few_rows_are_an_error():
    with pytest.raises(ValueError):
        dirichlet_counts([5, 4], 2, 0.8, 5, np.random.default_rng(0))
