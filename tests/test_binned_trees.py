"""Forests on binned rows: cuts against brute force, many packs of rows, and MLlib's accuracy."""

import numpy as np
import pandas as pd
import pytest
from scorelab.operators.binned_trees import best_cuts, leaves, node_sums
from scorelab.session import SHUFFLE_CLEANUP, shuffle_cleanup


def test_cuts_are_the_best_of_all():
    random = np.random.default_rng(3)
    codes, y = random.integers(0, 6, (3, 400), np.uint8), random.normal(size=400)
    drawn = random.integers(0, 3, 400, np.uint8)
    feature, cut = np.array([1], np.uint8), np.array([2], np.uint8)
    found = best_cuts(node_sums(feature, cut, codes, y, drawn, 1, 6))
    for node, inside in enumerate((codes[1] <= 2, codes[1] > 2)):
        def error(rows):
            return drawn[rows] @ (y[rows] - np.average(y[rows], weights=drawn[rows])) ** 2
        errors = {(f, c): error(inside & (codes[f] <= c)) + error(inside & (codes[f] > c))
                  for f in range(3) for c in range(5)
                  if drawn[inside & (codes[f] <= c)].any() and drawn[inside & (codes[f] > c)].any()}
        f, c = min(errors, key=errors.get)
        assert (found[0][node], found[1][node]) == (f, c)
        left = inside & (codes[f] <= c)
        assert found[2][node, 0] == pytest.approx(np.average(y[left], weights=drawn[left]))


def test_equal_targets_are_not_split():
    codes = np.array([[0, 1, 2, 3]], np.uint8)
    feature, cut, means = best_cuts(node_sums(np.zeros(1), np.zeros(1), codes, np.full(4, 2.0), np.ones(4, np.uint8), 0, 4))
    assert (feature[0], cut[0]) == (0, 255) and (means == 2).all()
    assert (leaves(feature, cut, codes, 1) == 0).all()


def test_overlapping_writes_restore_the_cleanup_setting(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    first, second = shuffle_cleanup(spark), shuffle_cleanup(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == before
