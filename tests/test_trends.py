"""Splits of many songs' daily plays against splits of one song at a time."""

from __future__ import annotations

import numpy as np

from beatstar.operators import trends


def test_songs_split_together_as_alone():
    random = np.random.default_rng(4)
    changed = np.concatenate([random.poisson(1, (40, 30)), random.poisson(7, (40, 25))], axis=1)
    symmetric = np.array([[0] * 20 + [6] * 15 + [0] * 20, [9] * 27 + [0] + [9] * 27])
    counts = np.concatenate([random.poisson(0.2, (40, 55)), changed, symmetric])
    found = trends.stretches_of_all(counts)
    assert found == [trends.stretches(row) for row in counts]
    assert any(found)
    assert trends.stretches_of_all(np.array([[3], [0]])) == [[], []]
