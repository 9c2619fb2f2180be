"""Tests for decision path traversal in saved trees."""

import numpy as np

from remitwatch.models.tree_paths import _depth, _FlatNodes


def test_traversal_stops_at_shallow_leaves_and_goes_left_at_split_threshold():
    children = np.array([[2, 1], [1, 1], [4, 3], [3, 3], [4, 4], [5, 5]])
    nodes = _FlatNodes(
        depths={root: _depth(children, root) for root in (0, 5)},
        input_number=np.array([0, 0, 1, 0, 0, 0]),
        cut=np.array([1.0, 0, 5, 0, 0, 0]),
        children=children,
        log_odds=np.array([0.0, -1, 2, 1, 4, 10]),
    )
    features = np.float32([[1, 9], [2, 5], [2, 6]])
    assert nodes.depths == {0: 2, 5: 0}
    assert nodes.log_odds_after(features, [1, 2]).tolist() == [
        [-1, 9],
        [1, 11],
        [4, 14],
    ]
    assert nodes.contributions(features).tolist() == [[-1, 0], [2, -1], [2, 2]]
