import numpy as np
import pytest

from stintwise.models import trees


def generate_random_forest(rng, n_trees, max_depth):
    """Generate unbalanced trees over two numeric features and one categorical feature."""
    records = []

    def build_subtree(depth):
        node_id = len(records)
        feature_index = rng.integers(3)
        low = rng.integers(6) - 0.5
        records.append((0, np.inf, np.inf, node_id, node_id))
        if depth < max_depth and rng.random() < 0.85:
            records[node_id] = (
                feature_index,
                low,
                low + 1 if feature_index == 2 else np.inf,
                build_subtree(depth + 1),
                build_subtree(depth + 1),
            )
        return node_id

    roots = np.array([build_subtree(0) for _ in range(n_trees)])
    feature_index, low, high, *children = map(np.array, zip(*records))
    return {
        "roots": roots,
        "place": feature_index,
        "low": low,
        "high": high,
        "children": np.column_stack(children).ravel(),
    }


def traverse_tree(nodes, node, depth, row):
    for _ in range(depth):
        node = nodes["children"][
            2 * node
            + (nodes["low"][node] < row[nodes["place"][node]] <= nodes["high"][node])
        ]
    return node


@pytest.mark.parametrize("max_depth", [0, 3, 10, 12])
def test_bitset_traversal_matches_naive_traversal(max_depth):
    rng = np.random.default_rng(max_depth)
    depths = [0, 2, 10, 13]
    nodes = generate_random_forest(rng, 4, max_depth)
    features = rng.integers(-2, 12, size=(203, 3)) / 2
    actual = list(
        trees._traverse_to_depths(
            nodes | trees._build_upper_levels(nodes), depths, features
        )
    )
    expected = [
        [
            [traverse_tree(nodes, root, depth, row) for row in features]
            for depth in depths
        ]
        for root in nodes["roots"]
    ]
    assert np.array_equal(actual, expected)
