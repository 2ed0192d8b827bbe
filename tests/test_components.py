import numpy as np
import pytest

from candlework.models.components import find_component_roots, compute_spanning_forest


def reference_component_roots(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


def make_shuffled_path_graph(n_nodes):
    nodes = np.random.default_rng(1).permutation(n_nodes).tolist()
    return list(zip(nodes, nodes[1:], strict=False))


GRAPHS = {
    "none": [],
    "loops and repeats": [(1, 1), (3, 2), (2, 3), (3, 2), (-5, 7)],
    "path": make_shuffled_path_graph(150),
    "hub with the greatest id": [(99, node) for node in range(40)],
    "sparse": np.random.default_rng(2).integers(300, size=(200, 2)).tolist(),
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_root_is_min_node_id_in_connected_component(spark, links):
    actual = find_component_roots(
        spark.createDataFrame(links, "a BIGINT, b BIGINT")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_component_roots(links).items()
    )
    nodes, roots = compute_spanning_forest(*np.array(links, np.int64).reshape(-1, 2).T)
    assert dict(
        zip(nodes.tolist(), roots.tolist(), strict=True)
    ) == reference_component_roots(links)
