from collections import defaultdict

from millrace.operators.graphs import find_chain_roots, connected_components
from millrace.sources.tables import inline_table
from tests.support.frames import to_multiset


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1300)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -3)]
    ignored_edges = [(5000, 5000), (5001, None)]
    nodes_by_component = defaultdict(set)
    edges = inline_table(
        spark, chain + star + cycle + ignored_edges, "a bigint, b bigint"
    )
    for node, component in connected_components(edges).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2, -3},
        set(range(301)),
        set(range(1000, 1300)),
    ]


def test_find_chain_roots_resolves_deep_chains_and_excludes_cycles(spark):
    chain = [(0, None), *[(node, node - 1) for node in range(1, 130)]]
    cycles = [(500, 500), (501, 502), (502, 501), (503, 501), (504, 503)]
    edges = inline_table(
        spark, chain + cycles + [(600, 999)], "node bigint, parent bigint"
    )
    assert to_multiset(find_chain_roots(edges)) == to_multiset(
        [(600, 600, 0), *[(node, 0, node) for node in range(130)]]
    )
