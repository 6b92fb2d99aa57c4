import random

from partsledger.operators.components import connected_components


def _brute(edges):
    root = {}
    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def _components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_long_chain_star_and_random_graph(spark):
    rng = random.Random(3)
    nodes = list(range(1000, 1150))
    rng.shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) + [(5, x) for x in range(2000, 2300)]
    edges += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)]
    edges = [(a, b) for a, b in edges if a != b]
    assert _components(spark, edges + edges[:50]) == _brute(edges)


def test_no_edges_loops_and_nulls(spark):
    assert _components(spark, []) == {}
    assert _components(spark, [(1, 1), (None, 2), (4, 3)]) == {3: 3, 4: 3}
