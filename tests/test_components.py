"""Connected components against a plain union-find on a made-up graph."""

import random

from trustpanel.operators.graph import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"{i:010d}" for i in range(60)]
    # A long chain in descending order needs many label hops; a hub joins a second group.
    chain = [(nodes[i], nodes[i + 1]) for i in range(30, 49)]
    hub = [(nodes[5], nodes[j]) for j in range(6, 15)]
    extra = [tuple(sorted(rnd.sample(nodes[50:], 2))) for _ in range(4)]
    edges = sorted({tuple(sorted(e)) for e in chain + hub + extra})
    node_df = spark.createDataFrame([(n,) for n in nodes], "cik string")
    edge_df = spark.createDataFrame(edges, "cik_a string, cik_b string")
    got = {r["cik"]: (r["component"], r["component_size"]) for r in connected_components(node_df, edge_df).collect()}
    assert got == union_find(nodes, edges)


def test_a_chain_of_three_hundred(spark):
    nodes = [f"{i:010d}" for i in range(301)]
    order = nodes.copy()
    random.Random(3).shuffle(order)
    edges = [tuple(sorted(pair)) for pair in zip(order, order[1:])]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "cik string"),
                               spark.createDataFrame(edges, "cik_a string, cik_b string")).collect()
    assert {tuple(r) for r in got} == {(n, nodes[0], 301) for n in nodes}
