import random

from pricelake.operators.graph import bipartite_components, connected_components


def test_long_chain_and_random_graph(spark):
    r = random.Random(5)
    pairs = [(k, k + 1) for k in range(300)] + [(r.randint(1000, 1400), r.randint(1000, 1400)) for _ in range(220)] + [(5000, 5000), (None, 3)]
    r.shuffle(pairs)
    parent = {v: v for p in pairs if None not in p for v in p}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in pairs:
        if a is not None:
            x, y = sorted((top(a), top(b)))
            parent[y] = x
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert {g.vertex: g.component for g in got} == {v: top(v) for v in parent} and len(got) == len(parent)


def test_bipartite_chain_longer_than_a_hundred_links(spark):
    pairs = [(f"k{k:03}", f"n{k + d:03}") for k in range(150) for d in (0, 1)]
    got = bipartite_components(spark.createDataFrame(pairs, "l string, r string"), "l", "r").collect()
    assert {g.component for g in got} == {"k000"} and len(got) == 150
