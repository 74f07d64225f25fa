"""Connected components against a union-find over the same links."""

import random

from pitchlake.operators.components import connected_components


def _brute(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {n: find(n) for n in list(root)}


def _check(spark, links):
    got = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert len({r.node for r in got}) == len(got)
    assert {r.node: r.component for r in got} == _brute(links)


def test_chain_star_and_random_links(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    pairs = [(rng.randrange(300, 900), rng.randrange(300, 900)) for _ in range(250)]
    _check(spark, chain + star + pairs + chain[:3] + [(7, 7), (None, 3), (4, None)])


def test_no_links(spark):
    _check(spark, [])
