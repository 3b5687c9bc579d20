"""Connected components of made-up graphs."""

import random

from fundbars.functions.components import connected_components


def test_components_of_chains_stars_and_hubs(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(5, i) for i in range(100, 150)] + [(i, 160) for i in range(130, 159)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    table = spark.createDataFrame(links, "x bigint, y bigint")
    expected = {i: 20 for i in range(20, 41)} | {i: 5 for i in [5, 160, *range(100, 159)]} | {8: 8, 9: 8}
    for hub_links in (4, 1000):
        assert {r.node: r.component for r in connected_components(table, hub_links).collect()} == expected
    assert connected_components(table.limit(0)).count() == 0


def test_components_of_a_random_graph_of_names(spark):
    rng = random.Random(5)
    links = [(f"n{rng.randrange(400):03}", f"n{rng.randrange(400):03}") for _ in range(260)]
    least = {x: x for pair in links for x in pair if pair[0] != pair[1]}
    for _ in range(400):
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(links, "x string, y string"), hub_links=3).collect()
    assert {r.node: r.component for r in found} == least
