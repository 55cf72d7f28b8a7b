"""Connected components against a union-find over random and odd graphs."""

import random

import pytest

from cargolens.llm.scratch import Scratch, components


def expected(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("kind", ["none", "random", "chain", "star"])
def test_components_name_the_smallest_member(spark, kind):
    draw = random.Random(3)
    links = {
        "none": [(5, 5)],
        "random": [(draw.randrange(300), draw.randrange(300)) for _ in range(220)],
        "chain": [(i + 1, i) for i in range(0, 60)] + [(100, 100)],
        "star": [(7, i) for i in range(20, 90)] + [(3, 89), (3, 89)],
    }[kind]
    found = components(Scratch(spark, "test"), spark.createDataFrame(links, "a long, b long"), "c")
    rows = found.collect()
    assert dict(rows) == expected(links)
    assert len(rows) == len(dict(rows))
