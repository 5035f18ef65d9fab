import random

from footfall.llm.graph import components


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 5), (300, 301), (301, 300)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    part = {x: x for link in links if None not in link for x in link}
    for a, b in links:
        if a is not None:
            old, new = part[a], part[b]
            part = {k: new if v == old else v for k, v in part.items()}
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    joined = [x for x in part if sum(v == part[x] for v in part.values()) > 1]
    assert set(found) == set(joined)
    assert len(set(found.values())) == len({part[x] for x in joined})
    assert all((found[x] == found[y]) == (part[x] == part[y]) for x in joined for y in joined)
