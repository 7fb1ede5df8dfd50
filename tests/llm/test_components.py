import random

from tests.llm.conftest import groups
from tripmart.llm.components import connected_components


def test_components_match_a_walk_over_all_links(spark):
    rng = random.Random(2)
    links = {(i, i + 1) for i in range(100, 160)} | {(500, i) for i in range(501, 560)}
    links |= {(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)}
    df = spark.createDataFrame([*links, *links, (7, 7), (None, 3)], "a long, b long")
    nodes = {n for a, b in links if a != b for n in (a, b)}
    want = groups(nodes, lambda a, b: (a, b) in links or (b, a) in links)
    assert {r.node: r.component for r in connected_components(df).collect()} == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
