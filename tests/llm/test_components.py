"""Connected components of chains, stars, loops and repeated links."""

from __future__ import annotations

from marketlens.llm.components import connected_components


def test_components_are_named_by_their_smallest_node(spark, folder):
    chain = [(k, k + 1) for k in range(10, 40)]
    star = [(99, k) for k in range(50, 60)]
    links = spark.createDataFrame(chain[::-1] + star + [(5, 5), (3, 2), (2, 3), (3, 2)], "a long, b long")
    found = dict(map(tuple, connected_components(links, folder).collect()))
    assert found == {**{k: 10 for k in range(10, 41)}, **{k: 50 for k in [99, *range(50, 60)]}, 2: 2, 3: 2}


def test_no_links_give_no_components(spark, folder):
    assert connected_components(spark.createDataFrame([], "a long, b long"), folder).count() == 0
