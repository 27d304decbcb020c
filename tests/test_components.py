"""Connected components of small graphs."""

from __future__ import annotations

from starmart.operators.components import connected_components


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    return {r.node: r.component for r in rows}


def test_long_chain_star_and_loop(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(1, i) for i in range(2, 40)]
    found = components(spark, [*chain[::2], *chain[1::2], *star, (50, 50), (None, 7), (60, None), (61, 62), (62, 61)])
    expected = {i: 100 for i in range(100, 301)} | {i: 1 for i in range(1, 40)} | {50: 50, 61: 61, 62: 61}
    assert found == expected


def test_no_edges(spark):
    assert components(spark, []) == {}
