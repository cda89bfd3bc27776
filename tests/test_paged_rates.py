"""Test that PageRank does not shuffle its edges when there are too many nodes to broadcast as individual rows."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.operators.baskets import Baskets
from starloom.operators.centrality import page_rank
from tests.support import create_df, get_physical_plan, collect_tuples


def test_page_rank_with_paged_broadcast_matches_numpy_reference(
    spark, small_broadcasts
):
    edges = [(item, item // 3) for item in range(1, 700)]
    weights = np.zeros((700, 700))
    for a, b in edges:
        weights[a, b] = weights[b, a] = 1
    scores = np.full(700, 1 / 700)
    for _ in range(3):
        scores = 0.15 / 700 + 0.85 * weights @ (scores / weights.sum(0))
    items_df = create_df(
        spark,
        [(edge[0], item) for edge in edges for item in edge],
        "basket int, item int",
    )
    ranked_df = page_rank(Baskets.of(items_df), 3, 0.85).select("item", "score")
    assert get_physical_plan(ranked_df).count("BroadcastHashJoin [page") == 3
    assert dict(collect_tuples(ranked_df)) == pytest.approx(
        dict(enumerate(scores)), rel=1e-12
    )
