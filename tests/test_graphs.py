"""Tests for the graph operators and the network reports built on them."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from rollcall.insights.networks import center_communities
from rollcall.operators.components import find_connected_groups
from rollcall.operators.pagerank import pagerank
from rollcall.sources.tables import Tables
from tests.support import to_multiset, make_records, write_tables


def test_connected_groups_handle_long_path_and_hot_key(spark):
    path_rows = [
        (node, f"step {edge[0]}") for edge in pairwise(range(400)) for node in edge
    ]
    hot_key_rows = [(node, "shared") for node in range(1000, 1500)] + [
        (1499, "side"),
        (999, "side"),
    ]
    isolated_rows = [
        (2000, "own"),
        (2000, "own"),
        (2001, None),
        (2002, None),
        (None, "own"),
    ]
    groups_df = find_connected_groups(
        spark.createDataFrame(
            path_rows + hot_key_rows + isolated_rows, "id long, key string"
        ),
        "id",
        "key",
    )
    expected = [(node, 0, 400) for node in range(400)] + [
        (node, 999, 501) for node in range(999, 1500)
    ]
    assert to_multiset(groups_df) == to_multiset(expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 1, 2), (2, 3, 5), (4, 3, 1)]
    weights = np.zeros((5, 5))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(5, 0.2)
    for _ in range(4):
        expected = 0.15 / 5 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = pagerank(
        spark.createDataFrame(edges, "src long, dst long, weight long"), 4, 0.85
    )
    assert [row.score for row in sorted(ranks_df.collect())] == pytest.approx(expected)


def test_detects_synthetic_communities_despite_cross_community_edges(spark, tmp_path):
    rng = random.Random(1)
    communities = [range(first_id, first_id + 8) for first_id in (10, 20, 30)]
    edges = [
        edge
        for community in communities
        for edge in combinations(community, 2)
        for _ in range(rng.randint(1, 3))
    ]
    edges += [(10, 20), (21, 30), (31, 11), (10, 999)]
    enrollments = [
        (2 * child_id + step, child_id, center_id, f"2023-0{step + 1}-01")
        for child_id, edge in enumerate(edges)
        for step, center_id in enumerate(edge)
    ]
    source = write_tables(
        tmp_path,
        centers_center=[
            {"id": center_id}
            for center_id in (1, *communities[0], *communities[1], *communities[2])
        ],
        enrollments_enrollment=make_records(
            "id child_id center_id date_approved",
            *enrollments,
            (-1, None, 1, "2023-01-01"),
            (-2, 0, None, None),
        ),
    )

    rows_by_center = {
        row.center_id: row for row in center_communities(spark, source).collect()
    }

    assert rows_by_center.pop(1) == (1, 1, 1, 0, 0)
    assert {
        center_id: row.community_id for center_id, row in rows_by_center.items()
    } == {
        center_id: community[0] for community in communities for center_id in community
    }
    assert sum(row.moves_outside for row in rows_by_center.values()) == 2 * 3
    assert sum(row.moves_inside for row in rows_by_center.values()) == 2 * (
        len(edges) - 4
    )


def test_each_center_belongs_to_one_community_labeled_by_min_center_id(spark, awkward):
    rows = center_communities(spark, awkward).collect()
    assert to_multiset((row.center_id,) for row in rows) == to_multiset(
        Tables(spark, awkward).centers.select("id")
    )
    for row in rows:
        member_ids = [
            other.center_id for other in rows if other.community_id == row.community_id
        ]
        assert (row.community_id, row.community_size) == (
            min(member_ids),
            len(member_ids),
        )
