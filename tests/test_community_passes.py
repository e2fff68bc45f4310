"""Tests for the number of rows processed by each community detection pass."""

from firmlake.operators.graph import communities
from tests.support.compare import collect_sorted_rows


def test_groups_merge_within_one_block_and_later_passes_read_contracted_graph(
    spark, monkeypatch
):
    # Each group of 12 nodes shares three circles. The first two groups are also weakly linked by one more circle.
    groups = [
        [f"{node:03d}" for node in range(start, start + 12)]
        for start in range(0, 240, 12)
    ]
    intra_group_rows = [
        (f"{group[0]} {n}", node)
        for group in groups
        for n in range(3)
        for node in group
    ]
    inter_group_rows = [("weak", node) for node in groups[0] + groups[1]]
    memberships_df = spark.createDataFrame(
        intra_group_rows + inter_group_rows, ["circle", "node"]
    )
    input_row_counts = []
    original_ties = communities._ties

    def ties_spy(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return original_ties(df, *args, **kwargs)

    monkeypatch.setattr(communities, "_ties", ties_spy)
    monkeypatch.setattr(communities, "TIES_PER_BLOCK", 400)
    actual = collect_sorted_rows(
        communities.detect_communities(
            memberships_df.select("node").distinct(), memberships_df, 0.1
        )
    )
    assert actual == [(node, group[0], 12) for group in groups for node in group]
    # The first pass does all the merging. A sampled and an exact pass then each read one row per (community, circle).
    assert input_row_counts == [744, 62, 62]
