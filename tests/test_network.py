"""Test graph jobs against brute-force references and matching jobs against ground truth. All names are synthetic."""

import random
import re
from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from firmlake.operators.graph import communities, paths, tiles
from firmlake.plans import network
from firmlake.sql import load_statement
from tests.support import graphs
from tests.support.compare import (
    assert_same_as_sql,
    executed_plan,
    sort_rows,
    collect_sorted_rows,
)
from tests.support.graphs import (
    build_adjacency,
    make_company_partner,
    make_person_partner,
)
from tests.support.lakes import read_table_rows, write_lake
from tests.support.plans import stored_steps


def make_head_office(company: int, **columns: str) -> dict:
    return {
        "cnpj_basico": f"{company:08d}",
        "cnpj_ordem": "0001",
        "identificador": "1",
        **columns,
    }


@pytest.fixture(scope="module")
def deep_lake(tmp_path_factory) -> str:
    """Build an ownership graph: a 150-node chain and a 3-node cycle lead into a 60-node cycle containing a hub."""
    company_ids = random.Random(0).sample(range(10_000), 400)
    chain = company_ids[:150]
    cycle = company_ids[150:210]
    small_cycle = company_ids[210:213]
    leaves = company_ids[213:]
    ownership_paths = [
        [*chain, *cycle, cycle[0]],
        [*small_cycle, small_cycle[0], cycle[30]],
        [chain[9], chain[9]],
        chain[20:23:2],
    ]
    partners = [
        make_company_partner(*edge)
        for path in ownership_paths
        for edge in pairwise(path)
    ] + [make_company_partner(cycle[5], leaf) for leaf in leaves]
    unfit_offices = [
        make_head_office(company, situacao_cadastral="04")
        for company in (chain[0], chain[2], 10_001)
    ]
    return write_lake(
        tmp_path_factory.mktemp("deep"),
        {"socios": partners, "estabelecimentos": unfit_offices},
    )


@pytest.fixture(params=["sample_lake", "odd_lake", "deep_lake"])
def graph_lake(request) -> str:
    if request.param != "sample_lake":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_blocks(configure, monkeypatch):
    """Reduce the tile size so each task processes 50 edges at a time."""
    monkeypatch.setattr(tiles, "EDGES_PER_TILE", 50)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})


def test_economic_groups(spark, graph_lake):
    expected = graphs.economic_groups(read_table_rows(graph_lake, "socios"))
    assert collect_sorted_rows(network.economic_groups(spark, graph_lake)) == sort_rows(
        expected
    )


def test_finds_economic_groups_spanning_multiple_edge_blocks(
    spark, deep_lake, small_blocks
):
    expected = graphs.economic_groups(read_table_rows(deep_lake, "socios"))
    assert collect_sorted_rows(network.economic_groups(spark, deep_lake)) == sort_rows(
        expected
    )


def test_shortcuts_limit_iterations_on_chain_spanning_many_blocks(
    spark, deep_lake, small_blocks, monkeypatch
):
    monkeypatch.setattr(paths, "PLAIN_PASSES", 1)
    expected = graphs.distance_to_unfit(
        read_table_rows(deep_lake, "socios"),
        read_table_rows(deep_lake, "estabelecimentos"),
    )
    with patch.object(
        paths, "materialize_counted", wraps=paths.materialize_counted
    ) as materialize_spy:
        assert collect_sorted_rows(
            network.distance_to_unfit(spark, deep_lake)
        ) == sort_rows(expected)
    assert 5 < materialize_spy.call_count < 20


def test_traversal_shuffles_frontier_but_not_edges(
    spark, make_lake, cluster_like, small_blocks
):
    partners = [make_company_partner(1, leaf) for leaf in range(2, 120)] + [
        make_company_partner(leaf, 1000 + leaf) for leaf in range(2, 200)
    ]
    with stored_steps() as steps:
        owners_df = network.ultimate_owners(spark, make_lake(socios=partners))
    assert collect_sorted_rows(owners_df) == sort_rows(graphs.ultimate_owners(partners))
    traversal_plans = [
        plan for plan in map(executed_plan, steps) if "FlatMapCoGroups" in plan
    ]
    shuffle_free_scan_pattern = (
        r"\+- Sort \[tile.*\n(?:.*(?:Project|Filter).*\n)*.*Bucketed: true"
    )
    assert traversal_plans and all(
        re.search(shuffle_free_scan_pattern, plan) for plan in traversal_plans
    )
    assert not [table for table in spark.catalog.listTables() if "edges" in table.name]


def test_traversal_with_large_frontier_does_not_broadcast(
    spark, make_lake, monkeypatch
):
    monkeypatch.setattr(paths, "BROADCAST_FRONTIER_BYTES", 0)
    monkeypatch.setattr(paths, "PLAIN_PASSES", 1)
    partners = [make_company_partner(root, 100) for root in range(12)] + [
        make_company_partner(100, 101),
        make_company_partner(101, 102),
    ]
    with stored_steps() as steps:
        owners_df = network.ultimate_owners(spark, make_lake(socios=partners))
    assert collect_sorted_rows(owners_df) == sort_rows(graphs.ultimate_owners(partners))
    assert not [
        plan for plan in map(executed_plan, [*steps, owners_df]) if "Broadcast" in plan
    ]


def test_ultimate_owners(spark, graph_lake):
    expected = graphs.ultimate_owners(read_table_rows(graph_lake, "socios"))
    assert collect_sorted_rows(network.ultimate_owners(spark, graph_lake)) == sort_rows(
        expected
    )


def test_distance_to_unfit(spark, graph_lake):
    expected = graphs.distance_to_unfit(
        read_table_rows(graph_lake, "socios"),
        read_table_rows(graph_lake, "estabelecimentos"),
    )
    assert collect_sorted_rows(
        network.distance_to_unfit(spark, graph_lake)
    ) == sort_rows(expected)


def test_ownership_influence_matches_reference_within_tolerance(spark, graph_lake):
    expected = graphs.compute_influence_scores(read_table_rows(graph_lake, "socios"))
    actual = {
        company: tuple(values)
        for company, *values in collect_sorted_rows(
            network.ownership_influence(spark, graph_lake)
        )
    }
    assert actual.keys() == expected.keys()
    for company, (holdings, owners, score) in expected.items():
        assert actual[company] == (holdings, owners, pytest.approx(score, rel=0.001))


def test_detects_long_cycles_and_excludes_attached_chains(spark, deep_lake):
    cycles_df = network.ownership_cycles(spark, deep_lake)
    assert (
        assert_same_as_sql(cycles_df, deep_lake, load_statement("ownership_cycles"))
        == 64
    )


def test_handles_overlapping_cycles_spanning_many_blocks(
    spark, make_lake, small_blocks
):
    rng = random.Random(1)
    partners = [
        make_company_partner(owner, max(0, owner + rng.randint(-4, 6)))
        for owner in rng.choices(range(150), k=230)
    ]
    lake = make_lake(socios=partners)
    assert (
        assert_same_as_sql(
            network.ownership_cycles(spark, lake),
            lake,
            load_statement("ownership_cycles"),
        )
        > 20
    )
    assert collect_sorted_rows(network.ultimate_owners(spark, lake)) == sort_rows(
        graphs.ultimate_owners(partners)
    )


def test_economic_group_summary_aggregates_member_companies(spark, lake):
    groups = build_adjacency(
        (group, company)
        for company, group, _ in graphs.economic_groups(read_table_rows(lake, "socios"))
    )
    active_rows = [
        row
        for row in read_table_rows(lake, "estabelecimentos")
        if row["situacao_cadastral"] == "02"
    ]
    establishments = build_adjacency(
        (row["cnpj_basico"], row["cnpj_ordem"]) for row in active_rows
    )
    states = build_adjacency(
        (row["cnpj_basico"], row["uf"]) for row in active_rows if row["uf"] is not None
    )
    capital_amounts = build_adjacency(
        (row["cnpj_basico"], Decimal(row["capital_social"].replace(",", ".")))
        for row in read_table_rows(lake, "empresas")
        if re.fullmatch("[0-9]{1,16}(,[0-9]{2})?", row["capital_social"] or "")
    )

    def summarize_group(members: set[str]) -> tuple:
        active_counts = [
            len(establishments[company])
            for company in members
            if company in establishments
        ]
        capitals = [
            max(capital_amounts[company])
            for company in members
            if company in capital_amounts
        ]
        group_states = {
            state for company in members for state in states.get(company, ())
        }
        return (
            len(members),
            len(active_counts),
            sum(active_counts),
            len(group_states),
            sum(capitals) if capitals else None,
        )

    expected = sort_rows(
        (group, *summarize_group(members))
        for group, members in groups.items()
        if len(members) > 1
    )
    assert (
        collect_sorted_rows(network.economic_group_summary(spark, lake))
        == expected
        != []
    )


def test_shared_nominee_does_not_merge_family_communities(spark, make_lake):
    families = [range(start, start + 6) for start in range(0, 180, 6)]
    family_rows = [
        make_person_partner(f"KIN {family} {n}", company)
        for family in families
        for n in range(3)
        for company in family[n:]
    ]
    nominee_rows = [make_person_partner("NOMINEE", company) for company in range(200)]
    lake = make_lake(
        socios=[
            *family_rows,
            *nominee_rows,
            make_company_partner(300, 301),
            make_company_partner(300, 302),
            make_person_partner(None, 400),
        ]
    )
    expected_communities = [
        *families,
        *([company] for company in range(180, 200)),
        [300, 301, 302],
        [400],
    ]
    expected = [
        (f"{company:08d}", f"{group[0]:08d}", len(group))
        for group in expected_communities
        for company in group
    ]
    assert collect_sorted_rows(network.partner_communities(spark, lake)) == expected


def test_large_groups_with_ten_shared_partners_are_not_split(
    spark, make_lake, cluster_like
):
    groups = [range(0, 35), range(100, 160), range(200, 400)]
    partners = [
        make_person_partner(f"KIN {group} {n}", company)
        for group in groups
        for n in range(10)
        for company in group
    ]
    nominee_rows = [
        make_person_partner(f"NOMINEE {n}", company)
        for n in range(2)
        for company in range(500)
    ]
    lake = make_lake(socios=partners + nominee_rows)
    actual = collect_sorted_rows(
        network.partner_communities(spark, lake).where("community_size > 1")
    )
    assert actual == [
        (f"{company:08d}", f"{group[0]:08d}", len(group))
        for group in groups
        for company in group
    ]


def test_communities_leave_no_positive_gain_merge_regardless_of_block_size(
    spark, monkeypatch
):
    rng = random.Random(2)
    hyperedges = [
        [str(node) for node in rng.sample(range(90), rng.choice([2, 2, 3, 6]))]
        for _ in range(70)
    ]
    memberships_df = spark.createDataFrame(
        [(str(n), node) for n, members in enumerate(hyperedges) for node in members],
        ["circle", "node"],
    )
    actual = collect_sorted_rows(
        communities.detect_communities(
            memberships_df.select("node").distinct(), memberships_df, 0.1
        )
    )
    labels = {node: label for node, label, _ in actual}
    sizes = {label: size for _, label, size in actual}
    edge_weights = Counter()
    for members in hyperedges:
        for pair in combinations(sorted(labels[node] for node in members), 2):
            edge_weights[pair] += 1 / (len(members) - 1)
    assert max(sizes.values()) > 4
    assert all(
        weight <= 0.1 * sizes[a] * sizes[b] + 1e-9
        for (a, b), weight in edge_weights.items()
        if a != b
    )
    monkeypatch.setattr(communities, "TIES_PER_BLOCK", 300)
    assert (
        collect_sorted_rows(
            communities.detect_communities(
                memberships_df.select("node").distinct(), memberships_df, 0.1
            )
        )
        == actual
    )


def test_merges_pair_connected_only_by_large_hyperedges(spark):
    # The pair shares two 60-node hyperedges (edge weight 2 / 59). Every other node is in one of them and a nominee's.
    pair_rows = [(hyperedge, node) for hyperedge in "xy" for node in "be"]
    other_rows = [
        (hyperedge, f"{hyperedge}{n}") for hyperedge in "xy" for n in range(58)
    ]
    memberships_df = spark.createDataFrame(
        pair_rows + other_rows + [("nominee", node) for _, node in other_rows],
        ["circle", "node"],
    )
    actual = collect_sorted_rows(
        communities.detect_communities(
            memberships_df.select("node").distinct(), memberships_df, 0.03
        ).where("size > 1")
    )
    assert actual == [("b", "b", 2), ("e", "b", 2)]


def test_communities_split_giant_component_and_never_span_components(
    spark, sample_lake
):
    groups = graphs.economic_groups(read_table_rows(sample_lake, "socios"))
    group_by_company = {company: group for company, group, _ in groups}
    actual = collect_sorted_rows(network.partner_communities(spark, sample_lake))
    assert [company for company, _, _ in actual] == sorted(group_by_company)
    assert all(
        group_by_company[company] == group_by_company[community]
        for company, community, _ in actual
    )
    assert 5 < max(size for *_, size in actual) < max(size for *_, size in groups) / 3


def test_identical_or_similar_names_require_additional_evidence_to_match(
    spark, make_lake
):
    unrelated_partners = [
        make_person_partner("JOSE DA SILVA", company, "***000000**")
        for company in (1, 2, 3)
    ]
    unrelated_partners += [
        make_person_partner(f"{name} SANTOS", company)
        for company, name in enumerate(["MARIA", "MARIO", "DARIO"], 4)
    ]
    offices = [
        make_head_office(company, municipio=f"{company:04d}") for company in range(1, 8)
    ]
    lake = make_lake(
        socios=[
            *unrelated_partners,
            make_person_partner("ANA LIMA", 7),
            make_person_partner("ANA LIM", 7),
        ],
        estabelecimentos=offices,
    )
    actual = collect_sorted_rows(
        network.partner_identity_resolution(spark, lake), "cnpj_basico", "person_id"
    )
    assert (
        len(actual) == 8
        and len(set(actual)) == len({person_id for _, person_id in actual}) == 7
    )


def test_identity_resolution_meets_precision_and_recall_thresholds(spark, make_lake):
    rng = random.Random(3)
    partners = []
    offices = []
    ground_truth = {}
    name_tokens = [
        "MARIA",
        "MARIO",
        "DARIO",
        *("".join(rng.choices("ABCDEFGILMNOPRSTUV", k=6)) for _ in range(300)),
    ]
    for person_id in range(3000):
        name = " ".join(
            rng.choices(
                name_tokens,
                [1 / rank for rank in range(1, 304)],
                k=rng.choice([2, 3, 3, 4]),
            )
        )
        document = f"***{rng.randrange(1, 1500):06d}**"
        home_municipality = rng.randrange(200)
        for _ in range(rng.choice([1, 1, 2, 4])):
            company, typo_index = len(partners), rng.randrange(len(name))
            variants = [(name, document)] * 8 + [
                (name[:typo_index] + name[typo_index + 1 :], document),
                (name, "***000000**"),
            ]
            recorded_name, recorded_document = rng.choice(variants)
            partners.append(
                make_person_partner(recorded_name, company, recorded_document)
            )
            offices.append(
                make_head_office(
                    company,
                    municipio=str(
                        rng.choice(
                            [home_municipality, home_municipality, rng.randrange(200)]
                        )
                    ),
                )
            )
            ground_truth[f"{company:08d}"] = person_id
    lake = make_lake(socios=partners, estabelecimentos=offices)
    actual = collect_sorted_rows(
        network.partner_identity_resolution(spark, lake), "person_id", "cnpj_basico"
    )
    predicted_pairs, true_pairs = (
        {
            pair
            for companies in build_adjacency(rows).values()
            for pair in combinations(sorted(companies), 2)
        }
        for rows in (
            actual,
            ((person_id, company) for company, person_id in ground_truth.items()),
        )
    )
    assert len(predicted_pairs & true_pairs) > 0.99 * len(predicted_pairs) and len(
        predicted_pairs & true_pairs
    ) > 0.88 * len(true_pairs)


def test_identity_resolution_clusters_partner_rows_by_person(spark, make_lake):
    rows_per_person = [
        [
            make_person_partner("MARIA DA CONCEIÇÃO", 1),
            make_person_partner(" Maria da Conceicao", 2),
            make_person_partner("MARIA DA CONCEISAO", 3),
            make_person_partner("MARIA DA CONCEICAO", 4, "***000000**"),
            make_person_partner(None, 1),
        ],
        [make_person_partner("PEDRO ALVARES", 5)],
        [
            make_person_partner("ANA LIMA", 6, "***222222**"),
            make_person_partner("ANA LIMA", 7, None),
        ],
        [make_person_partner("ANA LIMA", 8, "***333333**")],
        [make_person_partner("ANA LIMA", 9, "***000000**")],
        [make_person_partner("RUI SA", 10, "***444444**")],
        [make_person_partner("RUI SE", 11, "***444444**")],
        [make_person_partner(None, 12, None)],
        [make_person_partner(None, 13, None)],
    ]
    lake = make_lake(
        socios=[row for rows in rows_per_person for row in rows] * 2
        + [make_company_partner(1, 2)],
        estabelecimentos=[
            make_head_office(company, municipio="0001") for company in (2, 3, 4, 6, 7)
        ],
    )
    actual = network.partner_identity_resolution(spark, lake).collect()
    actual_clusters = build_adjacency(
        (row.person_id, (row.cnpj_basico, row.nome_socio)) for row in actual
    )
    expected_clusters = {
        frozenset((row["cnpj_basico"], row["nome_socio"]) for row in rows)
        for rows in rows_per_person
    }
    assert set(map(frozenset, actual_clusters.values())) == expected_clusters
    assert len(actual) == sum(map(len, rows_per_person))
    assert {row.person_name for row in actual if row.cnpj_basico < "00000005"} == {
        "MARIA DA CONCEICAO"
    }
