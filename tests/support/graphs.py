"""Brute-force reference implementations of the graph jobs, using in-memory partner rows."""

import re
from collections import defaultdict
from itertools import permutations


def make_company_partner(owner_id: int, company_id: int) -> dict:
    """Build a partner row in which company ``owner_id`` owns company ``company_id``."""
    return {
        "cnpj_basico": f"{company_id:08d}",
        "cod_identificador_socio": "1",
        "cnpj_cpf_socio": f"{owner_id:08d}000100",
    }


def make_person_partner(
    name: str | None, company_id: int, cpf: str | None = "***123456**"
) -> dict:
    """Build a partner row linking a person to company ``company_id``."""
    return {
        "cnpj_basico": f"{company_id:08d}",
        "cod_identificador_socio": "2",
        "nome_socio": name,
        "cnpj_cpf_socio": cpf,
    }


def shortest_path_lengths(adjacency: dict, start) -> dict:
    """Return the hop count from ``start`` to each reachable node, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def build_adjacency(edges) -> dict:
    """Map each source node to the set of its destination nodes."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return dict(adjacency)


def expected_ownership_edges(partners: list[dict]) -> set[tuple]:
    """Return the (owner, owned company) edges, excluding self-loops."""
    corporate_rows = (row for row in partners if row["cod_identificador_socio"] == "1")
    valid_rows = (
        row
        for row in corporate_rows
        if re.fullmatch("[0-9]{14}", row["cnpj_cpf_socio"] or "")
    )
    return {
        edge
        for row in valid_rows
        if len(set(edge := (row["cnpj_cpf_socio"][:8], row["cnpj_basico"]))) == 2
    }


def build_company_graph(partners: list[dict]) -> dict:
    """Build an undirected graph of companies linked by ownership or a shared individual partner."""
    companies_by_person = build_adjacency(
        ((row["nome_socio"], row["cnpj_cpf_socio"]), row["cnpj_basico"])
        for row in partners
        if row["cod_identificador_socio"] == "2"
        and row["nome_socio"]
        and row["cnpj_cpf_socio"] not in (None, "", "***000000**")
    )
    return build_adjacency(
        edge
        for clique in [
            *expected_ownership_edges(partners),
            *companies_by_person.values(),
        ]
        for edge in permutations(clique, 2)
    )


def economic_groups(partners: list[dict]) -> list[tuple]:
    """Return connected components as (company, minimum company ID in component, component size) rows."""
    adjacency = build_company_graph(partners)
    groups = {}
    for company in sorted({row["cnpj_basico"] for row in partners} | set(adjacency)):
        if company not in groups:
            members = shortest_path_lengths(adjacency, company)
            groups |= {member: (member, company, len(members)) for member in members}
    return list(groups.values())


def ultimate_owners(partners: list[dict]) -> list[tuple]:
    """Return (company, ultimate owner, depth) rows."""
    owners = build_adjacency(
        (company, owner) for owner, company in expected_ownership_edges(partners)
    )
    rows = []
    for company in owners:
        root_rows = [
            (company, owner, depth)
            for owner, depth in shortest_path_lengths(owners, company).items()
            if owner not in owners
        ]
        rows += root_rows or [(company, None, None)]
    return rows


def distance_to_unfit(partners: list[dict], establishments: list[dict]) -> list[tuple]:
    """Return (company, distance, nearest unfit company) rows, where unfit means registration status 04."""
    adjacency = build_company_graph(partners)
    nearest_by_company = {}
    head_offices = (row for row in establishments if row["identificador"] == "1")
    for unfit_id in {
        row["cnpj_basico"] for row in head_offices if row["situacao_cadastral"] == "04"
    }:
        for company, distance in shortest_path_lengths(adjacency, unfit_id).items():
            nearest_by_company[company] = min(
                nearest_by_company.get(company, (distance, unfit_id)),
                (distance, unfit_id),
            )
    return [(company, *nearest) for company, nearest in nearest_by_company.items()]


def compute_influence_scores(partners: list[dict]) -> dict[str, tuple]:
    """Return (holding count, owner count, PageRank score) per company, iterating well past convergence."""
    holdings = build_adjacency(expected_ownership_edges(partners))
    owners = build_adjacency(edge[::-1] for edge in expected_ownership_edges(partners))
    scores = dict.fromkeys([*holdings, *owners], 0.15)
    for _ in range(200):
        scores = {
            company: 0.15
            + 0.85
            * sum(
                scores[subsidiary] / len(owners[subsidiary])
                for subsidiary in holdings.get(company, ())
            )
            for company in scores
        }
    return {
        company: (
            len(holdings.get(company, ())),
            len(owners.get(company, ())),
            scores[company],
        )
        for company in scores
    }
