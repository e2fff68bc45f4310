"""Scalability tests for partner identity resolution. All names and document numbers are synthetic."""

import random
from string import ascii_uppercase

from firmlake import workspace
from firmlake.plans.network import identity
from tests.support.compare import collect_sorted_rows
from tests.support.graphs import make_person_partner


def test_shared_document_and_name_suffix_do_not_inflate_intermediate_tables(
    spark, make_lake, monkeypatch
):
    rng, row_counts = random.Random(0), []
    unrelated_names = [
        "".join(rng.choices(ascii_uppercase, k=24)) + "IRA" for _ in range(200)
    ]
    # One name has an extra letter in its first third, the other in its last, so only the middle thirds match.
    similar_names = ["MARXIA DA CONCEICAO", "MARIA DA CONCEICYAO"]

    def materialize_spy(df):
        materialized_df, row_count = workspace.materialize_counted(df)
        row_counts.append(row_count)
        return materialized_df

    monkeypatch.setattr(identity, "materialize", materialize_spy)
    lake = make_lake(
        socios=[
            make_person_partner(name, 1) for name in unrelated_names + similar_names
        ]
    )
    resolved_names = dict(
        collect_sorted_rows(
            identity.partner_identity_resolution(spark, lake),
            "nome_socio",
            "person_name",
        )
    )
    assert resolved_names == {name: name for name in unrelated_names} | dict.fromkeys(
        similar_names, min(similar_names)
    )
    assert max(row_counts) <= len(resolved_names)
