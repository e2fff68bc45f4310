"""Tests that sketches and samples stay within their error bounds relative to the exact results."""

import math
from collections import Counter

import pytest

from firmlake.plans import estimates
from firmlake.sql import load_statement
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.lakes import read_table_rows


@pytest.fixture(params=["large_lake", "odd_lake"])
def lake(request) -> str:
    """Provide the large and edge-case lakes. Only the large one is big enough for sketches to lose precision."""
    return request.getfixturevalue(request.param)


def test_approx_distinct_partners_is_within_tolerance(spark, lake):
    exact_counts = fetch_sql_rows(lake, load_statement("exact_distinct_partners"))
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_distinct_partners(spark, lake))
    }
    assert approx_counts == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def test_approx_capital_quantiles_are_input_values_within_rank_error(spark, lake):
    groups = fetch_sql_rows(lake, load_statement("declared_capitals"))
    for (*group_key, amounts), actual in zip(
        groups,
        collect_sorted_rows(estimates.approx_capital_quantiles(spark, lake)),
        strict=True,
    ):
        count = len(amounts)
        assert actual[:3] == (*group_key, count)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), actual[3:], strict=True):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count)
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_approx_frequent_contacts_includes_heavy_hitters_and_excludes_rare_values(
    spark, lake
):
    exact_counts = fetch_sql_rows(lake, load_statement("contact_counts"))
    approx_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_frequent_contacts(spark, lake))
    }
    assert approx_counts
    for contact_type, contact, count, total in exact_counts:
        estimate = approx_counts.pop((contact_type, contact), None)
        if estimate is None:
            assert count < max(2, 0.001 * total)
        else:
            assert (
                count >= max(2, 0.0005 * total)
                and abs(estimate - count) <= 0.0005 * total
            )
    assert not approx_counts


def test_stratified_sample_has_exact_size_per_stratum(spark, lake):
    population = fetch_sql_rows(lake, load_statement("sampling_frame"))
    stratum_sizes = Counter(unit[:2] for unit in population)
    sample = collect_sorted_rows(estimates.stratified_survey_sample(spark, lake))
    sample_sizes = Counter(row[:2] for row in sample)
    assert sample_sizes == {
        stratum: math.ceil(size / 20) for stratum, size in stratum_sizes.items()
    }
    assert len({row[:4] for row in sample} & set(population)) == len(sample)
    assert all(
        row[4:]
        == (stratum_sizes[row[:2]], stratum_sizes[row[:2]] / sample_sizes[row[:2]])
        for row in sample
    )


def test_stratified_sample_is_unbiased_and_deterministic_per_seed(
    spark, sample_lake, make_lake
):
    rows = read_table_rows(sample_lake, "estabelecimentos")
    sample = collect_sorted_rows(estimates.stratified_survey_sample(spark, sample_lake))
    assert (
        collect_sorted_rows(
            estimates.stratified_survey_sample(
                spark, make_lake(estabelecimentos=rows[::-1] * 2)
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(
            estimates.stratified_survey_sample(spark, sample_lake, seed=1)
        )
        != sample
    )
    low_key_fraction = sum(row["cnpj_basico"] < "5" for row in rows) / len(rows)
    assert sum(row[2] < "5" for row in sample) / len(sample) == pytest.approx(
        low_key_fraction, abs=0.06
    )
