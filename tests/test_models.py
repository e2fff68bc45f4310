"""Test that the models are accurate on holdout data and that holdout data does not leak into training."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from firmlake.plans import models
from firmlake.sql import load_statement
from tests.support.compare import collect_sorted_rows, run_sql, fetch_sql_rows
from tests.support.lakes import read_table_rows


def override_holdout_values(rows: list[dict], **overrides: str) -> list[dict]:
    return [
        row | overrides if row["cnpj_basico"].endswith(("0", "1")) else row
        for row in rows
    ]


@pytest.mark.parametrize(
    ("size", "least_area", "bias"),
    [("sample_lake", 0.62, 0.05), ("large_lake", 0.68, 0.02)],
)
def test_closure_risk_meets_holdout_auc_and_calibration_thresholds(
    spark, request, size, least_area, bias
):
    risks_df = models.closure_risk_model(spark, request.getfixturevalue(size))
    holdout = risks_df.where("held_out AND closed_early IS NOT NULL").toPandas()
    is_closed = holdout.closed_early.astype(bool)
    auc = (holdout.risk.rank()[is_closed].mean() - (is_closed.sum() + 1) / 2) / (
        ~is_closed
    ).sum()
    assert auc >= least_area
    assert holdout.risk.mean() == pytest.approx(is_closed.mean(), abs=bias)


def test_closure_risk_labels_every_company_and_ignores_holdout_outcomes(
    spark, odd_lake, make_lake
):
    risks = collect_sorted_rows(models.closure_risk_model(spark, odd_lake))
    assert [row[:3] for row in risks] == fetch_sql_rows(
        odd_lake, load_statement("early_closures")
    )
    assert all(0 <= row[3] <= 1 for row in risks)
    modified_establishments = override_holdout_values(
        read_table_rows(odd_lake, "estabelecimentos"), situacao_cadastral="02"
    )
    lake = make_lake(
        estabelecimentos=modified_establishments,
        empresas=read_table_rows(odd_lake, "empresas"),
    )
    rerun_risks = collect_sorted_rows(models.closure_risk_model(spark, lake))
    assert [row[3] for row in rerun_risks] == pytest.approx([row[3] for row in risks])


@pytest.mark.parametrize("size", ["sample_lake", "large_lake"])
def test_size_imputation_beats_majority_class_baseline(spark, request, size):
    sizes_df = models.company_size_imputation(spark, request.getfixturevalue(size))
    holdout = sizes_df.where("held_out AND declared IS NOT NULL").toPandas()
    assert (
        holdout.predicted == holdout.declared
    ).mean() >= holdout.declared.value_counts(normalize=True).max() + 0.08


def test_size_imputation_covers_every_company_and_ignores_holdout_labels(
    spark, odd_lake, make_lake
):
    sizes = collect_sorted_rows(models.company_size_imputation(spark, odd_lake))
    assert [row[:3] for row in sizes] == fetch_sql_rows(
        odd_lake, load_statement("declared_sizes")
    )
    assert all(
        predicted in ("1", "3", "5") and filled == (declared or predicted)
        for _, declared, _, predicted, filled in sizes
    )
    modified_companies = override_holdout_values(
        read_table_rows(odd_lake, "empresas"), porte_da_empresa="5"
    )
    lake = make_lake(
        empresas=modified_companies,
        estabelecimentos=read_table_rows(odd_lake, "estabelecimentos"),
    )
    assert [
        row[3]
        for row in collect_sorted_rows(models.company_size_imputation(spark, lake))
    ] == [row[3] for row in sizes]


def test_size_imputation_handles_single_class_training_data(spark, make_lake):
    lake = make_lake(
        empresas=[{"cnpj_basico": "2", "porte_da_empresa": "3"}, {"cnpj_basico": "3"}]
    )
    assert collect_sorted_rows(
        models.company_size_imputation(spark, lake), "filled"
    ) == [("3",), ("3",)]


@pytest.mark.parametrize("size", ["sample_lake", "large_lake"])
def test_sector_prediction_meets_holdout_accuracy_threshold(spark, request, size):
    predictions_df = models.activity_from_name(spark, request.getfixturevalue(size))
    holdout = predictions_df.where("held_out AND division IS NOT NULL").toPandas()
    assert (holdout.predicted == holdout.division).mean() >= 0.5


def test_predicted_sector_is_a_training_label_and_depends_only_on_name(spark, odd_lake):
    predictions = collect_sorted_rows(models.activity_from_name(spark, odd_lake))
    assert [row[:4] for row in predictions] == fetch_sql_rows(
        odd_lake, load_statement("named_businesses")
    )
    assert {row[4] for row in predictions} <= {
        division
        for _, _, division, held_out, _ in predictions
        if division and not held_out
    }
    name_prediction_pairs = {
        (name.strip().upper(), predicted) for _, name, _, _, predicted in predictions
    }
    assert len(name_prediction_pairs) == len(dict(name_prediction_pairs))


@pytest.mark.parametrize("size", ["sample_lake", "large_lake", "odd_lake"])
def test_municipalities_are_assigned_to_nearest_centroid(spark, request, size):
    lake = request.getfixturevalue(size)
    establishments = run_sql(lake, load_statement("sector_units")).to_pandas()
    counts = pd.crosstab(establishments.municipio, establishments.division)
    assignments = (
        models.municipality_segments(spark, lake)
        .toPandas()
        .set_index("municipio")
        .sort_index()
    )
    assert assignments.units.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.segment) == set(range(6))

    profiles = counts.div(assignments.units, axis=0)
    centroids = profiles.groupby(assignments.segment).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(assignments)), assignments.segment], abs=1e-9
    )
    assert (assignments.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (
        assignments.distance.sum()
        <= 0.9 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("profiles", [1, 2, 5, 6, 7])
def test_municipality_segments_handles_few_distinct_profiles(
    spark, make_lake, profiles
):
    establishments = [
        {
            "cnpj_basico": str(municipality),
            "situacao_cadastral": "02",
            "municipio": str(municipality),
        }
        | {"cod_cnae_fiscal_principal": f"{10 + min(municipality, profiles - 1)}00000"}
        for municipality in range(200)
    ]
    assignments = models.municipality_segments(
        spark, make_lake(estabelecimentos=establishments)
    ).collect()
    assert len(assignments) == 200 and {row.segment for row in assignments} == set(
        range(min(profiles, 6))
    )
    assert any(row.distance > 0 for row in assignments) == (profiles > 6)


def make_establishments_opened_on(opening_dates: list[str]) -> list[dict]:
    head_office = {"identificador": "1", "uf": "SP"}
    return [
        head_office | {"cnpj_basico": str(company_id), "dt_inicio_atividade": date}
        for company_id, date in enumerate(opening_dates)
    ]


@pytest.mark.parametrize(
    ("first_year", "strays"),
    [(2018, ["19000101", "00010101"]), (2022, ["20211231"] * 99)],
)
def test_flat_forecast_is_unaffected_by_outlier_dates_or_partial_first_year(
    spark, make_lake, first_year, strays
):
    opening_dates = [
        f"{year}{month:02d}15"
        for year in range(first_year, 2023)
        for month in range(1, 13)
    ] * 50 + strays
    establishments = make_establishments_opened_on(opening_dates)
    forecasts = models.openings_forecast(
        spark, make_lake(estabelecimentos=establishments)
    ).collect()
    assert sum(row.forecast for row in forecasts) == pytest.approx(600)


def test_fast_growth_is_not_clamped(spark, make_lake):
    opening_dates = [
        f"{2018 + year_offset}0615"
        for year_offset in range(5)
        for _ in range(50 * 2**year_offset)
    ]
    establishments = make_establishments_opened_on(opening_dates)
    forecasts = models.openings_forecast(
        spark, make_lake(estabelecimentos=establishments)
    ).collect()
    assert sum(row.forecast for row in forecasts) == pytest.approx(1600)


@pytest.mark.parametrize("size", ["sample_lake", "large_lake"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, size):
    forecasts = models.openings_forecast(
        spark, request.getfixturevalue(size)
    ).toPandas()
    assert (forecasts.forecast - forecasts.actual).abs().sum() < (
        forecasts.last_year - forecasts.actual
    ).abs().sum()


def test_forecast_ignores_data_from_forecast_year(spark, odd_lake, make_lake):
    forecasts = collect_sorted_rows(models.openings_forecast(spark, odd_lake))
    assert [row[:4] for row in forecasts] == fetch_sql_rows(
        odd_lake, load_statement("observed_openings")
    )
    assert all(0 <= row[4] < math.inf for row in forecasts)
    historical_rows = [
        row
        for row in read_table_rows(odd_lake, "estabelecimentos")
        if (row["dt_inicio_atividade"] or "") < "2023"
    ]
    rerun_forecasts = collect_sorted_rows(
        models.openings_forecast(spark, make_lake(estabelecimentos=historical_rows))
    )
    assert [row[4] for row in rerun_forecasts] == pytest.approx(
        [row[4] for row in forecasts]
    )


def test_synthetic_shell_companies_rank_near_the_top(spark, sample_lake, make_lake):
    # Synthetic shell companies: short-lived, with minimal share capital and a shared address, e-mail and partner.
    shell_ids = [f"SHELL{n:03d}" for n in range(25)]
    registration = {
        "natureza_juridica": "2062",
        "porte_da_empresa": "1",
        "capital_social": "1,00",
    }
    lifecycle = {
        "dt_inicio_atividade": "20200101",
        "situacao_cadastral": "08",
        "dt_situacao_cadastral": "20200121",
    }
    address = {
        "cnpj_ordem": "0001",
        "municipio": "0001",
        "logradouro": "X",
        "numero": "1",
        "correio_eletronico": "a@b",
    }
    partner = {
        "cod_identificador_socio": "2",
        "nome_socio": "FRONT",
        "cnpj_cpf_socio": "***999999**",
    }
    row_templates = {
        "empresas": registration,
        "estabelecimentos": lifecycle | address,
        "socios": partner,
        "simples": {},
    }
    tables = {
        name: read_table_rows(sample_lake, name)
        + [template | {"cnpj_basico": shell_id} for shell_id in shell_ids]
        for name, template in row_templates.items()
    }
    ranked_rows = collect_sorted_rows(
        models.shell_company_scores(spark, make_lake(**tables)),
        "rank",
        "cnpj_basico",
        "score",
    )
    ranks, companies, scores = zip(*ranked_rows)
    assert Counter(companies) == {
        row["cnpj_basico"]: 1 for row in tables["empresas"] + tables["estabelecimentos"]
    }
    assert ranks == tuple(range(1, len(ranked_rows) + 1))
    assert scores == tuple(sorted(scores, reverse=True))
    assert set(shell_ids) <= set(companies[:40])
